"""Daily change metrics: volume by operation, replication lag, distinct keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.plans import sql_common as S
from keyfold.plans.customers import distinct_changes, utc_date, utc_date_of_ms


def change_counts_by_day_op(spark: SparkSession, tables: str) -> DataFrame:
    """Daily change volume per operation, by source commit day (NULLs grouped)."""
    changes = distinct_changes(spark, tables, columns=["__source_ts_ms", "__op"])
    return changes.groupBy(utc_date_of_ms("__source_ts_ms").alias("day"), F.col("__op").alias("op")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def lags(spark: SparkSession, tables: str) -> DataFrame:
    """Per message with both times: its UTC arrival date and ``lag_ms`` (arrival minus source)."""
    changes = distinct_changes(spark, tables, extra=("timestamp",), columns=["__source_ts_ms"])
    lag = F.try_subtract(F.unix_millis("timestamp"), F.col("__source_ts_ms"))
    return changes.select(utc_date("timestamp").alias("arrival_date"), lag.alias("lag_ms")).filter(
        F.col("lag_ms").isNotNull()
    )


def replication_lag_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily lag between source commit and log arrival: count, min, max, mean, over an hour."""
    return lags(spark, tables).groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").alias("avg_lag_ms"),
        F.count_if(F.col("lag_ms") > 3_600_000).alias("over_hour"),
    )


def replication_lag_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median, 95th and 99th percentile lag (rank error about 1/accuracy)."""
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    per_day = lags(spark, tables).groupBy("arrival_date").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    return per_day.select(
        "arrival_date",
        "messages",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def approx_distinct_keys_daily(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct changed keys per arrival day (HyperLogLog++, relative error ``rsd``)."""
    changes = distinct_changes(spark, tables, extra=("timestamp",), columns=["id_numeric"]).filter(
        F.col("id_numeric").isNotNull()
    )
    return changes.groupBy(utc_date("timestamp").alias("arrival_date")).agg(
        F.approx_count_distinct("id_numeric", rsd).cast("double").alias("distinct_keys")
    )


# ------------------------------------------------ expected results as DuckDB SQL

CHANGE_COUNTS_BY_DAY_OP_SQL = f"""
SELECT {S.utc_day('source_ts_ms')} AS day, op, count(*) AS messages
FROM ({S.flat_changes()}) GROUP BY 1, 2"""

REPLICATION_LAG_DAILY_SQL = f"""
SELECT arrival_date, count(*) AS messages, min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms,
       avg(lag_ms) AS avg_lag_ms, count(*) FILTER (WHERE lag_ms > 3600000) AS over_hour
FROM (SELECT {S.utc_arrival_day('ts')} AS arrival_date, (epoch_us(ts) // 1000) - source_ts_ms AS lag_ms
      FROM ({S.flat_changes()}) WHERE source_ts_ms IS NOT NULL AND ts IS NOT NULL)
GROUP BY 1"""

"""Per-key history jobs: versions, re-inserts, late arrivals, busiest keys, first sightings.

Sequential questions per key (rank, running maximum) use the segmented
scans of :mod:`keyfold.operators.ordered`, so a key holding a large share
of the log is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.latest import first_per_key
from keyfold.operators.ordered import prior_max, rank_in_key
from keyfold.plans import sql_common as S
from keyfold.plans.customers import BUSINESS, LOG_ORDER, distinct_changes, utc_date
from keyfold.session import run_folder


def keyed_changes(spark: SparkSession, tables: str, extra=(), columns=None) -> DataFrame:
    """Distinct change messages with a non-NULL decoded key (only ``columns`` kept, if given)."""
    cols = None if columns is None else ["id_numeric", *columns]
    return distinct_changes(spark, tables, extra=extra, columns=cols).filter(F.col("id_numeric").isNotNull())


def version_history(changes: DataFrame, segment_width: int | None = None) -> DataFrame:
    """Type-2 history: one row per change, numbered per key in arrival order."""
    opts = {"segment_width": segment_width} if segment_width else {}
    ranked = rank_in_key(changes, ["id_numeric"], LOG_ORDER, "version", with_total="_versions", **opts)
    return ranked.select(
        "id_numeric",
        "version",
        "partition",
        "offset",
        *[F.col(n).alias(n.lower()) for n in BUSINESS],
        "__op",
        "__deleted",
        "__source_ts_ms",
        (F.col("version") == F.col("_versions")).alias("is_current"),
    )


def key_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Full version history per customer key, written as a table and read back."""
    out = f"{run_folder(spark, 'key_version_history')}/customer_history"
    version_history(keyed_changes(spark, tables)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def reinserted_keys(spark: SparkSession, tables: str, segment_width: int | None = None) -> DataFrame:
    """Keys deleted and later inserted again: delete count and re-insert count.

    Whether a delete precedes each insert is a running maximum per key in
    arrival order, computed with the segmented scan, so a busy key is
    spread over many tasks; the counts are then plain aggregations.
    """
    changes = keyed_changes(spark, tables, columns=["__op"]).select(
        "id_numeric", "partition", "offset", "__op", F.when(F.col("__op") == "d", 1).alias("_is_delete")
    )
    opts = {"segment_width": segment_width} if segment_width else {}
    scanned = prior_max(changes, ["id_numeric"], LOG_ORDER, "_is_delete", "_delete_before", **opts)
    counts = scanned.groupBy("id_numeric").agg(
        F.count_if(F.col("__op") == "d").alias("deletes"),
        F.count_if((F.col("__op") == "c") & (F.col("_delete_before") == 1)).alias("reinserts"),
    )
    return counts.filter(F.col("reinserts") >= 1)


def late_change_report(spark: SparkSession, tables: str, segment_width: int | None = None) -> DataFrame:
    """Messages that arrived after a newer change of the same key, with how late they are."""
    changes = keyed_changes(spark, tables, columns=["__source_ts_ms"]).filter(F.col("__source_ts_ms").isNotNull())
    changes = changes.select("id_numeric", "partition", "offset", F.col("__source_ts_ms").alias("source_ts_ms"))
    opts = {"segment_width": segment_width} if segment_width else {}
    with_prior = prior_max(changes, ["id_numeric", "partition"], ["offset"], "source_ts_ms", "prior_max_ts_ms", **opts)
    late = with_prior.filter(F.col("prior_max_ts_ms") > F.col("source_ts_ms"))
    return late.select(
        "id_numeric",
        "partition",
        "offset",
        "source_ts_ms",
        "prior_max_ts_ms",
        (F.col("prior_max_ts_ms") - F.col("source_ts_ms")).alias("lateness_ms"),
    )


def top_changed_keys(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most change messages and their share of keyed messages."""
    counts = keyed_changes(spark, tables, columns=[]).groupBy("id_numeric").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.agg(F.sum("messages")).scalar()
    top = counts.orderBy(F.desc("messages"), F.asc("id_numeric")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("id_numeric")))
    return top.select(
        rank.cast("int").alias("rank"), "id_numeric", "messages", (F.col("messages") / total).alias("share")
    )


def new_customers_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Keys first seen per arrival day, split into snapshot and newly created."""
    changes = keyed_changes(spark, tables, extra=("timestamp",), columns=["__op"]).select(
        "id_numeric", "partition", "offset", "timestamp", "__op"
    )
    first = first_per_key(changes, ["id_numeric"], ["offset", "partition"], ["timestamp", "__op"])
    return first.groupBy(utc_date("timestamp").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("first_seen"),
        F.count_if(F.col("__op") == "r").alias("snapshot"),
        F.count_if(F.col("__op") == "c").alias("created"),
    )


# ------------------------------------------------ expected results as DuckDB SQL

_KEYED = f"SELECT * FROM ({S.flat_changes()}) WHERE id_numeric IS NOT NULL"

KEY_VERSION_HISTORY_SQL = f"""
SELECT id_numeric, CAST(row_number() OVER w AS INTEGER) AS version, part AS "partition", off AS "offset",
       first_name, last_name, email, phone, created_at, op AS __op, deleted AS __deleted,
       source_ts_ms AS __source_ts_ms,
       row_number() OVER w = count(*) OVER (PARTITION BY id_numeric) AS is_current
FROM ({_KEYED})
WINDOW w AS (PARTITION BY id_numeric ORDER BY off, part)"""

REINSERTED_KEYS_SQL = f"""
WITH k AS ({_KEYED}),
firsts AS (SELECT id_numeric, count(*) AS deletes, min((off, part)) AS first_d FROM k WHERE op = 'd'
           GROUP BY id_numeric)
SELECT f.id_numeric, f.deletes, count(*) AS reinserts
FROM k JOIN firsts f USING (id_numeric)
WHERE k.op = 'c' AND (k.off, k.part) > f.first_d
GROUP BY f.id_numeric, f.deletes"""

LATE_CHANGE_REPORT_SQL = f"""
SELECT id_numeric, "partition", "offset", source_ts_ms, prior_max_ts_ms,
       prior_max_ts_ms - source_ts_ms AS lateness_ms
FROM (
  SELECT id_numeric, part AS "partition", off AS "offset", source_ts_ms,
         max(source_ts_ms) OVER (PARTITION BY id_numeric, part ORDER BY off
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts_ms
  FROM ({_KEYED}) WHERE source_ts_ms IS NOT NULL)
WHERE prior_max_ts_ms > source_ts_ms"""

TOP_CHANGED_KEYS_SQL = f"""
WITH c AS (SELECT id_numeric, count(*) AS messages FROM ({_KEYED}) GROUP BY id_numeric)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, id_numeric) AS INTEGER) AS rank, id_numeric, messages,
       messages / (SELECT sum(messages) FROM c) AS share
FROM c ORDER BY messages DESC, id_numeric LIMIT 10"""

NEW_CUSTOMERS_DAILY_SQL = f"""
SELECT {S.utc_arrival_day('ts')} AS arrival_date, count(*) AS first_seen,
       count(*) FILTER (WHERE op = 'r') AS snapshot, count(*) FILTER (WHERE op = 'c') AS created
FROM ({_KEYED} QUALIFY row_number() OVER (PARTITION BY id_numeric ORDER BY off, part) = 1)
GROUP BY 1"""

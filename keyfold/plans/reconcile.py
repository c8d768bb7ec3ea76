"""Reconciling an existing target table with the state implied by the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.plans import sql_common as S
from keyfold.plans.customers import REPLICA_COLUMNS, log_table, table
from keyfold.plans.replication import soft_delete_replica


def reconcile(existing: DataFrame, implied: DataFrame) -> DataFrame:
    """Per key in either table: ``replica_only``, ``log_only``, ``same`` or ``differs``,
    with the sorted names of the differing columns."""
    values = REPLICA_COLUMNS[1:]
    a = existing.select("id_numeric", F.struct(*values).alias("_a"), F.lit(True).alias("_in_a"))
    b = implied.select("id_numeric", F.struct(*values).alias("_b"), F.lit(True).alias("_in_b"))
    joined = a.join(b, "id_numeric", "full_outer")
    diffs = F.array_sort(
        F.array_compact(
            F.array(*[F.when(~F.col("_a").getField(v).eqNullSafe(F.col("_b").getField(v)), F.lit(v)) for v in values])
        )
    )
    status = (
        F.when(F.col("_in_b").isNull(), F.lit("replica_only"))
        .when(F.col("_in_a").isNull(), F.lit("log_only"))
        .when(F.size(diffs) == 0, F.lit("same"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        "id_numeric",
        status.alias("status"),
        F.when(status == "differs", diffs).otherwise(F.array().cast("array<string>")).alias("diff_columns"),
    )


def reconcile_replica_with_log(spark: SparkSession, tables: str) -> DataFrame:
    """Compare ``customer_replica`` with the soft-delete replica of the change log, key by key."""
    return reconcile(table(spark, tables, "customer_replica"), soft_delete_replica(log_table(spark, tables)))


# ------------------------------------------------ expected results as DuckDB SQL

_COLS = REPLICA_COLUMNS[1:]

RECONCILE_SQL = f"""
WITH l AS (SELECT {S.REPLICA_SELECT} FROM ({S.latest_by_key(S.flat_changes())})),
j AS (
  SELECT coalesce(r.id_numeric, l.id_numeric) AS id_numeric, r.id_numeric IS NOT NULL AS in_r,
         l.id_numeric IS NOT NULL AS in_l,
         list_sort(list_filter([{', '.join(f"CASE WHEN r.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in _COLS)}],
                   lambda x: x IS NOT NULL)) AS diffs
  FROM customer_replica r FULL OUTER JOIN l ON r.id_numeric = l.id_numeric)
SELECT id_numeric,
       CASE WHEN NOT in_l THEN 'replica_only' WHEN NOT in_r THEN 'log_only'
            WHEN len(diffs) = 0 THEN 'same' ELSE 'differs' END AS status,
       CASE WHEN in_l AND in_r AND len(diffs) > 0 THEN diffs ELSE CAST([] AS VARCHAR[]) END AS diff_columns
FROM j"""

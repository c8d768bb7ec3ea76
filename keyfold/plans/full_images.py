"""Jobs over full before/after change envelopes, and over several source shards.

A ``full`` envelope carries both row images, the operation and the source
commit time.  The key comes from the after-image, or from the before-image
when there is no after-image (a delete).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.keys import unsigned_key
from keyfold.functions.records import LATE_IMAGE_FIELDS, parse_full
from keyfold.operators.latest import latest_per_key
from keyfold.operators.ordered import previous_row
from keyfold.plans import sql_common as S
from keyfold.plans.customers import BUSINESS, LOG_ORDER, decoded_changes, is_true, log_table
from keyfold.session import run_folder
from keyfold.sinks import keyed_table
from keyfold.sources.logs import one_per_offset, stream_log
from keyfold.streaming.replicator import Replicator, run_until_caught_up

IMAGE_FIELDS = BUSINESS + [n for n, _ in LATE_IMAGE_FIELDS]

AFTER_REPLICA_SCHEMA = T.StructType(
    [
        T.StructField("id_numeric", T.LongType(), False),
        T.StructField("first_name", T.StringType(), True),
        T.StructField("last_name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("phone", T.StringType(), True),
        T.StructField("created_at", T.LongType(), True),
        T.StructField("segment", T.StringType(), True),
        T.StructField("credit_limit", T.DoubleType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("source_ts_ms", T.LongType(), True),
        T.StructField("deleted", T.BooleanType(), True),
    ]
)


def image_key(after: Column, before: Column) -> Column:
    """Decoded key of the after-image, or of the before-image when there is none."""
    return F.when(after.isNotNull(), unsigned_key(after.getField("ID").getField("value"))).otherwise(
        unsigned_key(before.getField("ID").getField("value"))
    )


def full_changes(log: DataFrame) -> DataFrame:
    """Parsed full envelopes with ``id_numeric``, ``before``, ``after``, ``op``, ``source_ts_ms``."""
    parsed = parse_full(log, keep=LOG_ORDER)
    return parsed.withColumn("id_numeric", image_key(F.col("after"), F.col("before")))


def current_image_rows(parsed: DataFrame) -> DataFrame:
    """Row of each change as the table should show it after the change.

    A delete shows its before-image (NULLs when absent) flagged deleted;
    any other change shows its after-image.
    """
    is_delete = F.col("op").eqNullSafe(F.lit("d"))
    image = F.when(is_delete, F.col("before")).otherwise(F.col("after"))
    return parsed.select(
        "id_numeric",
        *[image.getField(n).alias(n.lower()) for n in IMAGE_FIELDS],
        "op",
        "source_ts_ms",
        is_delete.alias("deleted"),
        *LOG_ORDER,
    )


def after_image_replica(log: DataFrame) -> DataFrame:
    rows = current_image_rows(full_changes(log)).filter(F.col("id_numeric").isNotNull())
    cols = AFTER_REPLICA_SCHEMA.fieldNames()
    return latest_per_key(rows, ["id_numeric"], LOG_ORDER, cols[1:])


def replicate_after_images(spark: SparkSession, tables: str) -> DataFrame:
    """Soft-delete replica from full envelopes, keeping columns added later at the source.

    Runs as a stream over the log into a keyed table with its own checkpoint.
    """
    work = run_folder(spark, "replicate_after_images")
    sink = Replicator(
        target=f"{work}/customers",
        prepare=lambda batch: current_image_rows(full_changes(batch)),
        keys=["id_numeric"],
        schema=AFTER_REPLICA_SCHEMA,
        identity=f"{work}/checkpoints/customers",
    )
    run_until_caught_up(stream_log(spark, tables, "after_log.parquet"), sink, f"{work}/checkpoints/customers")
    return keyed_table.read_keyed_table(spark, sink.target)


def _images_differ(a: Column, b: Column) -> Column:
    diff = F.lit(False)
    for n in ["ID", *IMAGE_FIELDS]:
        diff = diff | ~a.getField(n).eqNullSafe(b.getField(n))
    return diff


def before_after_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Updates and deletes whose before-image does not match the key's previous after-image.

    reason: ``no_previous`` (first message of the key), ``previous_deleted``
    (the previous message has no after-image) or ``differs``.
    """
    parsed = full_changes(log_table(spark, tables, "after_log"))
    msgs = one_per_offset(
        parsed.filter(F.col("id_numeric").isNotNull() & F.col("op").isNotNull()).select(
            "id_numeric", "partition", "offset", "op", "before", "after"
        )
    )
    with_prev = previous_row(msgs, ["id_numeric"], LOG_ORDER, ["after"])
    checked = with_prev.filter(F.col("op").isin("u", "d") & F.col("before").isNotNull())
    reason = (
        F.when(~F.col("prev_exists"), F.lit("no_previous"))
        .when(F.col("prev_after").isNull(), F.lit("previous_deleted"))
        .when(_images_differ(F.col("before"), F.col("prev_after")), F.lit("differs"))
    )
    return (
        checked.select("id_numeric", "partition", "offset", "op", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def changed_columns_per_update(spark: SparkSession, tables: str) -> DataFrame:
    """For each update with both images, the sorted names of the business columns that changed."""
    parsed = full_changes(log_table(spark, tables, "after_log"))
    updates = one_per_offset(
        parsed.filter(
            (F.col("op") == F.lit("u")) & F.col("before").isNotNull() & F.col("after").isNotNull()
        ).select("id_numeric", "partition", "offset", "before", "after")
    )
    names = [
        F.when(~F.col("before").getField(n).eqNullSafe(F.col("after").getField(n)), F.lit(n))
        for n in IMAGE_FIELDS
    ]
    changed = F.array_sort(F.array_compact(F.array(*names)))
    return updates.select(
        "id_numeric", "partition", "offset", changed.alias("changed"), F.size(changed).alias("n_changed")
    )


SHARD_COLUMNS = ["first_name", "last_name", "email", "phone", "created_at", "deleted", "source_ts_ms"]


def flat_shard_rows(log: DataFrame, envelope: str) -> DataFrame:
    parsed = decoded_changes(log, envelope)
    return parsed.select(
        "id_numeric",
        *[F.col(n).alias(n.lower()) for n in BUSINESS],
        is_true("__deleted").alias("deleted"),
        F.col("__source_ts_ms").alias("source_ts_ms"),
        *LOG_ORDER,
    )


def full_shard_rows(log: DataFrame) -> DataFrame:
    return current_image_rows(full_changes(log)).select("id_numeric", *SHARD_COLUMNS, *LOG_ORDER)


SHARDS = {"change_log": "wrapped", "bare_log": "bare", "after_log": "full"}


def shard_rows(log: DataFrame, shape: str) -> DataFrame:
    return full_shard_rows(log) if shape == "full" else flat_shard_rows(log, shape)


def replicate_all_shards(spark: SparkSession, tables: str) -> DataFrame:
    """One current customer table from three shards captured in three envelope shapes.

    Each shard is replicated by its own stream (own checkpoint) into its own
    keyed table; the current table takes, per key, the shard row with the
    greatest source time (NULL lowest; ties by shard name ascending) and is
    written as one keyed table.
    """
    work = run_folder(spark, "replicate_all_shards")
    schema = T.StructType(
        [T.StructField("id_numeric", T.LongType(), False)]
        + [f for f in AFTER_REPLICA_SCHEMA.fields if f.name in SHARD_COLUMNS]
    )
    schema = T.StructType([schema["id_numeric"]] + [schema[c] for c in SHARD_COLUMNS])
    per_shard = []
    names = sorted(SHARDS)
    for name, shape in SHARDS.items():
        sink = Replicator(
            target=f"{work}/{name}",
            prepare=lambda batch, shape=shape: shard_rows(batch, shape),
            keys=["id_numeric"],
            schema=schema,
            identity=f"{work}/checkpoints/{name}",
        )
        run_until_caught_up(stream_log(spark, tables, f"{name}.parquet"), sink, f"{work}/checkpoints/{name}")
        rank = len(names) - names.index(name)
        per_shard.append(
            keyed_table.read_keyed_table(spark, sink.target).withColumn("log", F.lit(name)).withColumn(
                "_rank", F.lit(rank)
            )
        )
    union = per_shard[0]
    for other in per_shard[1:]:
        union = union.unionByName(other)
    current = latest_per_key(union, ["id_numeric"], ["source_ts_ms", "_rank"], [*SHARD_COLUMNS, "log"])
    target = f"{work}/customers_all"
    out_schema = T.StructType(list(schema.fields) + [T.StructField("log", T.StringType(), True)])
    keyed_table.create_keyed_table(
        spark, target, out_schema, ["id_numeric"], 3,
        order=T.StructType([T.StructField("source_ts_ms", T.LongType()), T.StructField("_rank", T.IntegerType())]),
    )
    keyed_table.upsert_batch(spark, current.withColumn("_rank", F.lit(0)), target, 0)
    return keyed_table.read_keyed_table(spark, target)


# ------------------------------------------------ expected results as DuckDB SQL

_IMAGE = ["first_name", "last_name", "email", "phone", "created_at", "segment", "credit_limit"]


def _current(col: str) -> str:
    return f"CASE WHEN op = 'd' THEN before_{col} ELSE after_{col} END AS {col}"


AFTER_IMAGE_REPLICA_SQL = f"""
SELECT id_numeric, {', '.join(_current(c) for c in _IMAGE)}, op, source_ts_ms, coalesce(op = 'd', false) AS deleted
FROM ({S.latest_by_key(S.full_changes())})"""

CHANGED_COLUMNS_SQL = f"""
SELECT id_numeric, "partition", "offset", changed, CAST(len(changed) AS INTEGER) AS n_changed FROM (
  SELECT id_numeric, part AS "partition", off AS "offset",
         list_sort(list_filter([{', '.join(
             f"CASE WHEN before_{c} IS DISTINCT FROM after_{c} THEN '{c.upper()}' END" for c in _IMAGE)}],
             lambda x: x IS NOT NULL)) AS changed
  FROM ({S.full_changes()}) WHERE op = 'u' AND has_before AND after_present)"""

_DIFFERS = " OR ".join(
    [f"before_{c} IS DISTINCT FROM prev_{c}" for c in _IMAGE + ["id_bytes", "id_scale"]]
)

BEFORE_AFTER_CONSISTENCY_SQL = f"""
SELECT id_numeric, "partition", "offset", op, reason FROM (
  SELECT id_numeric, part AS "partition", off AS "offset", op, has_before,
         CASE WHEN rn = 1 THEN 'no_previous' WHEN NOT prev_present THEN 'previous_deleted'
              WHEN {_DIFFERS} THEN 'differs' END AS reason
  FROM (
    SELECT *, row_number() OVER w AS rn, lag(after_present) OVER w AS prev_present,
           {', '.join(f"lag(after_{c}) OVER w AS prev_{c}" for c in _IMAGE + ["id_bytes", "id_scale"])}
    FROM ({S.full_changes()}) WHERE id_numeric IS NOT NULL AND op IS NOT NULL
    WINDOW w AS (PARTITION BY id_numeric ORDER BY off, part)))
WHERE op IN ('u', 'd') AND has_before AND reason IS NOT NULL"""

_FLAT_SHARD = """SELECT id_numeric, first_name, last_name, email, phone, created_at,
       coalesce(deleted = 'true', false) AS deleted, source_ts_ms, '{name}' AS log
FROM ({latest})"""

ALL_SHARDS_SQL = f"""
SELECT id_numeric, first_name, last_name, email, phone, created_at, deleted, source_ts_ms, log FROM (
  {_FLAT_SHARD.format(name='change_log', latest=S.latest_by_key(S.flat_changes('change_log')))}
  UNION ALL
  {_FLAT_SHARD.format(name='bare_log', latest=S.latest_by_key(S.flat_changes('bare_log', '$')))}
  UNION ALL
  SELECT id_numeric, {', '.join(_current(c) for c in _IMAGE[:5])}, coalesce(op = 'd', false) AS deleted,
         source_ts_ms, 'after_log' AS log
  FROM ({S.latest_by_key(S.full_changes())}))
QUALIFY row_number() OVER (PARTITION BY id_numeric ORDER BY source_ts_ms DESC NULLS LAST, log) = 1"""

"""Per-micro-batch reports over the recorded batches of a past streaming run.

A batch is the set of messages inside the offset ranges its checkpoint
recorded; batches that got nothing are listed too.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.plans import sql_common as S
from keyfold.plans.customers import LOG_ORDER, decoded_changes, distinct_messages, is_true, log_table, table
from keyfold.session import run_folder
from keyfold.sources.batches import assign_batches, assign_commits, batch_ids
from keyfold.streaming.replay import replay_recorded_batches

log = logging.getLogger("keyfold.batches")

FLAGSHIP = "replica_soft_delete"


def batch_messages(spark: SparkSession, tables: str, checkpoint: str = FLAGSHIP, columns=("value",)) -> DataFrame:
    """Distinct messages of a checkpoint's batches, tagged with ``batch_id``."""
    ranges = table(spark, tables, "offset_ranges")
    log_df = log_table(spark, tables, spread=False)
    msgs = distinct_messages(log_df, ("topic", "partition", "offset", *columns))
    return assign_batches(msgs, ranges, checkpoint)


def batch_changes(
    spark: SparkSession, tables: str, checkpoint: str = FLAGSHIP, columns=("id_numeric", "__deleted")
) -> DataFrame:
    """Parsed, key-decoded messages of a checkpoint's batches (only ``columns`` kept)."""
    ranges = table(spark, tables, "offset_ranges")
    log_df = log_table(spark, tables).select("topic", "partition", "offset", "value")
    parsed = decoded_changes(log_df, keep=("topic", "partition", "offset")).select(
        "topic", "partition", "offset", *columns
    )
    return assign_batches(parsed.dropDuplicates(["topic", "partition", "offset"]), ranges, checkpoint)


def all_batches(spark: SparkSession, tables: str, checkpoint: str = FLAGSHIP) -> DataFrame:
    return batch_ids(table(spark, tables, "offset_ranges"), checkpoint)


def null_key_counts_by_batch(spark: SparkSession, tables: str, checkpoint: str = FLAGSHIP) -> DataFrame:
    """Per batch: messages, tombstones and messages whose key is NULL (dropped before the upsert)."""
    ranges = table(spark, tables, "offset_ranges")
    log_df = log_table(spark, tables).select("topic", "partition", "offset", "value")
    parsed = decoded_changes(log_df, keep=("topic", "partition", "offset", "value")).select(
        "topic", "partition", "offset", "id_numeric", F.col("value").isNull().alias("_tomb")
    )
    msgs = assign_batches(parsed.dropDuplicates(["topic", "partition", "offset"]), ranges, checkpoint)
    counted = (
        msgs.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("_tomb").alias("tombstones"),
            F.count_if(F.col("id_numeric").isNull()).alias("null_keys"),
        )
    )
    return _every_batch(spark, tables, checkpoint, counted, ["messages", "tombstones", "null_keys"])


def _every_batch(spark, tables, checkpoint, counted: DataFrame, zero_cols: list[str]) -> DataFrame:
    ids = all_batches(spark, tables, checkpoint)
    out = ids.join(counted, "batch_id", "left")
    return out.select("batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in zero_cols])


def batch_change_summary(spark: SparkSession, tables: str, checkpoint: str = FLAGSHIP) -> DataFrame:
    """Per batch: keyed messages, keys touched, keys new to the table and keys left deleted."""
    msgs = batch_changes(spark, tables, checkpoint).filter(F.col("id_numeric").isNotNull())
    per_key = msgs.groupBy("batch_id", "id_numeric").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by("__deleted", F.struct(*LOG_ORDER)).alias("_last_deleted"),
    )
    per_key = per_key.withColumn("_first_batch", F.min("batch_id").over(Window.partitionBy("id_numeric")))
    counted = per_key.groupBy("batch_id").agg(
        F.sum("n").alias("messages"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("batch_id") == F.col("_first_batch")).alias("new_keys"),
        F.count_if(is_true("_last_deleted")).alias("deleted_keys"),
    )
    return _every_batch(spark, tables, checkpoint, counted, ["messages", "keys", "new_keys", "deleted_keys"])


def replica_size_by_batch(spark: SparkSession, tables: str, checkpoint: str = FLAGSHIP) -> DataFrame:
    """Size of the soft-delete replica, and of its live part, after each batch.

    Each key contributes +1 key at its first batch and +1/-1 live key when
    its latest record changes between flagged and not flagged; the sizes are
    the running sums of these changes over the batch sequence.
    """
    msgs = batch_changes(spark, tables, checkpoint).filter(F.col("id_numeric").isNotNull())
    last = msgs.groupBy("batch_id", "id_numeric").agg(
        F.max(F.struct(*LOG_ORDER, (~is_true("__deleted")).alias("live"))).alias("_last")
    )
    by_key = Window.partitionBy("id_numeric").orderBy("batch_id")
    state = last.withColumn(
        "_state", F.max("_last").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    state = state.withColumn("_live", F.col("_state.live").cast("int")).withColumn(
        "_prev_live", F.lag("_live").over(by_key)
    )
    deltas = state.groupBy("batch_id").agg(
        F.count_if(F.col("_prev_live").isNull()).alias("d_keys"),
        F.sum(F.col("_live") - F.coalesce(F.col("_prev_live"), F.lit(0))).alias("d_live"),
    )
    ids = all_batches(spark, tables, checkpoint).join(deltas, "batch_id", "left")
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ids.select(
        "batch_id",
        F.sum(F.coalesce("d_keys", F.lit(0))).over(running).cast("bigint").alias("keys"),
        F.sum(F.coalesce("d_live", F.lit(0))).over(running).cast("bigint").alias("live_keys"),
    )


def batch_row_counts(spark: SparkSession, tables: str, checkpoint: str = "replica_ignore_deletes") -> DataFrame:
    """Per batch of the delete-skipping replication: rows received and rows to write."""
    ranges = table(spark, tables, "offset_ranges")
    tagged = assign_batches(log_table(spark, tables), ranges, checkpoint)
    parsed = decoded_changes(tagged, keep=("batch_id",))
    counted = parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if((F.col("__deleted") != "true") & F.col("id_numeric").isNotNull()).alias("rows_to_write"),
    )
    return _every_batch(spark, tables, checkpoint, counted, ["rows_received", "rows_to_write"])


def batch_preview(spark: SparkSession, tables: str, checkpoint: str = FLAGSHIP, rows: int = 20) -> DataFrame:
    """Show each batch's id and up to ``rows`` of its rows before the write.

    The recorded batches are replayed through the flagship replicator with
    previews on (printed untruncated before each write); the result lists,
    per batch, its message count and how many rows were shown.
    """
    from keyfold.plans.replication import _replay_into_table

    work = run_folder(spark, "batch_preview")
    _replay_into_table(spark, tables, checkpoint, work, preview_rows=rows)
    counted = batch_messages(spark, tables, checkpoint, columns=()).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_in_batch")
    )
    out = _every_batch(spark, tables, checkpoint, counted, ["rows_in_batch"])
    return out.withColumn("rows_shown", F.least(F.lit(rows), F.col("rows_in_batch")).cast("int"))


def batch_row_estimate(
    spark: SparkSession, tables: str, checkpoint: str = FLAGSHIP, timeout_ms: int = 1000, confidence: float = 0.95
) -> DataFrame:
    """Per batch, a time-bounded approximate row count; a failed estimate is logged, not fatal."""
    estimates: list[tuple[int, int | None, str]] = []

    def estimate(batch: DataFrame, batch_id: int) -> None:
        try:
            partial = batch._jdf.toJavaRDD().countApprox(timeout_ms, confidence)  # counts in the JVM; no row goes to Python
            estimates.append((batch_id, round(partial.initialValue().mean()), "ok"))
        except Exception as exc:  # an estimate must never stop the stream
            log.warning("row estimate of batch %s failed: %s", batch_id, exc)
            estimates.append((batch_id, None, "failed"))

    work = run_folder(spark, "batch_row_estimate")
    ranges = table(spark, tables, "offset_ranges")
    msgs = distinct_messages(log_table(spark, tables, spread=False), ("topic", "partition", "offset"))
    replay_recorded_batches(spark, msgs, ranges, checkpoint, f"{work}/staged", estimate)
    return spark.createDataFrame(estimates, "batch_id bigint, approx_rows bigint, status string")


def skip_empty_batch(spark: SparkSession, tables: str, checkpoint: str = FLAGSHIP) -> DataFrame:
    """Replay a run's batches through the flagship replicator; list what each batch did.

    ``status`` is ``written`` or ``empty`` (nothing received, nothing written).
    """
    from keyfold.plans.replication import _replay_into_table

    work = run_folder(spark, "skip_empty_batch")
    sink = _replay_into_table(spark, tables, checkpoint, work)
    rows = [(r.batch_id, r.status, r.received, r.written) for r in sink.reports]
    return spark.createDataFrame(rows, "batch_id bigint, status string, rows_received bigint, rows_written bigint")


#: Where the change record of each log says when the source committed it.
SOURCE_TIME = {"change_log": "payload.__source_ts_ms", "bare_log": "__source_ts_ms", "after_log": "payload.source.ts_ms"}


def _source_times(log_df: DataFrame, path: str) -> DataFrame:
    """The position of each message and its source time in epoch milliseconds; null if it has none."""
    schema = "bigint"
    for name in reversed(path.split(".")):
        schema = f"struct<`{name}`: {schema}>"
    time = F.from_json(F.col("value").cast("string"), schema)
    for name in path.split("."):
        time = time.getField(name)
    return log_df.select("topic", "partition", "offset", time.alias("source_ms"))


def commit_delay_by_batch(spark: SparkSession, tables: str) -> DataFrame:
    """For each recorded batch of every query: how long its changes had waited since the source committed them."""
    ranges = table(spark, tables, "offset_ranges")
    logs = [_source_times(log_table(spark, tables, name), path) for name, path in SOURCE_TIME.items()]
    messages = logs[0].union(logs[1]).union(logs[2]).dropDuplicates(["topic", "partition", "offset"])
    delay = F.unix_millis("committed_at") - F.col("source_ms")
    counted = (
        assign_commits(messages, ranges)
        .groupBy("checkpoint", "batch_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("source_ms").alias("timed"),
            F.max(delay).alias("max_delay_ms"),
            F.avg(delay).alias("avg_delay_ms"),
        )
    )
    found = ranges.select("checkpoint", "batch_id").distinct().join(counted, ["checkpoint", "batch_id"], "left")
    return found.fillna(0, ["messages", "timed"])


# ------------------------------------------------ expected results as DuckDB SQL

_IDS = "SELECT DISTINCT batch_id FROM offset_ranges WHERE checkpoint = 'replica_soft_delete'"
_TAGGED = S.batches_of("replica_soft_delete")

NULL_KEY_COUNTS_BY_BATCH_SQL = f"""
SELECT i.batch_id, coalesce(c.messages, 0) AS messages, coalesce(c.tombstones, 0) AS tombstones,
       coalesce(c.null_keys, 0) AS null_keys
FROM ({_IDS}) i LEFT JOIN (
  SELECT batch_id, count(*) AS messages, count(*) FILTER (WHERE val IS NULL) AS tombstones,
         count(*) FILTER (WHERE id_numeric IS NULL) AS null_keys
  FROM ({_TAGGED}) GROUP BY batch_id) c USING (batch_id)"""

BATCH_CHANGE_SUMMARY_SQL = f"""
WITH t AS (SELECT * FROM ({_TAGGED}) WHERE id_numeric IS NOT NULL),
pk AS (
  SELECT batch_id, id_numeric, count(*) AS n, arg_max_null(deleted, (off, part)) AS last_deleted,
         min(batch_id) OVER (PARTITION BY id_numeric) AS first_batch
  FROM t GROUP BY batch_id, id_numeric)
SELECT i.batch_id, CAST(coalesce(sum(n), 0) AS BIGINT) AS messages, count(pk.id_numeric) AS keys,
       count(*) FILTER (WHERE pk.batch_id = first_batch) AS new_keys,
       count(*) FILTER (WHERE last_deleted = 'true') AS deleted_keys
FROM ({_IDS}) i LEFT JOIN pk USING (batch_id)
GROUP BY i.batch_id"""

REPLICA_SIZE_BY_BATCH_SQL = f"""
WITH t AS (SELECT * FROM ({_TAGGED}) WHERE id_numeric IS NOT NULL)
SELECT i.batch_id,
       (SELECT count(DISTINCT id_numeric) FROM t WHERE t.batch_id <= i.batch_id) AS keys,
       (SELECT count(*) FROM (
          SELECT arg_max_null(deleted, (off, part)) AS d FROM t WHERE t.batch_id <= i.batch_id GROUP BY id_numeric)
        WHERE d IS DISTINCT FROM 'true') AS live_keys
FROM ({_IDS}) i"""

BATCH_PREVIEW_SQL = f"""
SELECT i.batch_id, coalesce(c.n, 0) AS rows_in_batch, CAST(least(20, coalesce(c.n, 0)) AS INTEGER) AS rows_shown
FROM ({_IDS}) i LEFT JOIN (SELECT batch_id, count(*) AS n FROM ({_TAGGED}) GROUP BY batch_id) c USING (batch_id)"""

BATCH_ROW_COUNTS_SQL = f"""
SELECT i.batch_id, coalesce(c.rows_received, 0) AS rows_received, coalesce(c.rows_to_write, 0) AS rows_to_write
FROM (SELECT DISTINCT batch_id FROM offset_ranges WHERE checkpoint = 'replica_ignore_deletes') i
LEFT JOIN (
  SELECT r.batch_id, count(*) AS rows_received,
         count(*) FILTER (WHERE c.deleted <> 'true' AND c.id_numeric IS NOT NULL) AS rows_to_write
  FROM change_log l
  JOIN offset_ranges r ON r.checkpoint = 'replica_ignore_deletes' AND r."partition" = l."partition"
   AND l."offset" >= r.start_offset AND l."offset" < r.end_offset
  JOIN ({S.flat_changes()}) c ON c.part = l."partition" AND c.off = l."offset"
  GROUP BY r.batch_id) c USING (batch_id)"""

SKIPPED_EMPTY_BATCHES_SQL = f"""
SELECT i.batch_id, CASE WHEN coalesce(c.received, 0) = 0 THEN 'empty' ELSE 'written' END AS status,
       coalesce(c.received, 0) AS rows_received, coalesce(c.written, 0) AS rows_written
FROM ({_IDS}) i
LEFT JOIN (
  SELECT r.batch_id, count(*) AS received, count(*) FILTER (WHERE c.id_numeric IS NOT NULL) AS written
  FROM change_log l
  JOIN offset_ranges r ON r.checkpoint = 'replica_soft_delete' AND r."partition" = l."partition"
   AND l."offset" >= r.start_offset AND l."offset" < r.end_offset
  JOIN ({S.flat_changes()}) c ON c.part = l."partition" AND c.off = l."offset"
  GROUP BY r.batch_id) c USING (batch_id)"""


def _timed(log_name: str, path: str) -> str:
    return f"""SELECT l.topic, d.part, d.off, {S.integer_field('d.v', path)} AS source_ms
    FROM ({S.distinct_docs(log_name)}) d, (SELECT any_value(topic) AS topic FROM {log_name}) l"""


COMMIT_DELAY_SQL = f"""
WITH m AS ({_timed('change_log', '$.payload.__source_ts_ms')} UNION ALL {_timed('bare_log', '$.__source_ts_ms')}
           UNION ALL {_timed('after_log', '$.payload.source.ts_ms')}),
waits AS (
  SELECT r.checkpoint, r.batch_id, m.off, source_ms, floor(epoch_us(r.committed_at) / 1000)::BIGINT - source_ms AS delay
  FROM offset_ranges r LEFT JOIN m
    ON m.topic = r.topic AND m.part = r."partition" AND m.off >= r.start_offset AND m.off < r.end_offset)
SELECT checkpoint, batch_id, count(off) AS messages, count(source_ms) AS timed,
       max(delay) AS max_delay_ms, avg(delay) AS avg_delay_ms
FROM waits GROUP BY ALL"""

"""Windowed change counts and de-duplication over a change stream.

* :func:`change_counts_by_window` -- counts per operation in tumbling
  source-time windows, kept in streaming state with no watermark, so every
  message is counted however late it arrives; each micro-batch's updated
  counts are upserted into a keyed table.
* :func:`watermarked_change_counts` -- the same counts, but windows are
  closed (emitted once, in append mode) when the watermark passes them and
  later messages are dropped; state stays bounded.
* :func:`dedupe_redeliveries` -- drops a message seen again (same partition
  and bytes) within some hours; state stays bounded and no message is too late.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.records import parse_changes, record_schema
from keyfold.sinks import keyed_table

#: Milliseconds either side of 1970 that a timestamp can hold, less a day so that window ends fit too.
TIME_LIMIT_MS = (2**63 - 1) // 1000 - 86_400_000

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so that it may outgrow the executors' memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _events(stream: DataFrame) -> DataFrame:
    """Source time (as ``event_time``) and op of each wrapped change with a source time."""
    parsed = parse_changes(stream, record_schema(), "wrapped", keep=["partition", "offset", "timestamp"])
    ms = F.col("__source_ts_ms")
    # times outside the timestamp range (mistyped values) count as missing rather than failing the query
    in_range = ms.between(F.lit(-TIME_LIMIT_MS), F.lit(TIME_LIMIT_MS))
    return parsed.select(
        F.when(in_range, F.timestamp_millis(ms)).alias("event_time"), F.col("__op").alias("op"), "partition",
        "offset", "timestamp",
    ).filter(F.col("event_time").isNotNull())


WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("messages", T.LongType(), True),
    ]
)
WINDOW_ORDER = T.StructType([T.StructField("batch_id", T.LongType(), True)])


def window_counts(events: DataFrame, width: str = "5 minutes") -> DataFrame:
    w = F.window("event_time", width)
    return events.groupBy(w.alias("w"), "op").agg(F.count(F.lit(1)).alias("messages")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op", "messages"
    )


def change_counts_by_window(
    spark: SparkSession,
    stream: DataFrame,
    target: str,
    checkpoint: str,
    width: str = "5 minutes",
):
    """Maintain counts per (window, op) in the keyed table ``target`` from a log stream.

    Repeated copies of a message (same partition and offset, as overlapping
    exports produce) are counted once.  Nothing has a watermark, since one would
    drop messages that come late; the positions seen are kept on disk.
    """
    counts = window_counts(_events(stream).dropDuplicates(["partition", "offset"]), width)
    keyed_table.ensure_table(
        spark, target, WINDOW_SCHEMA, ["window_start", "op"], 8, order=WINDOW_ORDER, identity=checkpoint
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # the batch is the output of stateful operators; keep it for the two actions below
        # so the micro-batch is not computed twice (it holds only the windows it changed)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            keyed_table.upsert_batch(spark, rows, target, batch_id + 1, allow_null_keys=True)
        finally:
            batch.unpersist()

    with _state_on_disk(spark):
        query = (
            counts.writeStream.outputMode("update")
            .foreachBatch(upsert)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return query


def watermarked_change_counts(
    stream: DataFrame, output: str, checkpoint: str, width: str = "5 minutes", delay: str = "1 hour"
):
    """Append closed (window, op) counts to Parquet at ``output``; later messages are dropped.

    One event-time watermark bounds both the window state and the
    de-duplication of repeated copies of a message, which share their
    source time.
    """
    events = (
        _events(stream).withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["partition", "offset"])
    )
    counts = window_counts(events, width)
    query = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def dedupe_redeliveries(stream: DataFrame, output: str, checkpoint: str, delay: str = "3 hours"):
    """Append messages to ``output`` unless the same bytes were read from the same partition within ``delay``.

    The delay runs on the time at which this query reads a message, not on the message's own time:
    the state stays bounded, and a message that arrives late is kept like any other. Tombstones have
    no bytes to compare; each one is kept, once for its log position.
    """
    content = F.coalesce(F.sha2("value", 256), F.col("offset").cast("string"))
    kept = (
        stream.withColumn("content", content)
        .withColumn("read_at", F.current_timestamp())
        .withWatermark("read_at", delay)
        .dropDuplicatesWithinWatermark(["partition", "content"])
    )
    query = (
        kept.select("key", "value", "topic", "partition", "offset", "timestamp")
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query

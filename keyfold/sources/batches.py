"""Recorded micro-batches.

A streaming query commits, per micro-batch, one half-open offset range
``[start_offset, end_offset)`` per ``(topic, partition)``.  Given those
ranges (columns ``checkpoint, batch_id, topic, partition, start_offset,
end_offset``) the messages of every batch can be recovered from the log.

The range lookup is an equi-join on ``(topic, partition, offset bucket)``
followed by the range predicate: each range is listed once per bucket of
``bucket_width`` offsets that it covers, so the join never compares a message
with more than the few ranges of its own bucket.  The range side is small
and Spark's adaptive execution broadcasts it when its measured size is under
the broadcast threshold; otherwise both sides shuffle on the join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def checkpoint_ranges(ranges: DataFrame, checkpoint: str) -> DataFrame:
    """The ranges recorded by one checkpoint."""
    return ranges.filter(F.col("checkpoint") == F.lit(checkpoint)).select(
        "batch_id", "topic", "partition", "start_offset", "end_offset"
    )


def batch_ids(ranges: DataFrame, checkpoint: str) -> DataFrame:
    """Every batch id of a checkpoint, empty batches included."""
    return checkpoint_ranges(ranges, checkpoint).select("batch_id").distinct()


def _join_ranges(log: DataFrame, ranges: DataFrame, keep: list[str], how: str, bucket_width: int) -> DataFrame:
    """``log`` joined with the ranges that its messages fall into; ``keep`` names columns of ``ranges`` to keep."""
    w = F.lit(bucket_width).cast("bigint")
    r = ranges.filter(F.col("end_offset") > F.col("start_offset"))
    r = r.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                F.floor(F.col("start_offset") / w).cast("bigint"),
                F.floor((F.col("end_offset") - 1) / w).cast("bigint"),
            )
        ),
    ).select(
        F.col("topic").alias("_r_topic"),
        F.col("partition").alias("_r_partition"),
        "_bucket",
        *keep,
        "start_offset",
        "end_offset",
    )
    m = log.withColumn("_bucket", F.floor(F.col("offset") / w).cast("bigint"))
    cond = (
        (m["topic"] == r["_r_topic"])
        & (m["partition"] == r["_r_partition"])
        & (m["_bucket"] == r["_bucket"])
        & (m["offset"] >= r["start_offset"])
        & (m["offset"] < r["end_offset"])
    )
    return m.join(r, cond, how).drop("_bucket", "_r_topic", "_r_partition", "start_offset", "end_offset")


def assign_batches(
    log: DataFrame,
    ranges: DataFrame,
    checkpoint: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Messages of ``log`` that a checkpoint read, with their ``batch_id``.

    Messages outside every range of the checkpoint are not returned.
    """
    return _join_ranges(log, checkpoint_ranges(ranges, checkpoint), ["batch_id"], "inner", bucket_width)


def assign_commits(log: DataFrame, ranges: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Messages of ``log`` with the ``checkpoint``, ``batch_id`` and ``committed_at`` of every range they fall into."""
    return _join_ranges(log, ranges, ["checkpoint", "batch_id", "committed_at"], "inner", bucket_width)


def missed_messages(
    log: DataFrame,
    ranges: DataFrame,
    checkpoint: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Messages of ``log`` that a checkpoint never read: those outside all its ranges."""
    return _join_ranges(log, checkpoint_ranges(ranges, checkpoint), [], "left_anti", bucket_width)

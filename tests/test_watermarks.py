"""Watermarked streaming jobs checked by their properties."""

import os

from pyspark.sql import functions as F

from keyfold.plans import streams


def test_redeliveries_within_the_window_are_dropped(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    kept = streams.dedupe_within_watermark(spark, tables)
    log = spark.read.parquet(os.path.join(tables, "change_log.parquet"))
    # every kept message is a real log message, kept once
    assert kept.count() == kept.select("partition", "offset").distinct().count()
    assert kept.join(log, ["partition", "offset"], "left_anti").count() == 0
    # no two kept messages carry the same bytes in the same partition
    assert kept.filter(F.col("value").isNotNull()).groupBy("partition", "value").count().filter("count > 1").count() == 0
    # every non-tombstone message is represented by a kept copy of its bytes
    missing = (
        log.filter(F.col("value").isNotNull())
        .join(kept.select("partition", "value"), ["partition", "value"], "left_anti")
        .count()
    )
    assert missing == 0


def test_watermarked_counts_never_exceed_the_full_counts(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    closed = streams.change_rate_watermarked(spark, tables)
    full = streams.change_rate_windows(spark, tables)
    cond = (F.col("c.window_start") == F.col("f.window_start")) & F.col("c.op").eqNullSafe(F.col("f.op"))
    joined = closed.alias("c").join(full.alias("f"), cond, "left")
    assert joined.filter(F.col("f.messages").isNull() | (F.col("c.messages") > F.col("f.messages"))).count() == 0
    assert closed.agg(F.max("window_end")).first()[0] <= full.agg(F.max("window_end")).first()[0]

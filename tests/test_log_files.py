"""Streams over logs that come in several files, late, or without any rows."""

import pytest
from pyspark.sql import functions as F

from keyfold.plans import replication, streams
from keyfold.sinks import keyed_table
from keyfold.sources.logs import LOG_SCHEMA, read_log, stream_log
from keyfold.streaming import windows


@pytest.fixture()
def log(spark, tables):
    return spark.read.parquet(f"{tables}/change_log.parquet")


@pytest.fixture()
def by_partition(log, scratch):
    """The log as one file for each of its partitions, so that most messages come late."""
    for i, (partition,) in enumerate(log.select("partition").distinct().orderBy("partition").collect()):
        log.where(F.col("partition") == partition).coalesce(1).write.parquet(f"{scratch}/log/{i}.parquet")
    return f"{scratch}/log"


def test_a_folder_of_part_files_gives_the_rows_of_one_file(spark, tables, log, scratch):
    log.repartition(4).write.parquet(f"{scratch}/change_log.parquet")
    one, many = (replication.replicate_soft_delete(spark, t) for t in (tables, scratch))
    assert one.count() > 0 and one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_an_empty_log_gives_empty_tables(spark, scratch):
    spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.parquet(f"{scratch}/change_log.parquet")
    assert replication.replicate_soft_delete(spark, scratch).count() == 0
    assert streams.change_rate_windows(spark, scratch).count() == 0
    assert streams.archive_changes_by_day(spark, scratch).count() == 0


def test_windows_count_late_messages_across_a_restart(spark, tables, by_partition, scratch):
    target, checkpoint = f"{scratch}/counts", f"{scratch}/checkpoint"
    for pattern_files in (2, 1):  # the second run finds nothing new and must change nothing
        stream = stream_log(spark, by_partition, max_files_per_trigger=pattern_files, recursive=True)
        windows.change_counts_by_window(spark, stream, target, checkpoint)
    found, expected = keyed_table.read_keyed_table(spark, target), streams.change_rate_windows(spark, tables)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_redelivery_removal_keeps_late_messages_and_tombstones(spark, log, by_partition, scratch):
    stream = stream_log(spark, by_partition, max_files_per_trigger=1, recursive=True)
    windows.dedupe_redeliveries(stream, f"{scratch}/kept", f"{scratch}/checkpoint")
    kept = spark.read.parquet(f"{scratch}/kept")
    for column in ("value", "offset"):
        rows = lambda df: df.where(F.col("value").isNull() == F.lit(column == "offset")).select("partition", column)
        assert rows(kept).count() == rows(log).distinct().count() == rows(kept).distinct().count()


def test_archiving_again_from_the_start_adds_nothing(spark, tables, scratch):
    counts = []
    for run in range(2):
        streams.archive_changes(spark, tables, "change_log.parquet", f"{scratch}/archive", f"{scratch}/checkpoint{run}")
        counts.append(spark.read.parquet(f"{scratch}/archive").count())
    assert counts[0] == counts[1] == spark.read.parquet(f"{tables}/change_log.parquet").select("partition", "offset").distinct().count()


def test_replacing_a_filled_table_leaves_no_rows(spark, log, scratch):
    path, schema = f"{scratch}/table", log.select("offset", "topic").schema
    order = log.select("partition").schema
    for round_ in range(2):
        keyed_table.create_keyed_table(spark, path, schema, ["offset"], 3, order)
        assert keyed_table.read_keyed_table(spark, path).count() == 0
        keyed_table.upsert_batch(spark, log, path, 1)
        assert keyed_table.read_keyed_table(spark, path).count() > 0


def test_compacting_twice_keeps_the_rows(spark, log, scratch):
    path = f"{scratch}/table"
    keyed_table.create_keyed_table(spark, path, log.select("offset", "topic").schema, ["offset"], 3, log.select("partition").schema)
    keyed_table.upsert_batch(spark, log, path, 1)
    before = keyed_table.read_keyed_table(spark, path).count()
    bases = {keyed_table.compact_in_place(spark, path, 1)["base"]["folder"] for _ in range(2)}
    assert len(bases) == 2 and keyed_table.read_keyed_table(spark, path).count() == before


def test_messages_of_one_row_group_are_dealt_over_all_tasks(spark, log, scratch):
    log.coalesce(1).write.parquet(f"{scratch}/log")
    small = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        dealt = read_log(spark, f"{scratch}/log")
        held = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(held) == log.count()
    assert max(held) * spark.sparkContext.defaultParallelism < 2 * sum(held)

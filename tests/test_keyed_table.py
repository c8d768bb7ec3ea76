"""Keyed table: upserts, replays, compaction and identity."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.sinks import keyed_table as K

SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType(), True)]
)


def _batch(spark, rows):
    return spark.createDataFrame(rows, "id long, name string, offset long, partition int")


def _current(spark, path):
    return sorted(tuple(r) for r in K.read_keyed_table(spark, path).collect())


def test_latest_write_wins_and_nulls_replace(spark, scratch):
    path = f"{scratch}/t"
    K.create_keyed_table(spark, path, SCHEMA, ["id"], 3)
    K.upsert_batch(spark, _batch(spark, [(1, "a", 0, 0), (2, "b", 1, 0), (1, "a2", 2, 0)]), path, 1)
    K.upsert_batch(spark, _batch(spark, [(2, None, 3, 0), (3, "c", 4, 0)]), path, 2)
    assert _current(spark, path) == [(1, "a2"), (2, None), (3, "c")]


def test_replaying_a_write_changes_nothing(spark, scratch):
    path = f"{scratch}/t"
    K.create_keyed_table(spark, path, SCHEMA, ["id"], 3)
    first = _batch(spark, [(1, "a", 0, 0), (2, "b", 1, 0)])
    second = _batch(spark, [(1, "x", 5, 0)])
    K.upsert_batch(spark, first, path, 1)
    K.upsert_batch(spark, second, path, 2)
    before = _current(spark, path)
    K.upsert_batch(spark, second, path, 2)
    K.upsert_batch(spark, first, path, 1)
    assert _current(spark, path) == before == [(1, "x"), (2, "b")]


def test_order_is_log_position_not_write_order(spark, scratch):
    path = f"{scratch}/t"
    K.create_keyed_table(spark, path, SCHEMA, ["id"], 3)
    K.upsert_batch(spark, _batch(spark, [(1, "late", 9, 0)]), path, 1)
    K.upsert_batch(spark, _batch(spark, [(1, "early", 3, 0)]), path, 2)
    assert _current(spark, path) == [(1, "late")]


def test_null_keys_fail_the_write(spark, scratch):
    path = f"{scratch}/t"
    K.create_keyed_table(spark, path, SCHEMA, ["id"], 3)
    with pytest.raises(Exception):
        K.upsert_batch(spark, _batch(spark, [(None, "a", 0, 0)]), path, 1)


def test_compaction_keeps_the_current_rows(spark, scratch):
    path, compacted = f"{scratch}/t", f"{scratch}/c"
    K.create_keyed_table(spark, path, SCHEMA, ["id"], 3, identity="run-1")
    for seq in range(1, 5):
        K.upsert_batch(spark, _batch(spark, [(i, f"v{seq}", seq * 10 + i, 0) for i in range(seq)]), path, seq)
    K.compact(spark, path, compacted)
    assert _current(spark, compacted) == _current(spark, path)
    assert K.table_meta(spark, compacted)["identity"] == "run-1"
    K.upsert_batch(spark, _batch(spark, [(0, "after", 100, 0)]), compacted, 9)
    assert (0, "after") in _current(spark, compacted)


def test_a_different_writer_is_refused(spark, scratch):
    path = f"{scratch}/t"
    K.ensure_table(spark, path, SCHEMA, ["id"], identity="checkpoint-a")
    K.ensure_table(spark, path, SCHEMA, ["id"], identity="checkpoint-a")
    with pytest.raises(K.TableIdentityError):
        K.ensure_table(spark, path, SCHEMA, ["id"], identity="checkpoint-b")


def test_created_table_is_empty_keyed_and_bucketed(spark, scratch):
    path = f"{scratch}/t"
    K.create_keyed_table(spark, path, SCHEMA, ["id"], 3)
    K.create_keyed_table(spark, path, SCHEMA, ["id"], 3)
    assert K.read_keyed_table(spark, path).count() == 0
    layout = {r["column_name"]: r for r in K.read_layout(spark, path).collect()}
    assert layout["id"]["nullable"] is False and layout["id"]["is_key"] and layout["id"]["hash_buckets"] == 3
    assert layout["name"]["nullable"] is True and layout["name"]["hash_buckets"] is None
    K.upsert_batch(spark, _batch(spark, [(i, "x", i, 0) for i in range(30)]), path, 1)
    buckets = spark.read.parquet(f"{path}/{K.table_meta(spark, path)['data']}").select("bucket").distinct().count()
    assert buckets == 3
    assert spark.read.parquet(f"{path}/{K.table_meta(spark, path)['data']}").filter(F.col("bucket") >= 3).count() == 0


def test_compaction_in_place_keeps_reads_and_later_writes(spark, scratch):
    path = f"{scratch}/t"
    K.create_keyed_table(spark, path, SCHEMA, ["id"], 3)
    K.upsert_batch(spark, _batch(spark, [(1, "a", 0, 0), (2, "b", 1, 0)]), path, 1)
    K.upsert_batch(spark, _batch(spark, [(1, "a2", 2, 0)]), path, 2)
    before = _current(spark, path)
    K.compact_in_place(spark, path, 2)
    assert _current(spark, path) == before
    K.upsert_batch(spark, _batch(spark, [(2, "b2", 3, 0), (3, "c", 4, 0)]), path, 3)
    K.compact_in_place(spark, path, 3)
    K.upsert_batch(spark, _batch(spark, [(3, "c2", 5, 0)]), path, 4)
    assert _current(spark, path) == [(1, "a2"), (2, "b2"), (3, "c2")]
    # a replayed write after a compaction is still idempotent
    K.upsert_batch(spark, _batch(spark, [(3, "c2", 5, 0)]), path, 4)
    assert _current(spark, path) == [(1, "a2"), (2, "b2"), (3, "c2")]


def test_lookup_reads_only_the_buckets_of_the_requested_keys(spark, scratch):
    import contextlib
    import io

    path = f"{scratch}/t"
    K.create_keyed_table(spark, path, SCHEMA, ["id"], 8)
    K.upsert_batch(spark, _batch(spark, [(i, f"v{i}", i, 0) for i in range(200)]), path, 1)
    K.upsert_batch(spark, _batch(spark, [(7, "seven", 500, 0)]), path, 2)
    keys = spark.createDataFrame([(7,), (150,), (999,)], "id long")
    got = sorted(tuple(r) for r in K.lookup(spark, path, keys).collect())
    assert got == [(7, "seven"), (150, "v150")]
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        K.lookup(spark, path, keys).explain()
    filters = [line for line in buf.getvalue().splitlines() if "PartitionFilters" in line]
    assert filters and all("bucket" in f and " IN " in f.upper() for f in filters), filters


def test_lookup_sees_the_compacted_base_and_later_writes(spark, scratch):
    path = f"{scratch}/t"
    K.create_keyed_table(spark, path, SCHEMA, ["id"], 4)
    K.upsert_batch(spark, _batch(spark, [(i, f"a{i}", i, 0) for i in range(20)]), path, 1)
    K.compact_in_place(spark, path, 1)
    K.upsert_batch(spark, _batch(spark, [(3, "b3", 100, 0)]), path, 2)
    keys = spark.createDataFrame([(3,), (4,)], "id long")
    assert sorted(tuple(r) for r in K.lookup(spark, path, keys).collect()) == [(3, "b3"), (4, "a4")]


def test_a_removed_key_is_gone_until_a_newer_row_brings_it_back(spark, scratch):
    path = f"{scratch}/t"
    K.create_keyed_table(spark, path, SCHEMA, ["id"], 3)
    K.upsert_batch(spark, _batch(spark, [(1, "a", 0, 0), (2, "b", 1, 0)]), path, 1)
    K.upsert_batch(spark, _batch(spark, [(1, None, 2, 0)]).withColumn("_removed", F.lit(True)), path, 2)
    assert _current(spark, path) == [(2, "b")]
    K.compact_in_place(spark, path, 2)
    K.upsert_batch(spark, _batch(spark, [(1, "older", 1, 1)]), path, 3)
    assert _current(spark, path) == [(2, "b")]
    assert K.lookup(spark, path, spark.createDataFrame([(1,)], "id long")).count() == 0
    K.upsert_batch(spark, _batch(spark, [(1, "again", 9, 0)]), path, 4)
    assert _current(spark, path) == [(1, "again"), (2, "b")]


def test_backfill_lies_beneath_newer_rows_and_later_writes(spark, scratch):
    path = f"{scratch}/t"
    K.create_keyed_table(spark, path, SCHEMA, ["id"], 3)
    assert K.backfill(spark, path, _batch(spark, [(5, "first", 0, 0)]))
    K.upsert_batch(spark, _batch(spark, [(1, "new", 10, 0)]), path, 1)
    older = _batch(spark, [(1, "old", 3, 0), (2, "missed", 4, 0), (5, "later", 2, 0)])
    assert K.backfill(spark, path, older)
    assert _current(spark, path) == [(1, "new"), (2, "missed"), (5, "later")]
    assert not K.backfill(spark, path, older)
    K.upsert_batch(spark, _batch(spark, [(2, "next", 11, 0)]), path, 2)
    assert _current(spark, path) == [(1, "new"), (2, "next"), (5, "later")]

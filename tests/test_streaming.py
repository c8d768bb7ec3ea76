"""Real Structured Streaming runs: restart, failure and replay, skipped batches, guard."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from keyfold.operators.schema_check import SchemaMismatch
from keyfold.plans.replication import REPLICA_SCHEMA, soft_delete_rows
from keyfold.sinks import keyed_table
from keyfold.sources.logs import LOG_SCHEMA, stream_log
from keyfold.streaming.replicator import Replicator, run_until_caught_up


def _message(key: int, name: str, op: str = "u", deleted: str = "false") -> bytes:
    # Made-up change message for the test.
    raw = key.to_bytes(max(1, (key.bit_length() + 7) // 8), "big")
    if raw[0] & 0x80:
        raw = b"\x00" + raw
    import base64

    payload = {
        "ID": {"scale": 0, "value": base64.b64encode(raw).decode()},
        "FIRST_NAME": name, "LAST_NAME": "L", "EMAIL": None, "PHONE": None, "CREATED_AT": 1,
        "__op": op, "__table": "CUSTOMERS", "__source_ts_ms": 2, "__deleted": deleted,
    }
    return json.dumps({"payload": payload}).encode()


def _write_file(spark, folder, name, rows):
    """Append one export file of (offset, key, first_name, op, deleted) messages to ``folder``."""
    data = [
        (None, None if k is None else _message(k, n, op, d), "t", 0, off, None, 0)
        for off, k, n, op, d in rows
    ]
    df = spark.createDataFrame(data, LOG_SCHEMA).withColumn("timestamp", F.current_timestamp())
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging/{name}")
    files = [f for f in spark.read.parquet(f"{folder}/staging/{name}").inputFiles()]
    import shutil

    for i, f in enumerate(files):
        shutil.copy(f.replace("file:", ""), f"{folder}/log/{name}-{i}.parquet")


def _sink(target, checkpoint, **kw):
    return Replicator(target=target, prepare=soft_delete_rows, keys=["id_numeric"], schema=REPLICA_SCHEMA,
                      identity=checkpoint, **kw)


def _table(spark, target):
    return {r.id_numeric: r.first_name for r in keyed_table.read_keyed_table(spark, target).collect()}


@pytest.fixture()
def log_dir(scratch):
    import os

    os.makedirs(f"{scratch}/log")
    return scratch


def test_restart_resumes_without_loss_or_double_effect(spark, log_dir):
    target, ck = f"{log_dir}/t", f"{log_dir}/ck"
    _write_file(spark, log_dir, "a", [(0, 1, "a1", "c", "false"), (1, 2, "b1", "c", "false")])
    run_until_caught_up(stream_log(spark, f"{log_dir}/log"), _sink(target, ck), ck)
    _write_file(spark, log_dir, "b", [(2, 1, "a2", "u", "false"), (3, None, "x", "u", "false")])
    second = _sink(target, ck)
    run_until_caught_up(stream_log(spark, f"{log_dir}/log"), second, ck)
    assert [r.batch_id for r in second.reports] == [1]
    assert second.reports[0].null_keys == 1 and second.reports[0].written == 1
    third = _sink(target, ck)
    run_until_caught_up(stream_log(spark, f"{log_dir}/log"), third, ck)
    assert third.reports == []
    assert _table(spark, target) == {1: "a2", 2: "b1"}


def test_a_failed_write_is_replayed_after_restart(spark, log_dir):
    target, ck = f"{log_dir}/t", f"{log_dir}/ck"
    _write_file(spark, log_dir, "a", [(0, 1, "a1", "c", "false")])
    with pytest.raises(StreamingQueryException):
        run_until_caught_up(stream_log(spark, f"{log_dir}/log"), _sink(target, ck, fail_batches=[0]), ck)
    again = _sink(target, ck)
    run_until_caught_up(stream_log(spark, f"{log_dir}/log"), again, ck)
    assert [r.batch_id for r in again.reports] == [0]
    assert _table(spark, target) == {1: "a1"}


def test_continue_on_error_loses_only_the_failed_batch(spark, log_dir):
    target, ck = f"{log_dir}/t", f"{log_dir}/ck"
    _write_file(spark, log_dir, "a", [(0, 1, "a1", "c", "false")])
    _write_file(spark, log_dir, "b", [(1, 1, "a2", "u", "false"), (2, 2, "b1", "c", "false")])
    _write_file(spark, log_dir, "c", [(3, 3, "c1", "c", "false")])
    sink = _sink(target, ck, on_error="continue", fail_batches=[1])
    run_until_caught_up(stream_log(spark, f"{log_dir}/log", max_files_per_trigger=1), sink, ck)
    lost = [r for r in sink.reports if r.status == "lost"]
    assert [(r.batch_id, r.received) for r in lost] == [(1, 2)]
    assert _table(spark, target) == {1: "a1", 3: "c1"}


def test_empty_batches_write_nothing(spark, log_dir):
    target, ck = f"{log_dir}/t", f"{log_dir}/ck"
    _write_file(spark, log_dir, "a", [(0, 1, "a1", "c", "false")])
    _write_file(spark, log_dir, "b", [])
    _write_file(spark, log_dir, "c", [(1, 2, "b1", "c", "false")])
    sink = _sink(target, ck)
    run_until_caught_up(stream_log(spark, f"{log_dir}/log", max_files_per_trigger=1), sink, ck)
    statuses = [r.status for r in sink.reports]
    assert statuses.count("written") == 2
    assert _table(spark, target) == {1: "a1", 2: "b1"}


def test_schema_guard_stops_before_writing(spark, log_dir):
    target, ck = f"{log_dir}/t", f"{log_dir}/ck"
    _write_file(spark, log_dir, "a", [(0, 1, "a1", "c", "false")])
    wrong = [("ID_numeric", "bigint"), ("FIRST_NAME", "string")]
    with pytest.raises(StreamingQueryException) as failure:
        run_until_caught_up(stream_log(spark, f"{log_dir}/log"), _sink(target, ck, expected_columns=wrong), ck)
    assert "ID_numeric" in str(failure.value) and "id_numeric" in str(failure.value)
    assert keyed_table.read_keyed_table(spark, target).count() == 0


def test_schema_mismatch_lists_both_sides():
    from pyspark.sql import types as T

    from keyfold.operators.schema_check import require_same_columns

    schema = T.StructType([T.StructField("a", T.LongType())])
    with pytest.raises(SchemaMismatch) as err:
        require_same_columns(schema, [("A", "bigint")])
    assert err.value.batch_side == [("a", "bigint")] and err.value.target_side == [("A", "bigint")]
    require_same_columns(schema, [("a", "bigint")])


def test_batch_cuts_do_not_change_the_table(spark, log_dir):
    rows = [(i, i % 4, f"n{i}", "u", "true" if i % 5 == 0 else "false") for i in range(20)]
    results = []
    for cut, files in enumerate([[rows], [rows[:7], rows[7:]], [rows[i:i + 3] for i in range(0, 20, 3)]]):
        folder = f"{log_dir}/cut{cut}"
        import os

        os.makedirs(f"{folder}/log")
        for i, part in enumerate(files):
            _write_file(spark, folder, f"f{i:02d}", part)
        target, ck = f"{folder}/t", f"{folder}/ck"
        run_until_caught_up(stream_log(spark, f"{folder}/log", max_files_per_trigger=1), _sink(target, ck), ck)
        results.append(sorted(tuple(r) for r in keyed_table.read_keyed_table(spark, target).collect()))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == 4


def test_periodic_compaction_gives_the_same_table(spark, log_dir):
    target, ck = f"{log_dir}/t", f"{log_dir}/ck"
    for i in range(5):
        _write_file(spark, log_dir, f"f{i}", [(i * 2, i % 3, f"n{i}", "u", "false"), (i * 2 + 1, 9, f"m{i}", "u", "false")])
    sink = _sink(target, ck, compact_every=2)
    run_until_caught_up(stream_log(spark, f"{log_dir}/log", max_files_per_trigger=1), sink, ck)
    assert keyed_table.table_meta(spark, target)["base"]["upto"] == 4
    assert _table(spark, target) == {0: "n3", 1: "n4", 2: "n2", 9: "m4"}


def test_command_line_replication_resumes(spark, log_dir):
    from keyfold import cli

    target, ck = f"{log_dir}/t", f"{log_dir}/ck"
    _write_file(spark, log_dir, "a", [(0, 1, "a1", "c", "false")])
    args = ["replicate", "--source", f"{log_dir}/log", "--target", target, "--checkpoint", ck]
    assert cli.main(args) == 0
    _write_file(spark, log_dir, "b", [(1, 1, "a2", "u", "false"), (2, 2, "b1", "c", "false")])
    assert cli.main(args) == 0
    assert _table(spark, target) == {1: "a2", 2: "b1"}


def test_starting_at_latest_skips_what_was_there_first(spark, log_dir):
    from keyfold import cli

    target, ck = f"{log_dir}/t", f"{log_dir}/ck"
    _write_file(spark, log_dir, "a", [(0, 1, "old", "c", "false")])
    args = ["replicate", "--source", f"{log_dir}/log", "--target", target, "--checkpoint", ck, "--starting", "latest"]
    assert cli.main(args) == 0
    _write_file(spark, log_dir, "b", [(1, 2, "new", "c", "false")])
    assert cli.main(args) == 0
    assert _table(spark, target) == {2: "new"}


def _recorded(spark, log_dir):
    """Three recorded batches, the second one empty."""
    _write_file(spark, log_dir, "a", [(0, 1, "a1", "c", "false"), (1, 2, "b1", "c", "false"), (2, 1, "a2", "u", "false")])
    ranges = [("q", 3, "t", 0, 0, 2), ("q", 5, "t", 0, 2, 2), ("q", 6, "t", 0, 2, 3)]
    schema = "checkpoint string, batch_id long, topic string, partition int, start_offset long, end_offset long"
    return spark.read.schema(LOG_SCHEMA).parquet(f"{log_dir}/log"), spark.createDataFrame(ranges, schema)


def test_folded_writes_go_after_one_more_compaction(spark, log_dir):
    import os

    target, ck = f"{log_dir}/t", f"{log_dir}/ck"
    for i in range(7):
        _write_file(spark, log_dir, f"f{i}", [(i, i % 2, f"n{i}", "u", "false")])
    sink = _sink(target, ck, compact_every=2)
    run_until_caught_up(stream_log(spark, f"{log_dir}/log", max_files_per_trigger=1), sink, ck)
    data = keyed_table.table_meta(spark, target)["data"]
    writes = {int(d.split("=")[1]) for d in os.listdir(f"{target}/{data}") if "=" in d}
    assert writes == {5, 6, 7}
    assert len([d for d in os.listdir(f"{target}/base") if "upto" in d]) == 2
    assert _table(spark, target) == {0: "n6", 1: "n5"}

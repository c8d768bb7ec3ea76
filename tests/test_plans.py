"""Plan shapes that keep work balanced when one key holds much of the log."""

import contextlib
import io
import os
import re

from keyfold.plans import full_images, history, log_health, replication, schemas


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def _window_partitions(plan: str) -> list[str]:
    return re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)


def _window_specs(plan: str) -> list[tuple[str, str]]:
    """(partition spec, order spec) of every Window operator."""
    return re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)


def test_per_key_sequences_are_segmented(spark, tables):
    for df in [
        history.version_history(history.keyed_changes(spark, tables)),
        history.late_change_report(spark, tables),
        history.reinserted_keys(spark, tables),
        full_images.before_after_consistency(spark, tables),
    ]:
        plan = _plan(df)
        specs = _window_specs(plan)
        assert specs, plan
        for part, order in specs:
            # a window either runs inside one segment, or over the per-segment summary
            assert "_seg" in part or "_seg" in order, (part, order)


def test_flagship_has_one_keyed_shuffle_and_no_python(spark, tables):
    plan = _plan(replication.soft_delete_replica_batch(spark, tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("hashpartitioning(id_numeric") == 1
    assert "partial_max_by" in plan


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(history.top_changed_keys(spark, tables))
    for schema in re.findall(r"ReadSchema: (struct<[^>]*>)", plan):
        assert "key:" not in schema and "timestamp" not in schema, schema


def test_gap_scan_spreads_each_partition_over_segments(spark, tables):
    plan = _plan(log_health.offset_gap_check(spark, tables))
    for p in _window_partitions(plan):
        assert "_seg" in p or p.strip().startswith("partition")


def test_no_python_udfs_anywhere(spark, tables):
    import inspect

    import keyfold

    root = os.path.dirname(keyfold.__file__)
    for dirpath, _, files in os.walk(root):
        for f in files:
            if f.endswith(".py"):
                text = open(os.path.join(dirpath, f)).read()
                assert "@F.udf" not in text and "pandas_udf" not in text and "F.udf(" not in text, f
    assert inspect.isfunction(replication.soft_delete_replica)


def test_repeats_and_samples_are_found_without_shuffling_values(spark, tables):
    for df in [log_health.duplicate_delivery_report(spark, tables), schemas.sample_messages(spark, tables)]:
        plan = _plan(df)
        assert "hashpartitioning(partition" in plan
        assert not re.search(r"hashpartitioning\([^)]*value", plan), plan

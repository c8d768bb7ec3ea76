"""The command line keeps each kind of table current, also over a restart."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from keyfold.cli import _parser, replicate
from keyfold.plans import replication
from keyfold.sinks.keyed_table import read_keyed_table
from keyfold.sources.logs import read_log


def _run(spark, scratch, *options):
    places = ["--source", f"{scratch}/log", "--target", f"{scratch}/table", "--checkpoint", f"{scratch}/checkpoint"]
    return replicate(spark, _parser().parse_args(["replicate", *places, *options]))


def _half(spark, tables, scratch, parity):
    log = spark.read.parquet(f"{tables}/change_log.parquet")
    log.filter(f"offset % 2 = {parity}").coalesce(1).write.mode("append").parquet(f"{scratch}/log")


def _latest(rows, keys):
    newest = {}
    for row in sorted((r for r in rows.collect() if r[0] is not None), key=lambda r: (r["offset"], r["partition"])):
        newest[row[0]] = tuple(row[name] for name in keys)
    return sorted(newest.values(), key=lambda r: r[0])


@pytest.mark.parametrize("keep", ["all", "not-deleted", "changes"])
def test_each_kind_resumes_after_a_restart(spark, tables, scratch, keep):
    for parity in (1, 0):
        _half(spark, tables, scratch, parity)
        _run(spark, scratch, "--keep", keep)
    again = _run(spark, scratch, "--keep", keep)
    assert not any(r.status == "written" for r in again.reports)

    log = read_log(spark, f"{scratch}/log")
    rows = {
        "all": replication.soft_delete_rows,
        "not-deleted": replication.business_rows,
        "changes": lambda batch: replication.by_op_rows(batch, envelope="wrapped"),
    }[keep](log)
    table = read_keyed_table(spark, f"{scratch}/table")
    assert table.count() > 0
    assert sorted(map(tuple, table.collect()), key=lambda r: r[0]) == _latest(rows, table.columns)


def test_a_batch_with_other_columns_comes_back_after_a_restart(spark, tables, scratch):
    _half(spark, tables, scratch, 0)
    with pytest.raises(StreamingQueryException, match="id_numeric"):
        _run(spark, scratch, "--expected-columns", "id_numeric string")
    assert read_keyed_table(spark, f"{scratch}/table").count() == 0
    right = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in replication.REPLICA_SCHEMA)
    second = _run(spark, scratch, "--expected-columns", right)
    assert [r.status for r in second.reports] == ["written"]
    assert read_keyed_table(spark, f"{scratch}/table").count() > 0


def test_starting_at_the_latest_offset_skips_what_is_there(spark, tables, scratch):
    _half(spark, tables, scratch, 0)
    source = ["--starting", "latest", "--glob", "lo*"]

    def run():
        places = ["--source", scratch, "--target", f"{scratch}/table", "--checkpoint", f"{scratch}/checkpoint"]
        return replicate(spark, _parser().parse_args(["replicate", *places, *source]))

    assert sum(r.written for r in run().reports) == 0
    log = read_log(spark, f"{scratch}/log")
    newer = log.filter("partition = 0 and value is not null").withColumn("offset", F.col("offset") + 10_000_000).limit(5)
    newer.coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    assert sum(r.received for r in run().reports) == 5
    assert 0 < read_keyed_table(spark, f"{scratch}/table").count() <= 5

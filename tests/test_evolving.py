"""Undeclared fields survive in the replica, also when they appear between two runs."""

import base64
import json

from pyspark.sql import types as T

from keyfold.cli import _parser, replicate
from keyfold.functions.records import record_schema
from keyfold.plans import evolving
from keyfold.sinks.keyed_table import read_keyed_table
from keyfold.sources.logs import LOG_SCHEMA, stream_log


def _write(spark, folder, start, payloads):
    """Messages made up for the test, from offset ``start`` on."""
    values = [json.dumps({"payload": p}).encode() for p in payloads]
    rows = [(None, v, "t", 0, start + i, None, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _id(n):
    return {"scale": 0, "value": base64.b64encode(n.to_bytes(2, "big")).decode()}


def test_a_field_added_between_runs_is_kept(spark, scratch):
    run = lambda: evolving.replicate_records(stream_log(spark, f"{scratch}/log"), f"{scratch}/t", f"{scratch}/ck", record_schema())
    _write(spark, f"{scratch}/log", 0, [{"ID": _id(1), "FIRST_NAME": "Ann"}, {"ID": _id(2), "FIRST_NAME": "Bo"}])
    run()
    late = {"ID": _id(2), "FIRST_NAME": "Bo", "TIER": "gold", "first_name": None, "é": {"a": [1, True]}, "N": 7}
    _write(spark, f"{scratch}/log", 2, [late])
    assert [r.batch_id for r in run().reports] == [1]
    rows = {r.id_numeric: r for r in read_keyed_table(spark, f"{scratch}/t").collect()}
    assert rows[1].extra_fields == []
    extra = [tuple(x) for x in rows[2].extra_fields]
    assert [name for name, _ in extra] == sorted(set(late) - set(record_schema().fieldNames()))
    assert dict(extra)["TIER"] == "gold" and dict(extra)["first_name"] is None and dict(extra)["N"] == "7"
    assert json.loads(dict(extra)["é"]) == {"a": [1, True]}


def _cli(spark, scratch, *options):
    places = ["--source", f"{scratch}/log", "--target", f"{scratch}/t", "--checkpoint", f"{scratch}/ck"]
    replicate(spark, _parser().parse_args(["replicate", *places, *options]))
    return read_keyed_table(spark, f"{scratch}/t")


def test_another_table_by_a_declared_record(spark, scratch):
    _write(spark, f"{scratch}/log", 0, [{"ORDER_NO": _id(7), "TOTAL": 9.5, "NOTE": "x"}])
    table = _cli(spark, scratch, "--record", "ORDER_NO struct<value: binary>, TOTAL double", "--key", "ORDER_NO")
    assert [tuple(r) for r in table.collect()] == [(7, 9.5, [("NOTE", "x")])]


def test_an_inferred_record_holds_for_later_runs(spark, scratch):
    _write(spark, f"{scratch}/log", 0, [{"ID": _id(7), "TOTAL": 9, "OPEN": True}, {"ID": _id(8), "TOTAL": 1.5}])
    _cli(spark, scratch, "--record", "inferred")
    _write(spark, f"{scratch}/log", 2, [{"ID": _id(8), "TOTAL": 2, "LATE": "y"}])
    table = _cli(spark, scratch, "--record", "inferred")
    assert table.schema["total"].dataType == T.DoubleType()
    rows = {r.id_numeric: (r.total, r.open, [tuple(x) for x in r.extra_fields]) for r in table.collect()}
    assert rows == {7: (9.0, True, []), 8: (2.0, None, [("LATE", "y")])}

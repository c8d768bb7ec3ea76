"""Envelope parsing: malformed, misenveloped and mistyped messages."""

import contextlib
import io

from pyspark.sql import functions as F

from keyfold.functions.keys import unsigned_key
from keyfold.functions.records import parse_changes, record_schema

# Made-up change messages for the test, including deliberately broken ones.
GOOD = (
    '{"payload": {"ID": {"scale": 0, "value": "A+k="}, "FIRST_NAME": "Ada", "LAST_NAME": "Byron", '
    '"EMAIL": "ada@example.com", "PHONE": null, "CREATED_AT": 1672531200000, "__op": "c", '
    '"__table": "CUSTOMERS", "__source_ts_ms": 1704067200000, "__deleted": "false"}}'
)
MESSAGES = [
    (0, GOOD),
    (1, None),
    (2, ""),
    (3, "{oops"),
    (4, '{"payload": null}'),
    (5, '{"ID": {"scale": 0, "value": "A+k="}, "FIRST_NAME": "bare"}'),
    (6, '{"payload": {"first_name": "lower", "FIRST_NAME": "Upper"}}'),
    (7, '{"payload": {"ID": {"scale": 0, "value": "!!"}, "FIRST_NAME": "kept"}}'),
    (8, '{"payload": {"ID": 7, "FIRST_NAME": "kept"}}'),
    (9, '{"payload": {"ID": {"scale": 0, "value": "A+k="}, "CREATED_AT": "12 ms", "LAST_NAME": "kept"}}'),
    (10, '{"payload": {"ID": {"scale": 0, "value": "A+k="}, "__deleted": true}}'),
    (11, '{"payload": {"ID": {"scale": 0, "value": "A+k="}, "NEW_FIELD": "x"}}'),
]


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def _parsed(spark, envelope="wrapped"):
    df = spark.createDataFrame(
        [(o, None if m is None else m.encode()) for o, m in MESSAGES], "offset long, value binary"
    ).withColumn("partition", F.lit(0))
    out = parse_changes(df, record_schema(), envelope, keep=["offset"])
    out = out.withColumn("id_numeric", unsigned_key(F.col("ID.value")))
    return {r["offset"]: r for r in out.collect()}


def test_every_message_gives_one_row(spark):
    assert len(_parsed(spark)) == len(MESSAGES)


def test_broken_and_misenveloped_values_give_null_fields(spark):
    rows = _parsed(spark)
    for off in (1, 2, 3, 4, 5):
        r = rows[off]
        assert r["id_numeric"] is None and r["FIRST_NAME"] is None and r["__op"] is None, off


def test_names_match_case_sensitively(spark):
    assert _parsed(spark)[6]["FIRST_NAME"] == "Upper"


def test_a_bad_field_alone_is_null(spark):
    rows = _parsed(spark)
    assert rows[7]["id_numeric"] is None and rows[7]["FIRST_NAME"] == "kept"
    assert rows[8]["ID"] is None and rows[8]["FIRST_NAME"] == "kept"
    assert rows[9]["CREATED_AT"] is None and rows[9]["LAST_NAME"] == "kept"


def test_scalars_fit_string_fields_as_text_and_unknown_fields_vanish(spark):
    rows = _parsed(spark)
    assert rows[10]["__deleted"] == "true"
    assert "NEW_FIELD" not in rows[11].asDict()
    assert rows[0]["id_numeric"] == 1001


def test_bare_records_parse_without_envelope(spark):
    rows = _parsed(spark, "bare")
    assert rows[5]["FIRST_NAME"] == "bare" and rows[5]["id_numeric"] == 1001
    assert rows[0]["FIRST_NAME"] is None


def test_json_is_parsed_once_per_message(spark):
    df = spark.createDataFrame([(0, GOOD.encode())], "offset long, value binary").withColumn("partition", F.lit(0))
    out = parse_changes(df, keep=["offset"]).withColumn("k", unsigned_key(F.col("ID.value")))
    plan = physical_plan(out.filter(F.col("k").isNotNull()))
    assert plan.count("from_json(") == 1

"""Schema jobs: sampling, inference, declared layouts, drift and field profiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.keys import base64_bytes, unsigned_key
from keyfold.functions.records import parse_once, value_text
from keyfold.operators import json_types as J
from keyfold.operators.schema_ops import (
    field_of,
    infer_json_schema,
    infer_single_schema,
    layout_diff,
    leaf_fields,
)
from keyfold.plans import sql_common as S
from keyfold.plans.customers import distinct_messages, log_table, table
from keyfold.session import run_folder
from keyfold.sinks import keyed_table

log = logging.getLogger("keyfold.schemas")


def sample_messages_frame(log_df: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` distinct messages of a log, by offset then partition.

    Only positions are shuffled to find them; then the values of those ``n`` are fetched.
    """
    first = log_df.select("partition", "offset").distinct().orderBy("offset", "partition").limit(n)
    found = log_df.select("partition", "offset", "value").join(F.broadcast(first), ["partition", "offset"])
    return distinct_messages(found).orderBy("offset", "partition")


def sample_messages(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """The first 100 messages of the change log, with their text."""
    s = sample_messages_frame(log_table(spark, tables, spread=False), n)
    return s.select("partition", "offset", value_text("value").alias("json_str"))


def inferred_log_schema(log_df: DataFrame) -> T.StructType:
    """JSON schema merged over every message of a log."""
    return infer_json_schema(log_df.select(value_text("value").alias("t")))


def infer_schema_full_log(spark: SparkSession, tables: str) -> DataFrame:
    """One merged schema over every message of the full-envelope log, one row per leaf."""
    schema = inferred_log_schema(log_table(spark, tables, "after_log"))
    log.info("inferred schema:\n%s", schema.treeString())
    rows = leaf_fields(schema)
    return spark.createDataFrame(rows, "field_path string, data_type string")


def infer_schema_single(spark: SparkSession, tables: str) -> DataFrame:
    """Schema of the first message of the change log (raises when the log is empty)."""
    first = sample_messages_frame(log_table(spark, tables, spread=False), 1).select(value_text("value")).first()
    if first is None or first[0] is None:
        raise RuntimeError("no message to infer a schema from")
    ddl = infer_single_schema(spark, first[0])
    return spark.range(1).select(F.lit(ddl).alias("schema_ddl"))


def parse_inferred(spark: SparkSession, tables: str) -> DataFrame:
    """Change log parsed with the schema of its first message; top level expanded."""
    first = sample_messages_frame(log_table(spark, tables, spread=False), 1).select(value_text("value")).first()
    if first is None or first[0] is None:
        raise RuntimeError("no message to infer a schema from")
    ddl = infer_single_schema(spark, first[0])
    msgs = distinct_messages(log_table(spark, tables, spread=False))
    return parse_once(msgs, F.from_json(value_text("value"), ddl), ["partition", "offset"], "data").select(
        "partition", "offset", "data.*"
    )


def after_images_with(df: DataFrame, schema: T.StructType, names: list[str]) -> DataFrame:
    """After-image fields ``names`` of each message parsed with ``schema``, key decoded if present."""
    parsed = parse_once(df, F.from_json(value_text("value"), schema), ["partition", "offset"], "data")
    out = parsed.select("partition", "offset", *[F.col("data.payload.after").getField(n).alias(n) for n in names])
    return decode_key_if_present(out)


def inspect_inferred(spark: SparkSession, tables: str, sample_size: int = 100, rows: int = 20) -> DataFrame:
    """After-images of a log whose schema is unknown, parsed with a schema inferred from a sample.

    The schema is inferred once, from the first ``sample_size`` distinct
    messages, and printed as a tree; the log is then streamed to the console
    with that schema (``rows`` rows per micro-batch, untruncated) and the
    distinct messages are returned.  The key is decoded only when the
    after-image has an ``ID`` field.
    """
    from keyfold.sources.logs import stream_log
    from keyfold.streaming.console import print_changes

    log_df = log_table(spark, tables, "after_log", spread=False)
    schema = inferred_log_schema(sample_messages_frame(log_df, sample_size))
    print(schema.treeString())
    after = field_of(schema, "payload.after")
    if not isinstance(after, T.StructType):
        raise ValueError("the sample has no after-image object to flatten")
    names = sorted(after.fieldNames())
    stream = after_images_with(stream_log(spark, tables, "after_log.parquet"), schema, names)
    checkpoint = f"{run_folder(spark, 'inspect_inferred')}/checkpoints/console"
    query = print_changes(stream, checkpoint=checkpoint, rows=rows)
    query.processAllAvailable()
    query.stop()
    return after_images_with(distinct_messages(log_df), schema, names)


def decode_key_if_present(df: DataFrame) -> DataFrame:
    """Add ``ID_numeric`` when the frame has an ``ID`` struct with a ``value`` field.

    A binary ``value`` is decoded directly; a string ``value`` (as inference
    gives) is base64-decoded strictly first.  Without an ``ID`` field the
    frame passes through unchanged.
    """
    if "ID" not in df.columns:
        return df
    id_type = df.schema["ID"].dataType
    if not isinstance(id_type, T.StructType) or "value" not in id_type.fieldNames():
        return df
    value = F.col("ID.value")
    if isinstance(id_type["value"].dataType, T.StringType):
        value = base64_bytes(value)
    return df.withColumn("ID_numeric", unsigned_key(value))


def declared_layout(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    """Rows of ``target_schemas`` for one declared table."""
    return table(spark, tables, "target_schemas").filter(F.col("table_name") == F.lit(table_name))


def schema_diff(
    spark: SparkSession, tables: str, left: str = "crm.customers_replica", right: str = "crm.customers_ddl"
) -> DataFrame:
    """Columns that differ between two declared layouts, as rows."""
    return layout_diff(declared_layout(spark, tables, left), declared_layout(spark, tables, right))


def schema_guard(spark: SparkSession, tables: str, target: str = "crm.customers_ddl") -> DataFrame:
    """Differences between the replica batch columns and a declared target layout.

    Empty when a batch would pass the guard; the streaming guard raises with
    the same two sides listed.
    """
    from keyfold.plans.replication import REPLICA_SCHEMA
    from keyfold.sinks.keyed_table import layout_frame

    batch = layout_frame(spark, REPLICA_SCHEMA, ["id_numeric"], 3)
    return layout_diff(batch, declared_layout(spark, tables, target)).select(
        F.when(F.col("side") == "left_only", F.lit("batch_only")).otherwise(F.lit("target_only")).alias("side"),
        "column_name",
        "data_type",
    )


def create_keyed_table(spark: SparkSession, tables: str, table_name: str = "crm.customers_ddl") -> DataFrame:
    """Create (or replace) an empty keyed table from a declared layout; return its layout.

    The key columns are non-null and rows are hash-partitioned by the key
    into the declared number of buckets.  Creating twice gives the same table.
    """
    rows = declared_layout(spark, tables, table_name).orderBy("ordinal").collect()
    if not rows:
        raise ValueError(f"no declared layout named {table_name!r}")
    ddl = ", ".join(
        f"`{r['column_name']}` {r['data_type']}{'' if r['nullable'] else ' NOT NULL'}" for r in rows
    )
    schema = spark.createDataFrame([], ddl).schema
    keys = [r["column_name"] for r in rows if r["is_key"]]
    buckets = next(r["hash_buckets"] for r in rows if r["is_key"])
    path = f"{run_folder(spark, 'create_keyed_table')}/{table_name}"
    keyed_table.create_keyed_table(spark, path, schema, keys, buckets)
    keyed_table.create_keyed_table(spark, path, schema, keys, buckets)
    if not keyed_table.read_keyed_table(spark, path).isEmpty():
        raise RuntimeError("a newly created table is not empty")
    return keyed_table.read_layout(spark, path).select(
        "column_name", "ordinal", "data_type", "nullable", "is_key", "hash_buckets"
    )


# Declared payload fields and the JSON type each must have.
PAYLOAD_KINDS = [
    ("ID", "object"),
    ("FIRST_NAME", "string"),
    ("LAST_NAME", "string"),
    ("EMAIL", "string"),
    ("PHONE", "string"),
    ("CREATED_AT", "integer"),
    ("__op", "string"),
    ("__table", "string"),
    ("__source_ts_ms", "integer"),
    ("__deleted", "string"),
]


def payload_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per declared payload field: filled, null, absent and mistyped counts.

    Counts messages whose value is valid JSON with an object ``payload``.
    """
    log_df = log_table(spark, tables).select("partition", "offset", "value")
    v = J.variant_of(value_text("value"))
    with_payload = parse_once(log_df, J.member(v, "payload"), ["partition", "offset"], "p").filter(
        J.is_object(F.col("p"))
    )
    types = F.struct(*[J.json_type(J.member(F.col("p"), name)).alias(name) for name, _ in PAYLOAD_KINDS])
    # types are computed where the log is read; only they travel through the de-duplication
    typed = parse_once(with_payload, types, ["partition", "offset"], "t").dropDuplicates(["partition", "offset"])
    aggs = []
    for name, kind in PAYLOAD_KINDS:
        t = F.col("t").getField(name)
        aggs += [
            F.count_if(t.isNotNull() & (t != "VOID") & J.fits(t, kind)).alias(f"{name}|filled"),
            F.count_if(t == "VOID").alias(f"{name}|nulls"),
            F.count_if(t.isNull()).alias(f"{name}|absent"),
            F.count_if(t.isNotNull() & (t != "VOID") & ~J.fits(t, kind)).alias(f"{name}|mistyped"),
        ]
    wide = typed.agg(*aggs)
    stack = ", ".join(
        f"'{n}', `{n}|filled`, `{n}|nulls`, `{n}|absent`, `{n}|mistyped`" for n, _ in PAYLOAD_KINDS
    )
    return wide.selectExpr(f"stack({len(PAYLOAD_KINDS)}, {stack}) AS (field, filled, nulls, absent, mistyped)")


# Where each log keeps its row image and its source time.
IMAGE_PATHS = {
    "change_log": ("$.payload", "$.payload.__source_ts_ms"),
    "bare_log": ("$", "$.__source_ts_ms"),
    "after_log": ("$.payload.after", "$.payload.source.ts_ms"),
}


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per log and row-image field: messages carrying it and the source-time span seen."""
    parts = []
    for name, (image_path, time_path) in IMAGE_PATHS.items():
        log_df = log_table(spark, tables, name).select("partition", "offset", "value")
        parsed = parse_once(log_df, J.variant_of(value_text("value")), ["partition", "offset"], "v")
        image = F.variant_get(F.col("v"), image_path, "variant") if image_path != "$" else F.col("v")
        ts = F.try_variant_get(F.col("v"), time_path, "bigint")
        ts_type = J.json_type(F.variant_get(F.col("v"), time_path, "variant"))
        # names and times are extracted where the log is read; only they are de-duplicated
        rows = (
            parsed.select(
                "partition",
                "offset",
                F.when(J.is_object(image), F.json_object_keys(F.to_json(image))).alias("names"),
                F.when(J.is_integer(ts_type), ts).alias("ts"),
            )
            .dropDuplicates(["partition", "offset"])
            .filter(F.col("names").isNotNull())
        )
        per_field = rows.select(F.explode(F.array_distinct("names")).alias("field_name"), "ts")
        parts.append(
            per_field.groupBy("field_name")
            .agg(
                F.count(F.lit(1)).alias("messages"),
                F.min("ts").alias("first_seen_ms"),
                F.max("ts").alias("last_seen_ms"),
            )
            .select(F.lit(name).alias("log"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------ expected results as DuckDB SQL

SCHEMA_DIFF_SQL = """
WITH l AS (SELECT DISTINCT column_name, data_type FROM target_schemas WHERE table_name = 'crm.customers_replica'),
     r AS (SELECT DISTINCT column_name, data_type FROM target_schemas WHERE table_name = 'crm.customers_ddl')
SELECT 'left_only' AS side, * FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL
SELECT 'right_only' AS side, * FROM (SELECT * FROM r EXCEPT SELECT * FROM l)"""

CREATED_TABLE_LAYOUT_SQL = """
SELECT column_name, ordinal, data_type, nullable, is_key, hash_buckets
FROM target_schemas WHERE table_name = 'crm.customers_ddl'"""


def _profile_row(name: str, kind: str) -> str:
    path = f"$.payload.{name}"
    t = f"json_type(v, '{path}')"
    if kind == "object":
        fit = f"{t} = 'OBJECT'"
    elif kind == "integer":
        fit = f"{t} IN ('BIGINT', 'UBIGINT')"
    else:
        fit = f"{t} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')"
    return f"""
SELECT '{name}' AS field, count(*) FILTER (WHERE {t} <> 'NULL' AND {fit}) AS filled,
       count(*) FILTER (WHERE {t} = 'NULL') AS nulls, count(*) FILTER (WHERE {t} IS NULL) AS absent,
       count(*) FILTER (WHERE {t} <> 'NULL' AND NOT ({fit})) AS mistyped
FROM docs"""


PAYLOAD_FIELD_PROFILE_SQL = (
    f"WITH docs AS (SELECT v FROM ({S.distinct_docs('change_log')}) WHERE json_type(v, '$.payload') = 'OBJECT') "
    + " UNION ALL ".join(_profile_row(n, k) for n, k in PAYLOAD_KINDS)
)

_DRIFT = {
    "change_log": ("$.payload", "$.payload.__source_ts_ms"),
    "bare_log": ("$", "$.__source_ts_ms"),
    "after_log": ("$.payload.after", "$.payload.source.ts_ms"),
}

SCHEMA_DRIFT_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS log, field_name, count(*) AS messages, min(ts) AS first_seen_ms, max(ts) AS last_seen_ms
FROM (SELECT DISTINCT part, off, unnest(json_keys(v, '{image}')) AS field_name,
             {S.integer_field('v', time)} AS ts
      FROM ({S.distinct_docs(name)}) WHERE json_type(v, '{image}') = 'OBJECT')
GROUP BY field_name"""
    for name, (image, time) in _DRIFT.items()
)

SAMPLE_MESSAGES_SQL = """
SELECT "partition", "offset", decode("value") AS json_str
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM change_log)
ORDER BY "offset", "partition" LIMIT 100"""

SCHEMA_GUARD_SQL = """
WITH batch(column_name, data_type) AS (VALUES
  ('id_numeric', 'bigint'), ('first_name', 'string'), ('last_name', 'string'), ('email', 'string'),
  ('phone', 'string'), ('created_at', 'bigint'), ('__op', 'string'), ('__table', 'string'),
  ('__source_ts_ms', 'bigint'), ('__deleted', 'string')),
target AS (SELECT DISTINCT column_name, data_type FROM target_schemas WHERE table_name = 'crm.customers_ddl')
SELECT 'batch_only' AS side, * FROM (SELECT * FROM batch EXCEPT SELECT * FROM target)
UNION ALL
SELECT 'target_only' AS side, * FROM (SELECT * FROM target EXCEPT SELECT * FROM batch)"""

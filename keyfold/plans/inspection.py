"""Inspection jobs and the single-step operators they are built from.

Each function returns a batch DataFrame over the given tables; the
streaming form of an inspection prints every micro-batch untruncated with
:func:`keyfold.streaming.console.print_changes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.keys import (
    base64_bytes,
    register_sql_decoder,
    scaled_key,
    signed_key,
    unsigned_key,
)
from keyfold.functions.records import parse_changes, record_schema, row_image_schema, value_text
from keyfold.plans import sql_common as S
from keyfold.plans.customers import (
    BUSINESS,
    POSITION,
    decoded_changes,
    distinct_changes,
    distinct_messages,
    log_table,
    replica_rows,
    table,
)
from keyfold.session import run_folder
from keyfold.sinks import keyed_table
from keyfold.sources.batches import checkpoint_ranges
from keyfold.sources.logs import from_offsets

DISPLAY = ["ID_numeric", *BUSINESS, "__op", "__deleted"]


def display_columns(parsed: DataFrame) -> DataFrame:
    """The key, the five business columns, ``__op`` and ``__deleted``."""
    return parsed.select(
        *[c for c in POSITION if c in parsed.columns],
        F.col("id_numeric").alias("ID_numeric"),
        *BUSINESS,
        "__op",
        "__deleted",
    )


def inspect_changes(spark: SparkSession, tables: str, rows: int = 20) -> DataFrame:
    """Every distinct change message with its key decoded, unparseable ones included.

    The change stream is first printed micro-batch by micro-batch (up to
    ``rows`` rows each, columns untruncated) in append mode; the distinct
    messages are then returned.
    """
    from keyfold.sources.logs import stream_log
    from keyfold.streaming.console import print_changes

    stream = display_columns(decoded_changes(stream_log(spark, tables, "change_log.parquet")))
    checkpoint = f"{run_folder(spark, 'inspect_changes')}/checkpoints/console"
    query = print_changes(stream, checkpoint=checkpoint, rows=rows)
    query.processAllAvailable()
    query.stop()
    return display_columns(distinct_changes(spark, tables))


def decode_key_signed(spark: SparkSession, tables: str) -> DataFrame:
    """Every message key as hex, as a signed and as an unsigned integer."""
    parsed = distinct_changes(spark, tables)
    b = F.col("ID.value")
    return parsed.select(
        "partition", "offset", F.hex(b).alias("key_hex"), signed_key(b).alias("key_signed"),
        unsigned_key(b).alias("key_unsigned"),
    )


def decode_key_scaled(spark: SparkSession, tables: str) -> DataFrame:
    """Every message key divided by ten to the power of its scale."""
    parsed = distinct_changes(spark, tables)
    return parsed.select(
        "partition", "offset", F.col("ID.scale").alias("key_scale"),
        scaled_key(F.col("ID.value"), F.col("ID.scale")).alias("key_scaled"),
    )


def value_to_text(spark: SparkSession, tables: str) -> DataFrame:
    """Message bytes of the change log as UTF-8 text."""
    msgs = distinct_messages(log_table(spark, tables, spread=False))
    return msgs.select("partition", "offset", value_text("value").alias("json_str"))


def parse_wrapped(spark: SparkSession, tables: str) -> DataFrame:
    """Wrapped change records parsed with the declared schema and flattened."""
    msgs = distinct_messages(log_table(spark, tables, spread=False))
    return parse_changes(msgs, record_schema(), "wrapped", keep=POSITION)


def parse_bare(spark: SparkSession, tables: str) -> DataFrame:
    """Bare change records (no envelope) parsed with the declared schema."""
    msgs = distinct_messages(log_table(spark, tables, "bare_log", spread=False))
    return parse_changes(msgs, record_schema(), "bare", keep=POSITION)


def parse_after_image(spark: SparkSession, tables: str) -> DataFrame:
    """After-images of full envelopes; a missing after-image gives an all-NULL row."""
    msgs = distinct_messages(log_table(spark, tables, "after_log", spread=False))
    from keyfold.functions.records import LATE_IMAGE_FIELDS

    return parse_changes(msgs, row_image_schema(LATE_IMAGE_FIELDS), "after", keep=POSITION)


def project_display(spark: SparkSession, tables: str) -> DataFrame:
    """The eight display columns of each change (key, business columns, op, deleted flag)."""
    return display_columns(distinct_changes(spark, tables)).drop(*POSITION)


def project_sink_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The ten lower-case replica columns of each change."""
    return replica_rows(distinct_changes(spark, tables))


def project_business_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded key renamed to ``ID`` and the five business columns, no metadata."""
    parsed = distinct_changes(spark, tables)
    return parsed.select(*POSITION, F.col("id_numeric").alias("ID"), *BUSINESS)


def filter_ops(spark: SparkSession, tables: str) -> DataFrame:
    """Changes whose op is exactly ``c``, ``u`` or ``r`` (a NULL op is dropped)."""
    return project_sink_columns(spark, tables).filter(F.col("__op").isin("c", "u", "r"))


def filter_not_deleted(spark: SparkSession, tables: str) -> DataFrame:
    """Changes whose ``__deleted`` is not ``true`` (a NULL flag is dropped too)."""
    return project_sink_columns(spark, tables).filter(F.col("__deleted") != F.lit("true"))


def decode_key_binary(spark: SparkSession, tables: str) -> DataFrame:
    """Unsigned key of each change (empty bytes give 0)."""
    parsed = distinct_changes(spark, tables)
    return parsed.select(*POSITION, F.hex("ID.value").alias("key_hex"), "id_numeric")


def decode_key_base64(spark: SparkSession, tables: str) -> DataFrame:
    """Unsigned key decoded from base64 text, as a schema-less reader sees the key."""
    msgs = distinct_messages(log_table(spark, tables, spread=False))
    text = F.get_json_object(value_text("value"), "$.payload.ID.value")
    return msgs.select(*POSITION, text.alias("key_base64"), unsigned_key(base64_bytes(text)).alias("id_numeric"))


def decode_key_sql(spark: SparkSession, tables: str) -> DataFrame:
    """The key decoded by the SQL function ``decode_key`` (empty bytes give NULL)."""
    register_sql_decoder(spark, "decode_key")
    parsed = parse_changes(distinct_messages(log_table(spark, tables, spread=False)), keep=POSITION)
    return parsed.selectExpr(*POSITION, "hex(ID.value) AS key_hex", "decode_key(ID.value) AS ID")


def decode_key_if_present(spark: SparkSession, tables: str) -> DataFrame:
    """After-images with ``ID_numeric`` added because the image has an ``ID`` field."""
    from keyfold.plans.schemas import decode_key_if_present as add_key

    return add_key(parse_after_image(spark, tables))


def source_from_earliest(spark: SparkSession, tables: str) -> DataFrame:
    """Positions of every message a reader starting at the earliest offset receives."""
    return log_table(spark, tables, spread=False).select("topic", "partition", "offset").distinct()


def source_from_latest(spark: SparkSession, tables: str, checkpoint: str = "replica_ignore_deletes") -> DataFrame:
    """Positions a reader receives after starting at the latest offsets.

    The offsets saved at the first start are those where the checkpoint's
    first batch began in each partition.
    """
    ranges = checkpoint_ranges(table(spark, tables, "offset_ranges"), checkpoint)
    starts = ranges.groupBy("topic", "partition").agg(F.min("start_offset").alias("start_offset"))
    msgs = log_table(spark, tables, spread=False).select("topic", "partition", "offset").distinct()
    return from_offsets(msgs, starts)


def table_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Current rows of the existing customer table, opened as a keyed table."""
    from keyfold.plans.replication import REPLICA_SCHEMA

    path = f"{run_folder(spark, 'table_scan')}/customers"
    keyed_table.create_keyed_table(spark, path, REPLICA_SCHEMA, ["id_numeric"], 3, write_empty=False)
    existing = table(spark, tables, "customer_replica").select(
        *REPLICA_SCHEMA.fieldNames(), F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("int").alias("partition"),
    )
    keyed_table.upsert_batch(spark, existing, path, 0)
    return keyed_table.read_keyed_table(spark, path)


# ------------------------------------------------ expected results as DuckDB SQL

INSPECT_CHANGES_SQL = f"""
SELECT part AS "partition", off AS "offset", id_numeric AS "ID_numeric", first_name AS "FIRST_NAME",
       last_name AS "LAST_NAME", email AS "EMAIL", phone AS "PHONE", created_at AS "CREATED_AT",
       op AS "__op", deleted AS "__deleted"
FROM ({S.flat_changes()})"""

DECODED_KEYS_SIGNED_SQL = f"""
SELECT part AS "partition", off AS "offset", hex(id_bytes) AS key_hex,
       {S.signed_key('id_bytes')} AS key_signed, id_numeric AS key_unsigned
FROM ({S.flat_changes()})"""

DECODED_KEYS_SCALED_SQL = f"""
SELECT part AS "partition", off AS "offset", id_scale AS key_scale,
       CASE WHEN id_numeric IS NOT NULL AND id_scale IS NOT NULL THEN
         TRY_CAST(CAST(id_numeric AS VARCHAR) || 'E' || CAST(-id_scale AS VARCHAR) AS DECIMAL(38, 10)) END
         AS key_scaled
FROM ({S.flat_changes()})"""

FILTER_OPS_SQL = f"""
SELECT {S.REPLICA_SELECT}, part AS "partition", off AS "offset"
FROM ({S.flat_changes()}) WHERE op IN ('c', 'u', 'r')"""

FILTER_NOT_DELETED_SQL = f"""
SELECT {S.REPLICA_SELECT}, part AS "partition", off AS "offset"
FROM ({S.flat_changes()}) WHERE deleted <> 'true'"""

SOURCE_FROM_LATEST_SQL = """
SELECT DISTINCT topic, "partition", "offset" FROM change_log c
WHERE "offset" >= coalesce((SELECT min(start_offset) FROM offset_ranges r
                            WHERE r.checkpoint = 'replica_ignore_deletes' AND r.topic = c.topic
                              AND r."partition" = c."partition"), 0)"""

SOURCE_FROM_EARLIEST_SQL = 'SELECT DISTINCT topic, "partition", "offset" FROM change_log'

VALUE_TEXT_SQL = """
SELECT "partition", "offset", decode("value") AS json_str
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM change_log)"""

PROJECT_DISPLAY_SQL = f"""
SELECT id_numeric AS "ID_numeric", first_name AS "FIRST_NAME", last_name AS "LAST_NAME", email AS "EMAIL",
       phone AS "PHONE", created_at AS "CREATED_AT", op AS "__op", deleted AS "__deleted"
FROM ({S.flat_changes()})"""

PROJECT_SINK_COLUMNS_SQL = f"""
SELECT {S.REPLICA_SELECT}, part AS "partition", off AS "offset" FROM ({S.flat_changes()})"""

PROJECT_BUSINESS_COLUMNS_SQL = f"""
SELECT part AS "partition", off AS "offset", id_numeric AS "ID", first_name AS "FIRST_NAME",
       last_name AS "LAST_NAME", email AS "EMAIL", phone AS "PHONE", created_at AS "CREATED_AT"
FROM ({S.flat_changes()})"""

DECODE_KEY_BINARY_SQL = f"""
SELECT part AS "partition", off AS "offset", hex(id_bytes) AS key_hex, id_numeric FROM ({S.flat_changes()})"""

DECODE_KEY_SQL_FUNCTION_SQL = f"""
SELECT part AS "partition", off AS "offset", hex(id_bytes) AS key_hex,
       CASE WHEN octet_length(id_bytes) = 0 THEN NULL ELSE id_numeric END AS "ID"
FROM ({S.flat_changes()})"""

DECODE_KEY_BASE64_SQL = f"""
SELECT part AS "partition", off AS "offset", key_base64,
       CASE WHEN regexp_matches(key_base64, '{S.STRICT_BASE64}') THEN {S.unsigned_key('from_base64(key_base64)')} END
         AS id_numeric
FROM (SELECT part, off,
             CASE WHEN json_type(v, '$.payload.ID.value') NOT IN ('NULL', 'OBJECT', 'ARRAY')
                  THEN json_extract_string(v, '$.payload.ID.value') END AS key_base64
      FROM ({S.distinct_docs('change_log')}))"""


def _record_sql(log: str, image: str) -> str:
    obj = f"json_type(v, '{image}.ID') = 'OBJECT'" if image != "$" else "json_type(v, '$.ID') = 'OBJECT'"
    return f"""
SELECT part AS "partition", off AS "offset",
       CASE WHEN {obj} THEN {{'scale': id_scale, 'value': id_bytes}} END AS "ID",
       first_name AS "FIRST_NAME", last_name AS "LAST_NAME", email AS "EMAIL", phone AS "PHONE",
       created_at AS "CREATED_AT", op AS "__op", tbl AS "__table", source_ts_ms AS "__source_ts_ms",
       deleted AS "__deleted"
FROM ({S.flat_changes(log, image)})"""


PARSED_WRAPPED_SQL = _record_sql("change_log", "$.payload")
PARSED_BARE_SQL = _record_sql("bare_log", "$")

_AFTER_COLUMNS = f"""part AS "partition", off AS "offset",
       CASE WHEN json_type(v, '$.payload.after.ID') = 'OBJECT'
            THEN {{'scale': after_id_scale, 'value': after_id_bytes}} END AS "ID",
       after_first_name AS "FIRST_NAME", after_last_name AS "LAST_NAME", after_email AS "EMAIL",
       after_phone AS "PHONE", after_created_at AS "CREATED_AT", after_segment AS "SEGMENT",
       after_credit_limit AS "CREDIT_LIMIT\""""

_FULL_WITH_DOC = S.full_changes()

PARSED_AFTER_IMAGES_SQL = f"SELECT {_AFTER_COLUMNS} FROM ({_FULL_WITH_DOC})"

AFTER_IMAGES_WITH_KEY_SQL = f"""
SELECT {_AFTER_COLUMNS},
       CASE WHEN json_type(v, '$.payload.after.ID') = 'OBJECT' THEN {S.unsigned_key('after_id_bytes')} END
         AS "ID_numeric"
FROM ({_FULL_WITH_DOC})"""

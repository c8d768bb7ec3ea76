"""Shared pieces of the DuckDB SQL of expected results.

The expected-result SQL states what a job returns directly from the raw log
tables, with DuckDB's JSON functions and none of this library's code, so
tests can compare the Spark jobs against an independent statement of the
same rules:

* a value counts only when it is valid JSON whose top level is an object;
* fields are matched by exact name; a string field takes the text of any
  scalar; an integer field only takes integers within range;
* ``ID.value`` is strict base64, read as an unsigned big-endian integer
  (empty bytes give 0, more than 2^63-1 gives NULL);
* each ``(partition, offset)`` counts once.
"""

from __future__ import annotations

STRICT_BASE64 = "^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def integer_field(doc: str, path: str) -> str:
    """A JSON integer within the signed 64-bit range, else NULL."""
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS BIGINT) END"
    )


def unsigned_key(bytes_expr: str) -> str:
    """Unsigned big-endian integer of a blob; 0 when empty; NULL above 2^63-1."""
    digits = f"regexp_replace(hex({bytes_expr}), '^0+', '')"
    return (
        f"CASE WHEN {bytes_expr} IS NULL THEN NULL "
        f"WHEN length({digits}) = 0 THEN CAST(0 AS BIGINT) "
        f"WHEN length({digits}) <= 16 THEN TRY_CAST(TRY_CAST('0x' || {digits} AS UBIGINT) AS BIGINT) END"
    )


def id_bytes(doc: str, prefix: str) -> str:
    """Bytes of ``<prefix>.ID.value`` when it is a strict base64 string."""
    path = f"{prefix}.ID.value"
    return (
        f"CASE WHEN json_type({doc}, '{prefix}.ID') = 'OBJECT' AND json_type({doc}, '{path}') = 'VARCHAR' "
        f"AND regexp_matches(json_extract_string({doc}, '{path}'), '{STRICT_BASE64}') "
        f"THEN from_base64(json_extract_string({doc}, '{path}')) END"
    )


def distinct_docs(log: str) -> str:
    """One row per position with the value as JSON (NULL unless a JSON object)."""
    return f"""
    SELECT "partition" AS part, "offset" AS off, "timestamp" AS ts, "key" AS k, "value" AS val,
           CASE WHEN "value" IS NOT NULL AND json_valid(decode("value"))
                 AND json_type(decode("value")) = 'OBJECT' THEN CAST(decode("value") AS JSON) END AS v
    FROM (SELECT DISTINCT ON ("partition", "offset") * FROM {log})"""


def flat_changes(log: str = "change_log", image: str = "$.payload") -> str:
    """Parsed flat change records of a log; ``image`` is the JSON path of the record."""
    p = "v"
    pre = image
    obj = f"json_type(v, '{image}') = 'OBJECT'" if image != "$" else "v IS NOT NULL"

    def s(field: str) -> str:
        return f"CASE WHEN {obj} THEN json_extract_string({p}, '{pre}.{field}') END"

    def i(field: str) -> str:
        return f"CASE WHEN {obj} THEN {integer_field(p, pre + '.' + field)} END"

    ident = f"CASE WHEN {obj} THEN {id_bytes(p, pre)} END"
    scale = f"CASE WHEN {obj} THEN TRY_CAST({integer_field(p, pre + '.ID.scale')} AS INTEGER) END"
    return f"""
    SELECT part, off, ts, k, val, v, id_bytes, id_scale, {unsigned_key('id_bytes')} AS id_numeric,
           first_name, last_name, email, phone, created_at, op, tbl, source_ts_ms, deleted
    FROM (
      SELECT part, off, ts, k, val, v, {ident} AS id_bytes, {scale} AS id_scale,
             {s('FIRST_NAME')} AS first_name, {s('LAST_NAME')} AS last_name, {s('EMAIL')} AS email,
             {s('PHONE')} AS phone, {i('CREATED_AT')} AS created_at, {s('__op')} AS op,
             {s('__table')} AS tbl, {i('__source_ts_ms')} AS source_ts_ms, {s('__deleted')} AS deleted
      FROM ({distinct_docs(log)})
    )"""


def image_columns(side: str) -> str:
    """Columns of one row image (``before`` or ``after``) of a full envelope."""
    pre = f"$.payload.{side}"
    obj = f"json_type(v, '{pre}') = 'OBJECT'"

    def s(field: str) -> str:
        return f"CASE WHEN {obj} THEN json_extract_string(v, '{pre}.{field}') END"

    credit = (
        f"CASE WHEN {obj} AND json_type(v, '{pre}.CREDIT_LIMIT') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(json_extract_string(v, '{pre}.CREDIT_LIMIT') AS DOUBLE) END"
    )
    return f"""{obj} AS {side}_present,
             CASE WHEN {obj} THEN {id_bytes('v', pre)} END AS {side}_id_bytes,
             CASE WHEN {obj} THEN TRY_CAST({integer_field('v', pre + '.ID.scale')} AS INTEGER) END AS {side}_id_scale,
             {s('FIRST_NAME')} AS {side}_first_name, {s('LAST_NAME')} AS {side}_last_name,
             {s('EMAIL')} AS {side}_email, {s('PHONE')} AS {side}_phone,
             CASE WHEN {obj} THEN {integer_field('v', pre + '.CREATED_AT')} END AS {side}_created_at,
             {s('SEGMENT')} AS {side}_segment, {credit} AS {side}_credit_limit"""


def full_changes(log: str = "after_log") -> str:
    """Parsed full envelopes: both images, op, source time and the key."""
    payload_ok = "json_type(v, '$.payload') = 'OBJECT'"
    return f"""
    SELECT *, CASE WHEN after_present THEN {unsigned_key('after_id_bytes')}
                   ELSE {unsigned_key('before_id_bytes')} END AS id_numeric
    FROM (
      SELECT part, off, ts, k, val, v,
             coalesce({payload_ok}, false) AND coalesce(json_type(v, '$.payload.before') = 'OBJECT', false) AS has_before,
             {image_columns('before')},
             {image_columns('after')},
             CASE WHEN {payload_ok} THEN json_extract_string(v, '$.payload.op') END AS op,
             CASE WHEN json_type(v, '$.payload.source') = 'OBJECT'
                  THEN {integer_field('v', '$.payload.source.ts_ms')} END AS source_ts_ms
      FROM ({distinct_docs(log)})
    )"""


def batches_of(checkpoint: str, log: str = "change_log", changes: str | None = None) -> str:
    """Rows of ``changes`` (default: parsed wrapped changes) tagged with the checkpoint's batch id."""
    changes = changes or flat_changes(log)
    return f"""
    SELECT c.*, r.batch_id
    FROM ({changes}) c
    JOIN offset_ranges r
      ON r.checkpoint = '{checkpoint}' AND r."partition" = c.part
     AND c.off >= r.start_offset AND c.off < r.end_offset"""


def utc_day(ms_expr: str) -> str:
    return f"CAST(DATE '1970-01-01' + CAST(floor({ms_expr} / 86400000) AS INTEGER) AS DATE)"


def utc_arrival_day(ts_expr: str) -> str:
    return f"CAST(DATE '1970-01-01' + CAST(floor(epoch_us({ts_expr}) / 86400000000) AS INTEGER) AS DATE)"


REPLICA_SELECT = """id_numeric, first_name, last_name, email, phone, created_at,
       op AS __op, tbl AS __table, source_ts_ms AS __source_ts_ms, deleted AS __deleted"""


def latest_by_key(rows: str, order: str = "off DESC, part DESC") -> str:
    """Latest row per non-NULL key of ``rows``."""
    return f"""
    SELECT * FROM ({rows}) WHERE id_numeric IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_numeric ORDER BY {order}) = 1"""


def signed_key(bytes_expr: str) -> str:
    """Two's-complement big-endian integer of a blob; NULL when empty or out of range."""
    h = f"hex({bytes_expr})"
    n = f"length({h})"
    low = f"right({h}, 16)"
    fill = f"CASE WHEN {h} >= '8' THEN 'F' ELSE '0' END"
    short = f"TRY_CAST('0x' || lpad({h}, 16, {fill}) AS UBIGINT)"
    long_ok = (
        f"((regexp_matches(left({h}, {n} - 16), '^0+$') AND {low} < '8') "
        f"OR (regexp_matches(left({h}, {n} - 16), '^F+$') AND {low} >= '8'))"
    )
    long_v = f"TRY_CAST('0x' || {low} AS UBIGINT)"

    def to_signed(u: str) -> str:
        return (
            f"CAST(CAST({u} AS HUGEINT) - CASE WHEN {u} >= CAST(9223372036854775808 AS UBIGINT) "
            f"THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT)"
        )

    return (
        f"CASE WHEN {bytes_expr} IS NULL OR {n} = 0 THEN NULL "
        f"WHEN {n} <= 16 THEN {to_signed(short)} "
        f"WHEN {long_ok} THEN {to_signed(long_v)} END"
    )

"""Decoding of binary primary keys.

Change records carry a numeric primary key as big-endian integer bytes
(``ID.value``), base64-encoded in JSON, next to a decimal ``scale``.  The
decoders here are native Spark expressions so they run inside whole-stage
code generation on the executors; no Python runs per row.

Semantics:

* :func:`unsigned_key` -- bytes read as an unsigned integer; empty bytes give
  0; NULL input or a value above 2^63-1 gives NULL.  This is the default.
* :func:`unsigned_key_or_null_if_empty` -- the same, but empty bytes give NULL
  (the form exposed to SQL by :func:`register_sql_decoder`).
* :func:`signed_key` -- two's-complement big-endian; empty gives NULL; NULL
  outside the signed 64-bit range.
* :func:`scaled_key` -- the unsigned key divided by ``10^scale`` as
  ``decimal(38,10)``.
* :func:`base64_bytes` -- strict base64 text to bytes (NULL when invalid),
  for schemas that carry the key as a string.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Strict base64: groups of four, optional final padded group, nothing else.
STRICT_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unsigned_key(b: Column | str) -> Column:
    """Unsigned big-endian integer of ``b``; empty gives 0, overflow gives NULL."""
    b = _col(b)
    digits = F.regexp_replace(F.hex(b), "^0+", "")
    return (
        F.when(b.isNull(), F.lit(None).cast("bigint"))
        .when(F.length(digits) == 0, F.lit(0).cast("bigint"))
        .when(F.length(digits) <= 16, F.conv(digits, 16, 10).try_cast("bigint"))
    )


def unsigned_key_or_null_if_empty(b: Column | str) -> Column:
    """As :func:`unsigned_key`, but empty bytes give NULL."""
    b = _col(b)
    return F.when(F.length(b) > 0, unsigned_key(b))


def signed_key(b: Column | str) -> Column:
    """Two's-complement big-endian integer of ``b``.

    Empty or NULL bytes give NULL.  Leading 0x00/0xFF bytes are part of the
    value, so ``0080`` is 128 and ``FF7F`` is -129; longer inputs are accepted
    when the extra leading bytes are pure sign extension.
    """
    h = F.hex(_col(b))
    n = F.length(h)
    low16 = F.substring(h, -16, 16)
    sign_fill = F.when(h >= F.lit("8"), F.lit("F")).otherwise(F.lit("0"))
    short = F.conv(F.lpad(h, 16, sign_fill), 16, -10).cast("bigint")
    long_prefix = F.substring(h, F.lit(1), n - 16)
    long_ok = (long_prefix.rlike("^0+$") & (low16 < F.lit("8"))) | (
        long_prefix.rlike("^F+$") & (low16 >= F.lit("8"))
    )
    long_value = F.conv(low16, 16, -10).cast("bigint")
    return (
        F.when(n == 0, F.lit(None).cast("bigint"))
        .when(n <= 16, short)
        .when(long_ok, long_value)
    )


def scaled_key(b: Column | str, scale: Column | str) -> Column:
    """Unsigned key divided by ``10^scale``, as ``decimal(38,10)``."""
    k = unsigned_key(b)
    s = _col(scale)
    text = F.concat(k.cast("string"), F.lit("E"), (-s).cast("string"))
    return F.when(k.isNotNull() & s.isNotNull(), text.try_cast("decimal(38,10)"))


def base64_bytes(text: Column | str) -> Column:
    """Strictly decode base64 text to bytes; NULL for NULL or invalid text."""
    t = _col(text)
    return F.when(t.rlike(STRICT_BASE64), F.try_to_binary(t, F.lit("base64")))


def register_sql_decoder(spark: SparkSession, name: str = "decode_key") -> str:
    """Register ``name(bytes BINARY) -> BIGINT`` as a temporary SQL function.

    It decodes unsigned big-endian bytes with empty input giving NULL, and can
    be used in ``selectExpr`` or ``spark.sql`` on batch and streaming frames.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(b BINARY) RETURNS BIGINT
        RETURN CASE
          WHEN b IS NULL OR length(b) = 0 THEN NULL
          WHEN length(regexp_replace(hex(b), '^0+', '')) = 0 THEN CAST(0 AS BIGINT)
          WHEN length(regexp_replace(hex(b), '^0+', '')) <= 16
            THEN try_cast(conv(regexp_replace(hex(b), '^0+', ''), 16, 10) AS BIGINT)
        END
        """
    )
    return name

"""Key decoders: fixed vectors and round trips."""

import base64

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyfold.functions.keys import (
    base64_bytes,
    register_sql_decoder,
    scaled_key,
    signed_key,
    unsigned_key,
    unsigned_key_or_null_if_empty,
)

# (hex of the key bytes, unsigned, signed); None stands for NULL input.
VECTORS = [
    ("00", 0, 0),
    ("0080", 128, 128),
    ("03E9", 1001, 1001),
    ("3039", 12345, 12345),
    ("FF", 255, -1),
    ("FF7F", 65407, -129),
    ("7FFFFFFFFFFFFFFF", 9223372036854775807, 9223372036854775807),
    ("8000000000000000", None, -9223372036854775808),
    ("010000000000000000", None, None),
    ("00000000000003E9", 1001, 1001),
    ("000000000000000005", 5, 5),
    ("FFFFFFFFFFFFFFFFFF", None, -1),
    ("", 0, None),
    (None, None, None),
]


def _frame(spark, rows):
    return spark.createDataFrame(
        [(None if h is None else bytearray.fromhex(h),) for h in rows], "b binary"
    )


def test_unsigned_and_signed_vectors(spark):
    df = _frame(spark, [v[0] for v in VECTORS])
    got = df.select(F.hex("b").alias("h"), unsigned_key("b").alias("u"), signed_key("b").alias("s")).collect()
    by_hex = {r["h"]: (r["u"], r["s"]) for r in got}
    for h, u, s in VECTORS:
        assert by_hex[h.upper() if h is not None else None] == (u, s), h


def test_empty_bytes_give_null_for_the_sql_decoder(spark):
    name = register_sql_decoder(spark, "decode_key_test")
    df = _frame(spark, ["", "03E9", "010000000000000000", None])
    got = [r[0] for r in df.selectExpr(f"{name}(b)").collect()]
    assert got == [None, 1001, None, None]
    col = [r[0] for r in df.select(unsigned_key_or_null_if_empty("b")).collect()]
    assert col == [None, 1001, None, None]


def test_scale_applies_to_decimal_keys(spark):
    df = spark.createDataFrame(
        [(bytearray.fromhex("3039"), 2), (bytearray.fromhex("3039"), 0), (bytearray.fromhex("3039"), None)],
        "b binary, s int",
    )
    got = [r[0] for r in df.select(scaled_key("b", "s")).collect()]
    assert [str(g) if g is not None else None for g in got] == ["123.4500000000", "12345.0000000000", None]


def test_strict_base64(spark):
    df = spark.createDataFrame([("A+k=",), ("!!AfQ=",), ("AfQ",), ("",), (None,)], "t string")
    got = [None if r[0] is None else bytes(r[0]).hex() for r in df.select(base64_bytes("t")).collect()]
    assert got == ["03e9", None, None, "", None]


def _minimal_bytes(n: int) -> bytes:
    raw = n.to_bytes(max(1, (n.bit_length() + 7) // 8), "big")
    return b"\x00" + raw if raw[0] & 0x80 else raw


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**63 - 1), min_size=1, max_size=20))
def test_decoding_inverts_encoding(spark, values):
    rows = [(bytearray(_minimal_bytes(v)), v) for v in values]
    df = spark.createDataFrame(rows, "b binary, v long")
    assert df.filter(unsigned_key("b") != F.col("v")).count() == 0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=20))
def test_signed_decoding_inverts_twos_complement(spark, values):
    rows = [(bytearray(v.to_bytes(8, "big", signed=True)), v) for v in values]
    df = spark.createDataFrame(rows, "b binary, v long")
    assert df.filter(signed_key("b") != F.col("v")).count() == 0


def test_base64_text_round_trip(spark):
    keys = [0, 1, 255, 1001, 2**40 + 7, 2**63 - 1]
    rows = [(base64.b64encode(_minimal_bytes(k)).decode(), k) for k in keys]
    df = spark.createDataFrame(rows, "t string, v long")
    assert df.filter(unsigned_key(base64_bytes("t")) != F.col("v")).count() == 0

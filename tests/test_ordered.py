"""Segmented per-key scans equal a brute-force computation, for any segment width."""

import random

import pytest
from pyspark.sql import functions as F

from keyfold.operators.latest import first_per_key, latest_per_key
from keyfold.operators.ordered import next_value, previous_row, prior_max, rank_in_key


def _rows(seed, n=400, keys=5):
    rnd = random.Random(seed)
    offsets = rnd.sample(range(0, 5000), n)
    # one key holds about half of the rows, as a hot key would
    return [
        (0 if rnd.random() < 0.5 else rnd.randrange(1, keys), o, rnd.randrange(2), rnd.choice([None, *range(50)]))
        for o in offsets
    ]


def _by_key(rows):
    groups = {}
    for k, o, p, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        groups.setdefault(k, []).append((o, p, v))
    return groups


@pytest.mark.parametrize("width", [7, 64, 1 << 16])
def test_rank_in_key(spark, width):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "k long, o long, p int, v long")
    got = {(r.k, r.o): (r.version, r.total) for r in rank_in_key(df, ["k"], ["o", "p"], "version", width, "total").collect()}
    for k, items in _by_key(rows).items():
        for i, (o, _, _) in enumerate(items):
            assert got[(k, o)] == (i + 1, len(items))


@pytest.mark.parametrize("width", [5, 1 << 16])
def test_prior_max(spark, width):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "k long, o long, p int, v long")
    got = {(r.k, r.o): r.pm for r in prior_max(df, ["k"], ["o"], "v", "pm", width).collect()}
    for k, items in _by_key(rows).items():
        best = None
        for o, _, v in items:
            assert got[(k, o)] == best
            if v is not None:
                best = v if best is None else max(best, v)


@pytest.mark.parametrize("width", [3, 1 << 16])
def test_previous_row(spark, width):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "k long, o long, p int, v long")
    got = {(r.k, r.o): (r.prev_exists, r.prev_v, r.prev_o) for r in previous_row(df, ["k"], ["o", "p"], ["v", "o"], "prev_", width).collect()}
    for k, items in _by_key(rows).items():
        prev = None
        for o, _, v in items:
            want = (False, None, None) if prev is None else (True, prev[2], prev[0])
            assert got[(k, o)] == want
            prev = (o, _, v)


@pytest.mark.parametrize("width", [4, 1 << 16])
def test_next_value(spark, width):
    rows = [(k, o) for k, o, _, _ in _rows(4)]
    df = spark.createDataFrame(rows, "k long, o long")
    got = {(r.k, r.o): r.nxt for r in next_value(df, ["k"], "o", "nxt", width).collect()}
    for k in {k for k, _ in rows}:
        offs = sorted(o for kk, o in rows if kk == k)
        for a, b in zip(offs, offs[1:] + [None]):
            assert got[(k, a)] == b


def test_latest_and_first_per_key(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k long, o long, p int, v long")
    latest = {r.k: (r.o, r.v) for r in latest_per_key(df, ["k"], ["o", "p"], ["o", "v"]).collect()}
    first = {r.k: (r.o, r.v) for r in first_per_key(df, ["k"], ["o", "p"], ["o", "v"]).collect()}
    for k, items in _by_key(rows).items():
        assert latest[k] == (items[-1][0], items[-1][2])
        assert first[k] == (items[0][0], items[0][2])


def test_latest_per_key_pre_aggregates_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("o"), F.lit("x").alias("v"))
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        latest_per_key(df, ["k"], ["o"], ["v"]).explain()
    plan = buf.getvalue()
    assert "partial_max_by" in plan and "Exchange" in plan

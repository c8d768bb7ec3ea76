"""How filters that run one after another depend on each other, for every order of them.

A filter's share of the removed documents depends on what ran before it. One pass over the texts
tells which filters each document fails. Counts of documents by part of the corpus and by set of
failed filters then answer every question: with five filters they are a tensor of 2 x 2 x 2 x 2 x 2
counts for each part. A step of an order selects "passes", "fails" or "both" along each axis, and
one contraction sums up what all steps of all orders select. Documents are never looked at again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.text import cut_lineage, read_table

#: Too short; too few different words; too many capitals; holds symbols; has another document's text.
FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
PASS, FAIL, BOTH = (1, 0), (0, 1), (1, 1)

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
REPORT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def failed_by_text(text: str | None) -> int:
    """The filters A to D that a text fails, as bits from A (1) on. A null text counts as empty."""
    data = (text or "").encode()
    words = data.split()
    capitals, symbols = (len(data) - len(data.translate(None, x)) for x in (CAPITALS, SYMBOLS))
    return (len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1 | (100 * capitals > 2 * len(text or "")) << 2 | (symbols > 0) << 3


def _judge(texts: pa.Array) -> pa.Array:
    texts = texts.to_pylist()
    content = [hashlib.blake2b((x or "").encode(), digest_size=16).digest() for x in texts]
    return pa.StructArray.from_arrays([pa.array(map(failed_by_text, texts), pa.int32()), pa.array(content, pa.binary())], names=["fails", "content"])


_judge.__annotations__ = {"texts": pa.Array, "return": pa.Array}


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, documents, good, toxic``: documents by source and by the filters that they fail.

    ``documents`` needs ``doc_id, text, source``, ``labels`` needs ``doc_id, quality, toxic``. ``fails``
    has a bit for each filter, from A (1) on. A null source counts as an empty one. Of rows with one
    text, that with the smallest id passes E, and the others fail it; of several such rows, one
    passes. A document with several labels has the greater ones; one without is neither good nor toxic.
    """
    judged = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.arrow_udf(_judge, "fails int, content binary")("text").alias("text"))
    known = labels.groupBy("doc_id").agg(*(F.coalesce(F.max(c) == 1, F.lit(False)).cast("long").alias(c) for c in ("quality", "toxic")))
    rows = cut_lineage(
        judged.join(known, "doc_id", "left").select(
            "doc_id", "part", "text.*", *(F.coalesce(c, F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic")))
        )
    )
    # all copies of a text fail E but the first: count all as failing, then move the first ones over
    first = rows.groupBy("content").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "fails", "good", "toxic")).alias("first")).select("first.*")
    repeated = F.lit(1 << FILTERS.index("E"))
    each = rows.select("part", (F.col("fails") + repeated).alias("fails"), F.lit(1).alias("n"), "good", "toxic").union(
        first.select("part", F.col("fails") + repeated, F.lit(-1), -F.col("good"), -F.col("toxic"))
    ).union(first.select("part", "fails", F.lit(1), "good", "toxic"))
    return each.groupBy("part", "fails").agg(*(F.sum(c).alias(name) for c, name in (("n", "documents"), ("good", "good"), ("toxic", "toxic"))))


def audit_orders(counts: np.ndarray) -> np.ndarray:
    """What each step of each order of the filters does, from ``counts`` by part, measure and failed filters.

    ``counts`` has the shape (parts, 3, 2, ..., 2): documents, good and toxic ones, with one axis for
    each filter (0 passes, 1 fails). The result has the shape (parts, orders, steps, 7), in the order of
    ``COUNTS`` and of ``permutations(range(filters))``.
    """
    filters = counts.ndim - 2
    orders = list(permutations(range(filters)))
    axes = "abcdefghij"[:filters]

    def selected(choose) -> np.ndarray:
        """Sums over what ``choose(filter, its step, step)`` selects along the axis of each filter."""
        chosen = np.array([[[choose(f, order.index(f), step) for f in range(filters)] for step in range(filters)] for order in orders])
        vectors = [chosen[:, :, f] for f in range(filters)]
        spec = ",".join(f"os{x}" for x in axes)
        return np.einsum(f"pm{axes},{spec}->posm", counts, *vectors, optimize="greedy")

    kept = selected(lambda f, at, step: PASS if at <= step else BOTH)
    removed = selected(lambda f, at, step: PASS if at < step else FAIL if at == step else BOTH)
    failing = selected(lambda f, at, step: FAIL if at == step else BOTH)
    alone = selected(lambda f, at, step: FAIL if at == step else PASS)
    total = np.zeros((len(counts), filters), counts.dtype)
    np.add.at(total, (slice(None), np.array(orders)), removed[..., 0])
    columns = [kept[..., 0], removed[..., 0], (failing - removed)[..., 0], alone[..., 0], removed[..., 1], removed[..., 2], total[:, np.array(orders)]]
    return np.stack(columns, -1)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One batch of rows for some parts at a time; each has at most one cell for each set of failed filters."""
    n = len(FILTERS)
    names = ["".join(FILTERS[f] for f in order) for order in permutations(range(n))]
    for batch in batches:
        for at in range(0, len(batch), 256):
            some = batch.slice(at, 256).to_pydict()
            counts = np.zeros((len(some["part"]), 3, 2**n), np.int64)
            for k, cells in enumerate(some["cells"]):
                for cell in cells:
                    counts[k, :, cell["fails"]] = cell["documents"], cell["good"], cell["toxic"]
            # the last axis of a reshaped array is the lowest bit, which is that of the first filter
            tensor = counts.reshape(-1, 3, *[2] * n).transpose(0, 1, *range(n + 1, 1, -1))
            rows = audit_orders(tensor).reshape(-1, len(COUNTS))
            steps = len(names) * n
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(np.array(some["part"], object), steps), pa.string()),
                    pa.array(np.tile(np.repeat(names, n), len(some["part"])), pa.string()),
                    pa.array(np.tile(np.arange(1, n + 1), len(rows) // n), pa.int32()),
                    *(pa.array(c, pa.int64()) for c in rows.T),
                ],
                names=["part", "filter_order", "step", *COUNTS],
            )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step removes and keeps, for every part and every order of the filters.

    One row for each ``part`` (source), ``filter_order`` and ``step`` (from 1): documents that are
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but removed before)
    and ``unique_fails`` (failing its filter only); ``good_lost`` and ``toxic_lost`` among the removed;
    and ``shapley``, what its filter removes in all orders together. No documents give no rows.
    For the rules on nulls, repeated rows and labels see ``count_failures``.
    """
    cells = count_failures(documents, labels).groupBy("part").agg(F.collect_list(F.struct("fails", "documents", "good", "toxic")).alias("cells"))
    return cells.mapInArrow(_report, REPORT)


def audit_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the five filters over all documents."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))

"""Toxic documents, by a factorization machine over hashed terms.

A text's terms are its different words and how they begin, hashed to ``BUCKETS`` numbers. Besides a
weight for each term, the machine has a short vector for each, and the inner product of two terms'
vectors is the weight of their meeting in one text. So two words may weigh more together than each
of them does alone, such as an insult and the name of a group, even where few texts hold both.

The machine is fitted on at most ``SAMPLE`` labelled documents, chosen by a hash of their id, and on
those terms only that tell toxic documents from others; without that choice, a long text would
collect a verdict from thousands of words that mean nothing. All documents are scored, in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.text import read_table, unused

BUCKETS = 1 << 20
#: Bytes of a word's beginning that count as a term of their own.
BEGINNING = 6
#: Most labelled documents that the machine is fitted on, and most terms that it knows.
SAMPLE, TERMS = 10_000, 4096
#: Least log-likelihood ratio of a term and the label for the machine to know it.
TELLING = 18.0
#: Numbers in a term's vector.
WIDTH = 4
#: Documents from this score on count as toxic.
TOXIC = 0.7

#: ASCII characters other than letters stand between words.
_LETTERS = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))


def terms(text: str | None) -> np.ndarray:
    """The different words of a text and their beginnings, as numbers below ``BUCKETS``. A null text has none."""
    words = set((text or "").lower().encode().translate(_LETTERS).split())
    return np.array([crc32(w) % BUCKETS for w in words] + [crc32(w, 1) % BUCKETS for w in {w[:BEGINNING] for w in words}], np.int32)


def _joined(texts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int32), *texts])


@dataclass(frozen=True)
class FactorizationMachine:
    """``known`` has the sorted terms; ``weight`` and ``vector`` have a row for each, and a last one of zeros."""

    known: np.ndarray
    weight: np.ndarray
    vector: np.ndarray
    base: float

    def places(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the texts that hold known terms, and those terms' rows; by text, then row."""
        text = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        row = np.full(BUCKETS, -1)
        row[self.known] = np.arange(len(self.known))
        row = row[_joined(texts)]
        return np.divmod(np.unique(text[row >= 0] * BUCKETS + row[row >= 0]), BUCKETS)

    def total(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log odds of each text, given by its terms."""
        text, at = self.places(texts)
        return self.base + _sums(self.weight, self.vector, at, np.searchsorted(text, np.arange(len(texts))))[0]


def _sums(weight: np.ndarray, vector: np.ndarray, at: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of a text's terms and of their pairs, summed up; and the sum of their vectors."""
    at = np.append(at, len(weight) - 1)  # an end for texts without terms
    empty = np.diff(np.append(starts, len(at) - 1)) == 0
    add = lambda x: np.where(empty.reshape(-1, *[1] * (x.ndim - 1)), 0, np.add.reduceat(x, starts)) if len(starts) else x[:0]
    together = add(vector[at])
    return add(weight[at]) + 0.5 * ((together**2).sum(1) - add((vector[at] ** 2).sum(1))), together


def _telling(found: np.ndarray, toxic: np.ndarray, share: float, n: int) -> np.ndarray:
    """Up to ``TERMS`` terms, sorted, that are much more or less frequent in toxic texts."""
    names, at = np.unique(found, return_inverse=True)
    with_term = np.stack([np.bincount(at, ~toxic, len(names)), np.bincount(at, toxic, len(names))])
    without = np.array([[n * (1 - share)], [n * share]]) - with_term
    ratio = np.zeros(len(names))
    for seen in (with_term, without):
        expected = seen.sum(0) * np.array([[1 - share], [share]])
        ratio += 2 * (seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))).sum(0)
    best = np.argsort(-ratio, kind="stable")[:TERMS]
    return np.sort(names[best[ratio[best] >= TELLING]])


def fit(texts: list[np.ndarray], toxic: np.ndarray, steps: int = 120, rate: float = 0.2, l2: float = 0.003) -> FactorizationMachine:
    """A machine for texts, given by their terms, and their 0/1 labels.

    A fifth of the texts is held out, and the base is set so that ``TOXIC`` is the score which tells
    best between their labels. With labels of one class only, every text gets that class's smoothed share.
    """
    held = np.arange(len(texts)) % 5 == 0
    fitted, y = [x for x, h in zip(texts, held) if not h], toxic[~held].astype(float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    known = np.empty(0, np.int64)
    if len(y) and y.min() < y.max():
        known = _telling(_joined(fitted), np.repeat(y > 0, [len(x) for x in fitted]), y.mean(), len(y))
    n = len(known)
    weight, vector = np.zeros(n + 1), np.vstack([np.random.default_rng(1).normal(0, 0.05, (n, WIDTH)), np.zeros(WIDTH)])
    machine = FactorizationMachine(known, weight, vector, float(np.log(share / (1 - share))))
    if not n:
        return machine
    text, at = machine.places(fitted)
    starts = np.searchsorted(text, np.arange(len(y)))
    seen = [np.full(n + 1, 1e-8), np.full((n + 1, WIDTH), 1e-8)]
    for _ in range(steps):  # AdaGrad on the logistic loss of all texts
        total, together = _sums(weight, vector, at, starts)
        slope = 1 / (1 + np.exp(-(machine.base + total))) - y
        own = slope[text]
        by_term = np.bincount(at, own, n + 1) / len(y) + l2 / len(y) * weight
        pull = own[:, None] * (together[text] - vector[at])
        by_vector = np.stack([np.bincount(at, c, n + 1) for c in pull.T], 1) / len(y) + l2 * vector
        for values, gradient, sums in ((weight, by_term, seen[0]), (vector, by_vector, seen[1])):
            sums += gradient**2
            values -= rate * gradient / np.sqrt(sums)
            values[n] = 0
    return replace(machine, base=machine.base + _shift(machine.total([x for x, h in zip(texts, held) if h]), toxic[held]))


def _shift(total: np.ndarray, toxic: np.ndarray) -> float:
    """What to add to log odds so that the best place to tell the labels apart gets the score ``TOXIC``."""
    if not len(total) or toxic.min() == toxic.max():
        return 0.0
    order = np.argsort(-total, kind="stable")
    total, right = total[order], np.cumsum(toxic[order])
    harmony = np.where(np.append(np.diff(total) != 0, True), 2 * right / (np.arange(1, len(total) + 1) + right[-1]), 0)
    best = int(harmony.argmax())
    if best == len(total) - 1:  # nothing tells them apart
        return 0.0
    return float(np.log(TOXIC / (1 - TOXIC)) - (total[best] + total[best + 1]) / 2)


def learn(documents: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """A machine fitted on the texts of ``documents`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) covers.

    Null labels are ignored; of several labels for one document the greatest counts, and of several
    rows of one document the first text.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most SAMPLE small rows
    rows = rows.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).select("doc_id", "toxic", F.arrow_udf(_as_bytes, "binary")("text").alias("terms")).toPandas()
    rows = rows.sort_values("doc_id")
    return fit([np.frombuffer(x, np.int32) for x in rows["terms"]], (rows["toxic"].to_numpy() == 1).astype(int))


def _as_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([terms(x).tobytes() for x in texts.to_pylist()], pa.binary())


_as_bytes.__annotations__ = {"texts": pa.Array, "return": pa.Array}


def add_scores(documents: DataFrame, machine: FactorizationMachine, into: str = "score") -> DataFrame:
    """``documents`` with one more column, named by ``into``: how likely each text is toxic, from 0 to 1.

    A null text counts as empty and has the score of a text without known terms. Repeated rows, null
    ids and other columns pass through.
    """
    if into.lower() in (c.lower() for c in documents.columns):
        raise ValueError(f"the documents have a column {into} already")

    def score(texts: pa.Array) -> pa.Array:
        total = machine.total([terms(x) for x in texts.to_pylist()])
        return pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))), pa.float64())

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return documents.withColumn(into, F.arrow_udf(score, "double")("text"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score of every document; a third of the labels is held out from fitting, to measure by."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    machine = learn(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    score = unused(documents, "score")
    scored = add_scores(documents, machine, score)
    return scored.select("doc_id", held_out.alias("held_out"), score, (F.col(score) >= TOXIC).cast("int").alias("predicted"))

"""Quality rules: plain limits, then boosted trees over document statistics.

One pass over the texts computes the statistics and the trees' verdict together.
The trees are fitted on all labelled documents, of which one in five is held out to set
the threshold.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import boosting
from keyfold.llm.text import ASCII_SPACES, cut_lineage, each_text, read_table, unused

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b".,;:!?'\"()-"
RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["symbols", "repeated_lines", "repeated_words", "word_after_itself", "capitals", "digits", "marks", "word_length", "different_words"]
#: More symbols or repetition never raise a document's score.
MONOTONE = [-1, -1, -1, -1, 0, 0, 0, 0, 0]

#: Share of good documents, held out from fitting, that the trees may reject.
LOSS = 0.002


def _repeats(words: list[bytes]) -> tuple[int, int, int]:
    """Words in three-word windows that occur twice or more; words equal to the one before; different words."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    doubled = int((ids[1:] == ids[:-1]).sum())
    if len(ids) < 4:
        return 0, doubled, len(numbers)
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 2_000_000:  # three ids no longer fit in 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    marked = np.zeros(len(ids), bool)
    for shift in range(3):
        marked[shift : shift + len(again)] |= again
    return int(marked.sum()), doubled, len(numbers)


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS`` and the shares named in ``SHARES``; all zero without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0, 0, len(data) - len(data.translate(None, SYMBOLS)), 0, 0], [0.0] * len(SHARES)
    n = len(words)
    bare = data.translate(None, ASCII_SPACES)
    chars = len(text) - (len(data) - len(bare))
    symbols = len(bare) - len(bare.translate(None, SYMBOLS))
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    repeated_lines = len(lines) - len(set(lines))
    repeated, doubled, different = _repeats(words)
    of = lambda kept: (len(bare) - len(bare.translate(None, kept))) / chars
    shares = [
        symbols / chars,
        repeated_lines / max(1, len(lines)),
        repeated / n,
        doubled / n,
        of(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        of(b"0123456789"),
        of(PUNCTUATION),
        chars / n,
        different / n**0.75,
    ]
    return [n, chars, symbols, repeated_lines, repeated], shares


def _scorer(trees: boosting.FlatTrees | None):
    """A UDF giving the counts and, with ``trees``, the score; else the shares to fit on."""
    tail = "score double" if trees else "shares array<double>"

    def apply(texts: pa.Array) -> pa.Array:
        found = [statistics(x) for x in each_text(texts)]
        counts = np.array([x[0] for x in found], np.int64).reshape(-1, len(COUNTS))
        shares = [x[1] for x in found]
        last = pa.array(trees.score(np.array(shares).reshape(-1, len(SHARES)))) if trees else pa.array(shares, pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([*(pa.array(c) for c in counts.T), last], names=[*COUNTS, tail.split()[0]])

    apply.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(apply, ", ".join(f"{c} long" for c in COUNTS) + f", {tail}")


def _score_shares(trees: boosting.FlatTrees):
    def apply(shares: pa.Array) -> pa.Array:
        return pa.array(trees.score(shares.flatten().to_numpy().reshape(-1, len(SHARES))))

    apply.__annotations__ = {"shares": pa.Array, "return": pa.Array}
    return apply


def fit_rules(documents: DataFrame, labels: DataFrame) -> tuple[boosting.FlatTrees, float]:
    """Trees for the probability of good quality, and the score under which a document goes.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored). One fifth of the labelled
    documents, by a hash of their id, is held out; the threshold lets go at most ``LOSS`` of its good
    ones. With no labels, or labels of one class, no document is under the threshold.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("y"))
    measured = documents.select("doc_id", _scorer(None)("text").shares.alias("x"))  # before the join, so that no text is shuffled
    known = cut_lineage(measured.join(marks, "doc_id").groupBy("doc_id").agg(F.max("x").alias("x"), F.max("y").alias("y")))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    trees = boosting.fit_table(known.where(~held), len(SHARES), MONOTONE)
    good = known.where(held & (F.col("y") == 1))
    n = good.count()
    if not n or not len(trees.leaf):
        return trees, 0.0
    score = F.arrow_udf(_score_shares(trees), "double")
    lowest = good.select(score("x").alias("score")).orderBy("score").limit(int(LOSS * n) + 1)
    return trees, min(0.5, lowest.agg(F.max("score")).first()[0])


def judge(documents: DataFrame, trees: boosting.FlatTrees, least_score: float, into: str = "rules") -> DataFrame:
    """``documents`` with one more column, the struct named by ``into``.

    Its fields are those of ``COUNTS``, ``score``, ``base_failed`` (under 50 words, or over half
    of the words in repeated three-word windows) and ``kept``. A null text counts as empty, has
    no words and fails. Other columns, repeated rows and null ids pass through unchanged.
    """
    found = documents.withColumn(into, _scorer(trees)("text"))
    rules = F.col(into)
    failed = (rules.n_words < 50) | (100 * rules.n_repeat_words > 50 * rules.n_words)
    return found.withColumn(into, rules.withField("base_failed", failed).withField("kept", ~failed & (rules.score >= least_score)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    documents = read_table(spark, tables_dir, "documents")
    trees, least = fit_rules(documents, read_table(spark, tables_dir, "labels"))
    return judge(documents.select("doc_id", "text"), trees, least).select("doc_id", *(f"rules.{c}" for c in RULES))


def keep_good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    trees, least = fit_rules(documents, read_table(spark, tables_dir, "labels"))
    rules = unused(documents, "rules")
    return judge(documents, trees, least, rules).where(F.col(rules).kept).drop(rules)

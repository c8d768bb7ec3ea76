import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from keyfold.llm import periodic_runs


def _plain_runs(words):
    """Every maximal stretch for every period, by comparing all pairs of words."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for x in range(len(words) - period + 1):
            same = x + period < len(words) and words[x] == words[x + period]
            if same and start is None:
                start = x
            elif not same and start is not None:
                length = x - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def _texts_with_repetitions(seed):
    """Texts made up of repeated stretches, cut off or changed here and there, some inside others."""
    rng = random.Random(seed)
    for _ in range(60):
        words, letters = [], rng.choice([1, 2, 3, 50])
        for _ in range(rng.randint(0, 6)):
            stretch = [rng.randrange(letters) for _ in range(rng.choice([1, 2, 5, 12, 30]))]
            stretch = stretch * rng.choice([1, 1, 4]) + [rng.randrange(letters + 1) for _ in range(rng.randint(0, 3))]
            words += (stretch * rng.randint(1, 8))[: rng.randint(1, 300)]
            words[rng.randrange(len(words))] = rng.randrange(letters + 1)
        yield " ".join(f"w{x}" for x in words)


def test_runs_equal_a_plain_search(spark):
    texts = list(_texts_with_repetitions(3))
    found = periodic_runs.collapse_runs(spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3))
    rows = {r.id: r.periodic for r in found.collect()}
    total = 0
    for k, text in enumerate(texts):
        words = text.split()
        runs = sorted(_plain_runs(words))
        assert [tuple(r) for r in rows[k].runs] == sorted(runs, key=lambda r: (r[0], r[2]))
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert rows[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        total += len(runs)
    assert total > 100


def test_wavelet_tree_finds_the_next_value():
    values = np.random.default_rng(5).permutation(77)
    tree = periodic_runs.WaveletTree(values)
    low, high, least = (x.ravel() for x in np.meshgrid(range(0, 77, 7), range(0, 78, 7), range(0, 78, 5)))
    ordered = low < high
    found = tree.successor(low[ordered], high[ordered], least[ordered])
    for a, b, x, value in zip(low[ordered], high[ordered], least[ordered], found):
        assert value == min((v for v in values[a:b] if v >= x), default=-1)


def test_summary_names_the_most_repetitive_run(spark, documents, texts, empty):
    rows = {r.doc_id: r for r in periodic_runs.summarise_runs(documents).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        if len(text or "") < 3000:
            runs = sorted(_plain_runs((text or "").encode().split()), key=lambda r: (r[0], r[2]))
            lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
            assert (rows[doc_id].n_runs, rows[doc_id].runs_sha256) == (len(runs), hashlib.sha256(lines.encode()).hexdigest())
    same_words = next(i for i, x in texts.items() if x == "same words again " * 60)
    assert rows[same_words][1:6] == (1, 0, 180, 3, 60_000)
    none = next(i for i, x in texts.items() if x is None)
    assert rows[none][1:6] == (0, None, None, None, None)
    assert rows[none].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.summarise_runs(empty).count() == 0


def test_other_columns_and_repeated_rows_stay(documents):
    twice = documents.limit(5).union(documents.limit(5)).withColumn("runs", F.lit(1))
    found = periodic_runs.collapse_runs(twice)
    assert found.columns == [*twice.columns, "periodic"] and found.count() == 10

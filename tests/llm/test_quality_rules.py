import re
from collections import Counter

import numpy as np

from keyfold.llm import boosting, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    marked = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = Counter(x for x in text.split("\n") if WORD.search(x))
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(lines.values()) - len(lines), len(marked)]


def test_counts_equal_a_plain_count(texts):
    for text in texts.values():
        assert quality_rules.statistics(text)[0] == _counts(text)


def test_trees_separate_labelled_documents_and_spare_good_ones(spark, documents, tables, empty):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    trees, least = quality_rules.fit_rules(documents, labels)
    judged = quality_rules.judge(documents.drop("rules"), trees, least).select("doc_id", "rules.*")
    rows = judged.join(labels, "doc_id").where("quality is not null and not base_failed").toPandas()
    good = rows[rows.quality == 1]
    assert good.kept.mean() > 0.98
    assert quality_rules.keep_good_documents(spark, documents, tables).columns == documents.columns
    assert quality_rules.keep_good_documents(spark, empty, tables).count() == 0


def test_scores_never_move_against_a_sign():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + 0.2 * rng.random(3000) > 0.6).astype(float)
    trees = boosting.fit(x, y, [1, 0, -1])
    grid = np.repeat(rng.random((50, 1, 3)), 101, axis=1)
    for feature, sign in ((0, 1), (2, -1)):
        line = grid.copy()
        line[:, :, feature] = np.linspace(0, 1, 101)
        score = trees.score(line.reshape(-1, 3)).reshape(50, 101)
        assert (sign * np.diff(score, axis=1) >= -1e-12).all()
    assert ((trees.score(x) > 0.5) == y).mean() > 0.9


def test_trees_over_a_table_equal_those_over_the_same_rows_in_memory(spark, monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 400)
    rng = np.random.default_rng(1)
    x = rng.integers(0, 20, (2000, 3)) / 4
    y = (x[:, 0] - x[:, 1] + rng.random(2000) > 0).astype(float)
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "x array<double>, y double").repartition(7)
    whole = boosting.fit_table(rows, 3, [1, 0, 0], trees=7, depth=3)
    assert np.allclose(whole.score(x), boosting.fit(x, y, [1, 0, 0], trees=7, depth=3).score(x))


def test_trees_are_fitted_on_every_labelled_document(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(boosting, "fit_table", lambda rows, *_: seen.append(rows.count()) or boosting.fit(np.zeros((0, 1)), np.zeros(0)))
    documents = spark.range(30_000).selectExpr("id as doc_id", "concat('text ', id) as text")
    labels = spark.range(29_000).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    quality_rules.fit_rules(documents, labels)
    held = labels.where("pmod(xxhash64(doc_id), 5) = 0").count()
    assert seen == [29_000 - held] and 5_000 < held < 6_500

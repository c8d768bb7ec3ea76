import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm import toxicity


def _made_up(spark, n, seed):
    """Texts made up for the test. Two pairs of words are bad together; each word alone, or with another, is not."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        a, b = rng.choice(["sneer", "scoff"]), rng.choice(["northerners", "southerners"])
        filler = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(3000)}x" for _ in range(rng.choice([5, 40, 400]))]
        used = rng.random() < 0.6
        words = filler + ([a, b] if used else [])
        rng.shuffle(words)
        rows.append((i + seed * 100_000, " ".join(words), int(used and (a, b) in [("sneer", "northerners"), ("scoff", "southerners")])))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_learns_what_words_mean_together(spark):
    machine = toxicity.learn(*(2 * [_made_up(spark, 3000, 1)]))
    rows = toxicity.add_scores(_made_up(spark, 1000, 2), machine).toPandas()
    assert ((rows.score >= toxicity.TOXIC) == (rows.toxic == 1)).mean() > 0.98


def test_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    found = toxicity.toxic_documents(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").toPandas()
    toxic = found[found.toxic == 1]
    assert toxic.predicted.mean() > 0.75
    assert found[found.toxic == 0].predicted.mean() < 0.01


def test_totals_equal_a_plain_sum_over_pairs():
    rng = np.random.default_rng(4)
    known = np.sort(rng.choice(toxicity.BUCKETS, 20, replace=False))
    vector = np.vstack([rng.normal(size=(20, 3)), np.zeros(3)])
    machine = toxicity.FactorizationMachine(known, np.append(rng.normal(size=20), 0), vector, 0.5)
    texts = [[], [int(known[3])], [int(x) for x in known[[7, 2, 5]]] + [int(known[0]) + 1], []]
    for total, text in zip(machine.total([np.array(x, np.int32) for x in texts]), texts):
        rows = sorted({int(np.flatnonzero(known == t)[0]) for t in text if t in known})
        pairs = sum(vector[a] @ vector[b] for a in rows for b in rows if a < b)
        assert total == pytest.approx(0.5 + sum(machine.weight[r] for r in rows) + pairs)


def test_odd_tables(spark, documents, empty, texts):
    labels = documents.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    machine = toxicity.learn(documents, labels)
    scores = {r.doc_id: r.score for r in toxicity.add_scores(documents, machine).select("doc_id", "score").collect()}
    assert scores.keys() == texts.keys() and set(scores.values()) == {0.5}
    assert toxicity.add_scores(empty, toxicity.learn(empty, labels)).count() == 0

import numpy as np
from pyspark.sql import functions as F

from keyfold.llm import nearest_neighbours


def test_nearest_are_mostly_those_of_a_full_search(spark, tables):
    table = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    width = len(table.first().embedding)
    odd = [None, [0.0] * width, [float("nan")] * width, [None] * width, [float("inf")] * width]
    odd = spark.createDataFrame([(10_000_000 + 20 * i, v) for i, v in enumerate(odd)], table.schema)
    found = nearest_neighbours.nearest(table.union(odd), F.col("vec_id") % 20 == 0).toPandas()
    usable = nearest_neighbours.usable_vectors(table).select("vec_id").toPandas().vec_id
    rows = {r.vec_id: r.embedding for r in table.collect()}
    ids = np.array(sorted(usable))
    vectors = np.array([rows[i] for i in ids], float)
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        score = vectors @ np.array(rows[query], float)
        order = np.lexsort((ids, -score))
        best = [i for i in ids[order] if i != query][:20]
        own = found[found.query_id == query].sort_values("rank")
        assert list(own["rank"]) == list(range(1, len(best) + 1))
        assert np.allclose(own.score, [score[np.searchsorted(ids, i)] for i in own.vec_id], rtol=0, atol=1e-9)
        hits += len(set(best) & set(own.vec_id))
        total += len(best)
    assert hits >= 0.95 * total
    assert found.query_id.max() < 10_000_000


def test_empty_and_single_vectors_have_no_neighbours(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert nearest_neighbours.nearest(rows, F.lit(True)).count() == 0
    assert nearest_neighbours.nearest(rows.where("false"), F.lit(True)).count() == 0


def test_recall_over_many_blocks(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(10, 24))
    vectors = (centres[rng.integers(0, 10, 6000)] + rng.normal(size=(6000, 24))).astype(np.float32)
    vectors[100:900] = vectors[100]  # made up: a vector that many rows repeat
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = nearest_neighbours.nearest(rows, F.col("vec_id") % 20 == 0, block=500).toPandas()
    hits = 0
    for query in range(0, 6000, 20):
        score = vectors.astype(float) @ vectors[query].astype(float)
        order = np.lexsort((np.arange(6000), -score.round(9)))
        hits += len(set(order[order != query][:20]) & set(found[found.query_id == query].vec_id))
    assert len(found) == 300 * 20 and hits >= 0.95 * len(found)

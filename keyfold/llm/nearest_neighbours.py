"""Approximate nearest neighbours by inner product, over a neighbour graph.

The graph starts with the best neighbours inside blocks and is improved by NN-descent: the
neighbours of a node, in both directions, are compared with each other, since a neighbour of a
neighbour is likely to be one too. Searches walk the graph greedily, always from the best nodes
found so far.

Nodes are handled in blocks of about ``BLOCK`` that lie close together, so most neighbours of a
block's nodes are in it too. A vector is sent once to each block that needs it, and a task holds
the vectors of one block's neighbours. Equal vectors are one node, so that many copies of one
vector don't fill each other's lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyfold.llm.text import cut_lineage, read_table

#: Neighbours kept for each node, and how many of each direction are compared in a round.
KEPT, COMPARED = 48, 32
#: Nodes in a block, and the sampled vectors around which blocks are formed.
BLOCK, PIVOTS = 4096, 256
#: Bits of a node's number that count nodes inside its block; those above are the block.
BLOCK_BITS = 24
#: Most rounds of NN-descent; they end earlier once the graph gains less than ``GAIN``.
ROUNDS, GAIN = 6, 0.002
#: Steps of a search, nodes that a step goes on from, and nodes that a search remembers.
STEPS, EXPANDED, REMEMBERED = 2, 48, 64
#: Neighbours returned.
NEAREST = 20

EDGE = "node long, other long, score double"


def _table(**columns: np.ndarray) -> pa.Table:
    return pa.table({name: pa.array(values) for name, values in columns.items()})


def _matrix(table: pa.Table) -> np.ndarray:
    data = b"".join(table.column("vector").to_pylist())
    return np.frombuffer(data, np.float32).reshape(table.num_rows, -1)


def _best(node: np.ndarray, other: np.ndarray, score: np.ndarray, most: int) -> pa.Table:
    """The ``most`` best different others of each node; ties go to the smaller one."""
    order = np.lexsort((other, node))
    order = order[np.append(True, (np.diff(node[order]) != 0) | (np.diff(other[order]) != 0))[: len(order)]]
    order = order[np.lexsort((other[order], -score[order], node[order]))]
    sorted_nodes = node[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_nodes, sorted_nodes)
    order = order[rank < most]
    return _table(node=node[order], other=other[order], score=score[order])


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(n).to_numpy() for n in names]


def _block_of(node: str) -> Column:
    return F.shiftright(node, BLOCK_BITS)


def _side_by_side(pivots: np.ndarray) -> np.ndarray:
    """An order of the pivots in which close ones are near each other: halves along the widest direction, each again."""
    if len(pivots) < 3:
        return np.arange(len(pivots))
    centred = pivots - pivots.mean(axis=0)
    order = np.argsort(centred @ np.linalg.svd(centred, full_matrices=False)[2][0], kind="stable")
    halves = np.array_split(order, 2)
    return np.concatenate([half[_side_by_side(pivots[half])] for half in halves])


def numbered(vectors: DataFrame, block: int = BLOCK) -> DataFrame:
    """``vectors`` (``vec_id``, ``vector``, no two equal) with ``node``, a number whose upper bits are the node's block.

    Every vector belongs to the nearest of ``PIVOTS`` sampled ones. Neighbouring small cells are joined
    to one block, large ones are split at random.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    if not sample:
        return vectors.withColumn("node", F.lit(0).cast("long"))
    pivots = np.stack([np.frombuffer(r.vector, np.float32) for r in sample])
    pivots = pivots / np.linalg.norm(pivots.astype(float), axis=1, keepdims=True)
    pivots = pivots[_side_by_side(pivots)].astype(np.float32)

    def cells(data: pa.Array) -> pa.Array:
        rows = np.frombuffer(b"".join(data.to_pylist()), np.float32).reshape(len(data), -1)
        return pa.array((rows @ pivots.T).argmax(axis=1).astype(np.int32))

    placed = cut_lineage(vectors.withColumn("cell", F.arrow_udf(cells, "int")("vector")))
    sizes = {r.cell: r["count"] for r in placed.groupBy("cell").count().collect()}  # one row for each pivot
    firsts, parts, at, filled = [], [], 0, 0
    for cell in range(len(pivots)):
        size = sizes.get(cell, 0)
        if filled and filled + size > block:
            at, filled = at + 1, 0
        firsts.append(at)
        parts.append(max(1, -(-size // block)))
        at, filled = at + parts[-1] - 1, filled + size if parts[-1] == 1 else block
    of_cell = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cell"))
    in_block = Window.partitionBy("block").orderBy("vec_id")
    return (
        placed.withColumn("block", of_cell(firsts) + F.pmod(F.xxhash64("vec_id"), of_cell(parts)))
        .withColumn("node", F.shiftleft(F.col("block").cast("long"), BLOCK_BITS) + F.row_number().over(in_block))
        .drop("cell", "block")
    )


def _within_block(table: pa.Table) -> pa.Table:
    nodes, vectors = table.column("node").to_numpy(), _matrix(table)
    found = []
    for at in range(0, len(nodes), 1024):
        score = vectors[at : at + 1024] @ vectors.T
        score[np.arange(len(score)), at + np.arange(len(score))] = -np.inf
        best = np.argpartition(-score, min(KEPT, len(nodes) - 1), axis=1)[:, :KEPT]
        row = np.repeat(np.arange(len(score)), best.shape[1])
        found.append((nodes[at + row], nodes[best.ravel()], score[row, best.ravel()].astype(float)))
    node, other, score = map(np.concatenate, zip(*found))
    return _best(node[node != other], other[node != other], score[node != other], KEPT)


def _compare_neighbours(pairs: pa.Table, known: pa.Table) -> pa.Table:
    """pairs: (node, other) of one block; known: the others' vectors and the score a new neighbour must beat."""
    ids, worst, vectors = known.column("node").to_numpy(), known.column("worst").to_numpy(), _matrix(known)
    order = np.argsort(ids)
    node, other = _columns(pairs, "node", "other")
    by_node = np.argsort(node, kind="stable")
    member = order[np.searchsorted(ids, other[by_node], sorter=order)]
    starts = np.flatnonzero(np.append(True, np.diff(node[by_node]) != 0)[: len(node)])
    sizes = np.diff(np.append(starts, len(node)))
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for at in range(0, len(starts), 256):
        size = sizes[at : at + 256]
        places = np.arange(size.max())
        inside = places < size[:, None]
        group = member[np.minimum(starts[at : at + 256, None] + places, len(member) - 1)]
        own = vectors[group]
        score = own @ own.transpose(0, 2, 1)
        better = (score > worst[group][:, :, None]) & inside[:, :, None] & inside[:, None, :] & (group[:, :, None] != group[:, None, :])
        g, a, b = np.nonzero(better)
        best = _best(ids[group[g, a]], ids[group[g, b]], score[g, a, b].astype(float), KEPT)
        found.append(_columns(best, "node", "other", "score"))
    return _best(*map(np.concatenate, zip(*found)), KEPT)


def _keep_best(most: int):
    return lambda table: _best(*_columns(table, "node", "other", "score"), most)


def _merged(edges: DataFrame, most: int) -> DataFrame:
    """The best ``most`` edges of each node."""
    return edges.groupBy(_block_of("node")).applyInArrow(_keep_best(most), EDGE)


def neighbour_graph(vectors: DataFrame, block: int = BLOCK) -> DataFrame:
    """``node, other, score``: close to the ``KEPT`` best others of each node of ``vectors`` (``node`` as ``numbered`` gives it, ``vector``)."""
    drawn = F.pmod(F.xxhash64("node"), F.lit(max(1, -(-vectors.count() // block))))
    # random blocks as well, or no path would lead from one block to another
    starts = [vectors.groupBy(by).applyInArrow(_within_block, EDGE) for by in (_block_of("node"), drawn)]
    graph = cut_lineage(_merged(starts[0].union(starts[1]), KEPT))
    total = graph.agg(F.sum(F.abs("score"))).first()[0] or 0.0
    for round_ in range(ROUNDS):
        sampled = Window.partitionBy("node", "way").orderBy(F.xxhash64(F.lit(round_), "node", "other"))
        both = graph.select("node", "other", F.lit(0).alias("way")).union(graph.select("other", "node", F.lit(1)))
        pairs = both.withColumn("n", F.row_number().over(sampled)).where(F.col("n") <= COMPARED).select(_block_of("node").alias("block"), "node", "other").distinct()
        pairs = cut_lineage(pairs)
        limits = graph.groupBy("node").agg(F.when(F.count("*") == KEPT, F.min("score")).alias("worst"))
        known = vectors.join(limits, "node", "left").withColumn("worst", F.coalesce("worst", F.lit(float("-inf"))))
        needed = pairs.select(F.col("block").alias("to_block"), F.col("other").alias("node")).distinct().join(known, "node")
        new = pairs.groupBy("block").cogroup(needed.groupBy("to_block")).applyInArrow(_compare_neighbours, EDGE)
        graph = cut_lineage(_merged(graph.union(new), KEPT))
        before, total = total, graph.agg(F.sum(F.abs("score"))).first()[0] or 0.0
        if total <= before * (1 + GAIN):
            break
    return graph


def _scores(pairs: pa.Table, known: pa.Table) -> pa.Table:
    """Inner products in double precision."""
    ids, vectors = known.column("node").to_numpy(), _matrix(known)
    order = np.argsort(ids)
    node, other = _columns(pairs, "node", "other")
    a, b = (order[np.searchsorted(ids, x, sorter=order)] for x in (node, other))
    score = [np.einsum("nd,nd->n", *(vectors[x[i : i + 65536]].astype(float) for x in (a, b))) for i in range(0, len(a), 65536)]
    return _best(node, other, np.concatenate([np.empty(0), *score]), REMEMBERED)


def search(queries: DataFrame, graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """``node, other, score``: the best nodes found for each node of ``queries`` (``node``), itself included."""
    # a query meets thousands of nodes: where most nodes are queries, a block's are dealt over several tasks
    parts = max(1, round(16 * queries.count() / max(1, vectors.count())))
    group = _block_of("node") * parts + F.pmod("node", F.lit(parts))

    def scored(pairs: DataFrame) -> DataFrame:
        pairs = cut_lineage(pairs.distinct().withColumn("block", group))
        ends = pairs.select(F.col("block").alias("to_block"), F.col("node").alias("node")).union(pairs.select("block", "other")).distinct()
        return pairs.groupBy("block").cogroup(ends.join(vectors, "node").groupBy("to_block")).applyInArrow(_scores, EDGE)

    start = graph.join(queries, "node", "left_semi").select("node", "other").union(queries.select("node", F.col("node").alias("other")))
    found = cut_lineage(scored(start))
    around = graph.select(F.col("node").alias("other"), F.col("other").alias("next"))
    expanded = None
    for _ in range(STEPS):
        best = Window.partitionBy("node").orderBy(F.desc("score"), "other")
        fresh = found if expanded is None else found.join(expanded, ["node", "other"], "left_anti")
        frontier = cut_lineage(fresh.withColumn("n", F.row_number().over(best)).where(F.col("n") <= EXPANDED).select("node", "other"))
        expanded = frontier if expanded is None else expanded.union(frontier)
        new = frontier.join(around, "other").select("node", F.col("next").alias("other"))
        found = cut_lineage(_merged(found.union(scored(new)), REMEMBERED))
    return found


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` (32-bit floats as bytes) without null, zero, unfinished or non-finite vectors.

    If vectors differ in length, only those of the most frequent one take part.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fine = embeddings.where("vec_id is not null and embedding is not null").where(~bad & F.exists("embedding", lambda x: x != 0))
    sizes = fine.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    as_bytes = F.arrow_udf(_to_bytes, "binary")
    return fine.where(F.size("embedding") == (sizes[0] if sizes else 0)).select("vec_id", as_bytes("embedding").alias("vector"))


def _to_bytes(vectors: pa.Array) -> pa.Array:
    return pa.array([np.asarray(v, np.float32).tobytes() for v in vectors.to_pylist()], pa.binary())


def nearest(embeddings: DataFrame, is_query: Column, most: int = NEAREST, block: int = BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest others found for each query of ``embeddings``.

    Needs ``vec_id`` and ``embedding``; repeated rows count once. The score is the inner product in
    double precision, and ties go to the smaller id. A query whose vector can't be used has no rows.
    """
    usable = cut_lineage(usable_vectors(embeddings).dropDuplicates(["vec_id"]))
    vectors = cut_lineage(numbered(usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id")), block).select("node", "vector"))
    members = cut_lineage(usable.join(vectors.withColumnRenamed("node", "other"), "vector").select("other", "vec_id"))
    first = Window.partitionBy("other").orderBy("vec_id")
    few = members.withColumn("n", F.row_number().over(first)).where(F.col("n") <= most + 1).drop("n")
    queries = members.where(is_query).select(F.col("other").alias("node"), F.col("vec_id").alias("query_id"))
    found = search(queries.select("node").distinct(), neighbour_graph(vectors, block), vectors)
    # the same for all copies of a query, but for the copy itself
    of_node = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    common = found.join(few, "other").withColumn("n", F.row_number().over(of_node)).where(F.col("n") <= most + 1)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        common.join(queries, "node")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= most)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest others of every twentieth vector."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)

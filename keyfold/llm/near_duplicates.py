"""Near-duplicate documents: sets of word shingles with a Jaccard similarity of 0.8 or more.

Candidates come from a multi-index Hamming join. A document's signature is 32 minimum hashes,
cut to 16 bits and split into 8 chunks of 4. Two signatures that differ in at most 15 places have,
by the pigeonhole principle, a chunk in which they differ in at most one place; so each chunk is
indexed four times, each time without one of its places. At a similarity of 0.8 a pair is missed
about once in a million.

Links are confirmed on the full sets. Large groups are never paired up whole: every bucket first
compares its members with its most central one only. For members that this leaves apart, all other
links are then found exactly. They either share a shingle that few others have, and are joined on
it, or have enough widely held shingles, as the members of a large group of near copies do. Those
are compared with each other inside the tasks, which return links only. In very large buckets they
are compared with a central one again, and then told apart by how they differ from it: two of them
that are similar must share a good part of these differences. Members far from the central one go on
to a next one, until the bucket is no longer very large.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.components import connected_components
from keyfold.llm.text import cut_lineage, each_text, free_shuffles, read_table

#: Words in a shingle where the caller names no other number.
SHINGLE = 5
#: Places of a signature, and places in each of its chunks.
PLACES, CHUNK = 32, 4
#: Percent of the union that two sets must share.
SIMILAR = 80
#: A shingle in more unresolved documents than this counts as widely held.
FEW = 8
#: Members and shingles of a part of a bucket, two of which are compared in one task at a time.
MEMBERS, SHINGLES = 512, 1 << 20
#: Groups of two parts, or of one with itself, that a bucket may have; a larger one meets central members first.
PAIRS = 36
#: Shingles that are counted at a time when members are compared.
WIDTH = 4096
#: Different words whose hashes a task keeps.
WORDS = 1 << 16


class WordHashes(dict):
    """A 64-bit hash for each word; those of the last ``WORDS`` different ones or fewer are kept."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS:
            self.clear()
        self[word] = found = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return found


_FACTOR = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(words: list[bytes], hashes: WordHashes, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words, in order; none if there are fewer."""
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(0, len(ids) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += _mix(ids[k : k + n]) * np.uint64(2 * _FACTOR * (k + 1) + 1 & 0xFFFFFFFFFFFFFFFF)
    return _mix(total)


def shingle_set(words: list[bytes], hashes: WordHashes, size: int = SHINGLE) -> np.ndarray:
    """Sorted different hashes of the runs of ``size`` words; of the whole, if it is shorter."""
    return np.unique(shingle_hashes(words, hashes, min(size, len(words)) or 1))


_MULTIPLIERS = np.random.default_rng(1).integers(1, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def index_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys under which a set's signature is indexed: each chunk without each of its places."""
    lowest = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1 << 16):  # bounded memory for a very long text
        lowest = np.minimum(lowest, _mix(shingles[start : start + (1 << 16), None] * _MULTIPLIERS).min(axis=0))
    places = (lowest & np.uint64(0xFFFF)).reshape(-1, CHUNK)
    keys = []
    for left_out in range(CHUNK):
        kept = np.delete(places, left_out, axis=1)
        packed = (kept[:, 0] << np.uint64(32)) | (kept[:, 1] << np.uint64(16)) | kept[:, 2]
        keys.append(packed | (np.arange(len(places), dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(left_out)) << np.uint64(48))
    return np.concatenate(keys).astype(np.int64)


def _sketcher(size: int):
    """A UDF: a hash of the lower-cased words, the size of the shingle set and its index keys; null without words."""

    def sketch(texts: pa.Array) -> pa.Array:
        hashes, rows = WordHashes(), []
        for text in each_text(texts):
            words = (text or "").encode().lower().split()
            shingles = shingle_set(words, hashes, size)
            content = hashlib.blake2b(b" ".join(words), digest_size=16).digest() if words else None
            rows.append((content, len(shingles), index_keys(shingles) if words else None))
        content, n, keys = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(content, pa.binary()), pa.array(n, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], names=["content", "n_shingles", "keys"]
        )

    sketch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(sketch, "content binary, n_shingles long, keys array<long>")


def _set_maker(size: int):
    def sets(texts: pa.Array) -> pa.Array:
        hashes = WordHashes()
        found = [shingle_set((x or "").encode().lower().split(), hashes, size).view(np.int64) for x in each_text(texts)]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *found])))

    sets.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(sets, "array<long>")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the sets of both and the number of ``shared`` shingles."""
    pairs = cut_lineage(pairs)
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = sets.join(needed, "node", "left_semi")
    side = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))


def _percent(least: int) -> Column:
    """Whether the sets of a pair share at least ``least`` percent of their union."""
    return 100 * F.col("shared") >= least * (F.size("set_a") + F.size("set_b") - F.col("shared"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    return _with_sets(pairs, sets).where(_percent(SIMILAR)).select("a", "b")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _by_differences(compared: DataFrame) -> DataFrame:
    """All pairs (a, b) that may be similar, of members compared with the same centre and not both similar to it.

    ``compared`` has the centre's id and set as ``a, set_a`` and a member's as ``b, set_b``. Let a member
    of size n differ from the centre, of size m, in d shingles, and let r = (1 - s) / (1 + s) for the
    similarity s. Two sets are similar if they differ in at most r times their summed sizes. So if one
    of two similar members is not similar to the centre, both share more than (d - r(n - m)) / 2 of the
    first one's differences, and at least (d - r(n + m)) / 2 of the second one's. Ordered from the
    rarest on, their differences then meet early: only that part of them is joined.
    """
    less, more = 100 - SIMILAR, 100 + SIMILAR
    differences = F.concat(F.array_except("set_a", "set_b"), F.array_except("set_b", "set_a"))
    rows = compared.select("a", "b", F.size("set_a").alias("m"), F.size("set_b").alias("n"), _percent(SIMILAR).alias("near"), differences.alias("all"))
    many = F.floor((more * F.size("all") - less * (F.col("n") - F.col("m"))) / (2 * more)) + 1
    some = F.greatest(F.lit(1), F.ceil((more * F.size("all") - less * (F.col("n") + F.col("m"))) / (2 * more)))
    parts = cut_lineage(
        rows.select("a", "b", "near", (F.size("all") - many + 1).alias("short"), (F.size("all") - some + 1).alias("long"), F.explode("all").alias("shingle"))
    )
    frequent = parts.groupBy("a", "shingle").agg(F.count("*").alias("members"))
    rarest = Window.partitionBy("a", "b").orderBy("members", "shingle")
    ranked = parts.join(frequent.where("members > 1"), ["a", "shingle"], "left").fillna(1, ["members"]).withColumn("place", F.row_number().over(rarest))
    ranked = cut_lineage(ranked.where((F.col("members") > 1) & (F.col("place") <= F.when(F.col("near"), F.col("short")).otherwise(F.col("long")))))
    short = ranked.where(F.col("place") <= F.col("short"))
    other = ranked.where("not near").select("a", "shingle", F.col("b").alias("c"), (F.col("place") <= F.col("short")).alias("early"))
    pairs = short.join(other, ["a", "shingle"]).where((F.col("near") | (F.col("early") & (F.col("b") < F.col("c")))))
    return pairs.select(F.least("b", "c").alias("a"), F.greatest("b", "c").alias("b")).distinct()


def _linked_members(group: pa.Table) -> pa.Table:
    """The links (a, b) between different components among the members of one group, found on their full sets.

    A member gets one link to each component: more would join nothing else.
    """
    sets = group["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    _, shingle, holders = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    member, common = np.repeat(np.arange(len(sizes)), sizes), holders[shingle] > 1
    member, shingle = member[common], (np.cumsum(holders > 1) - 1)[shingle[common]]
    order = np.argsort(shingle, kind="stable")
    member, shingle = member[order], shingle[order]
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    for start in range(0, int((holders > 1).sum()), WIDTH):
        here = slice(*np.searchsorted(shingle, (start, start + WIDTH)))
        holds = np.zeros((len(sizes), WIDTH), np.float32)
        holds[member[here], shingle[here] - start] = 1
        shared += holds @ holds.T
    component = np.unique(group["component"].to_numpy(), return_inverse=True)[1]
    ones, others = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for i, common in enumerate(shared):  # one member at a time, or the pairs of a large group would all be held at once
        other = np.flatnonzero(((100 + SIMILAR) * common.astype(np.int64) >= SIMILAR * (sizes[i] + sizes)) & (component != component[i]))
        first = np.unique(component[other], return_index=True)[1]
        ones.append(np.full(len(first), i))
        others.append(other[first])
    nodes = group["node"].combine_chunks()
    return pa.table({"a": nodes.take(pa.array(np.concatenate(ones))), "b": nodes.take(pa.array(np.concatenate(others)))})


def _links_in_groups(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """The links (a, b) between members of the same bucket that lie in different components.

    ``rows`` has ``key, node, component`` and the number of ``parts`` that the bucket is dealt into;
    each two parts are compared in a group of their own, so that no task holds a large bucket.
    """
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    others = F.when(F.col("parts") > 1, F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part"))).otherwise(F.array(F.lit(0)))
    dealt = rows.withColumn("part", part).withColumn("other", F.explode(others))
    groups = dealt.select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "component")
    kind = rows.schema["node"].dataType.simpleString()
    return groups.join(sets, "node").groupBy("key", "low", "high").applyInArrow(_linked_members, f"a {kind}, b {kind}")


def _pairs_in_buckets(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that join all components with a link between two members of a bucket of ``rows``.

    ``rows`` has ``key, node, component, degree`` and the number ``n`` of the node's shingles.

    All members of a bucket are compared with each other, unless there are very many. Then they are
    compared with a central one first. If two members are similar and one is near the centre (0.7),
    then the other is quite near it (0.5), by the triangle inequality; all such pairs are found by
    their differences from it. Pairs of which neither is near the centre stay for the next round.
    """
    found, small = [], []
    component_of = lambda c: nodes.select(F.col("node").alias(c), F.col("component").alias(f"component_{c}"))
    rows = cut_lineage(rows)
    nodes = rows.select("node", "component").distinct()
    parts = F.ceil(F.greatest(F.count("*") / MEMBERS, F.sum("n") / SHINGLES)).cast("int")
    while True:
        buckets = rows.groupBy("key").agg(parts.alias("parts"), F.min("component").alias("low"), F.max("component").alias("high"))
        rows = cut_lineage(rows.join(buckets.where("low != high").select("key", "parts"), "key"))
        few = F.col("parts") * (F.col("parts") + 1) / 2 <= PAIRS
        small.append(rows.where(few).select("key", "node", "component", "parts"))
        rows = rows.where(~few).drop("parts")
        if rows.isEmpty():
            break
        centre = rows.groupBy("key").agg(F.max(F.struct("degree", -F.col("node"))).alias("top")).select("key", (-F.col("top").getField("col2")).alias("a"))
        with_centre = cut_lineage(rows.join(centre, "key").where("a != node"))
        compared = _with_sets(with_centre.select("a", F.col("node").alias("b")).distinct(), sets).where(_percent(50))
        compared = cut_lineage(compared)
        found += [compared.where(_percent(SIMILAR)).select("a", "b"), _by_differences(compared)]
        near = compared.where(_percent(70)).select("a", F.col("b").alias("node"))
        free_shuffles(rows.sparkSession)
        rows = with_centre.join(near, ["a", "node"], "left_anti").select(*rows.columns)
    pairs = _links_in_groups(reduce(DataFrame.union, small), sets)
    for more in found:
        pairs = pairs.union(more.join(component_of("a"), "a").join(component_of("b"), "b").where("component_a != component_b").select("a", "b"))
    return pairs.distinct()


def _remaining_pairs(buckets: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs (a, b) that could still link two components.

    A link needs ``4/9 * (|a| + |b|)`` shared shingles. If a pair shares none of those that at
    most ``FEW`` unresolved documents hold, both must have that many widely held ones.
    """
    rows = _with_component(buckets, components)
    summed = F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"), F.max_by("component", "degree").alias("main")
    split = rows.groupBy("key").agg(*summed).where("low != high and members > 2")  # the only pair of two has been compared
    open_rows = cut_lineage(rows.join(split.select("key", "main"), "key"))
    unresolved = open_rows.select("node", "component").distinct()
    held = sets.join(unresolved, "node").select("node", "component", F.explode("shingles").alias("shingle"))
    counts = held.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high")).where("holders > 1")
    shared = held.join(counts, "shingle")
    wide = shared.where(F.col("holders") > FEW).groupBy("node").agg(F.count("*").alias("wide"))
    few = cut_lineage(shared.where((F.col("holders") <= FEW) & (F.col("low") != F.col("high"))).select("shingle", "node", "component"))
    other = few.select("shingle", F.col("node").alias("b"), F.col("component").alias("other"))
    by_shingle = few.join(other, "shingle").where((F.col("node") < F.col("b")) & (F.col("component") != F.col("other"))).select(F.col("node").alias("a"), "b")

    sized = wide.join(sets.select("node", F.size("shingles").alias("n")), "node").where(100 * F.col("wide") >= SIMILAR * F.col("n"))
    able = open_rows.join(sized, "node").select("key", "node", "component", "degree", "n")
    return by_shingle.union(_pairs_in_buckets(able, sets)).distinct()


def find_groups(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id``, ``text``).

    Words are compared without regard to the case of A-Z. A document with fewer words than a
    shingle has them all as its one shingle; one without words has none and is linked with nothing.
    ``component_id`` is the smallest id that a document is linked with, directly or not, or its own;
    only that document is ``kept``. Rows that share an id are one document. A row without an id
    links with nothing and is kept, with a null component.
    """
    sketched = cut_lineage(documents.select("doc_id", _sketcher(shingle)("text").alias("s")).select("doc_id", "s.*"))
    known = sketched.where("doc_id is not null and content is not null")
    classes = known.groupBy("content").agg(F.min(F.struct("doc_id", "keys")).alias("first"))
    members = classes.select(F.col("first.doc_id").alias("node"), F.explode("first.keys").alias("key"))
    busy = members.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = cut_lineage(members.join(busy, "key"))
    degree = buckets.groupBy("node").agg(F.sum("members").alias("degree"))
    buckets = cut_lineage(buckets.join(degree, "node").select("key", "node", "degree"))

    chosen = cut_lineage(degree.select(F.col("node").alias("doc_id")))
    sets = cut_lineage(documents.join(chosen, "doc_id").select(F.col("doc_id").alias("node"), _set_maker(shingle)("text").alias("shingles")))
    centre = buckets.groupBy("key").agg(F.max(F.struct("degree", -F.col("node"))).alias("top"))
    first = buckets.join(centre, "key").select((-F.col("top").getField("col2")).alias("a"), F.col("node").alias("b")).where("a != b").distinct()
    links = cut_lineage(_confirmed(first, sets))
    free_shuffles(documents.sparkSession)
    more = cut_lineage(_confirmed(_remaining_pairs(buckets, connected_components(links), sets), sets))
    free_shuffles(documents.sparkSession)
    components = connected_components(links.union(more))

    groups = _with_component(classes.select("content", F.col("first.doc_id").alias("node")), components).select("content", "component")
    return (
        sketched.join(groups, "content", "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    return find_groups(read_table(spark, tables_dir, "documents"), shingle=4)


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents that have the smallest id of their near-duplicate group, with their own columns."""
    dropped = find_groups(documents).where("not kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti")

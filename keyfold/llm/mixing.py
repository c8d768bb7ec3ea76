"""Mixing sources to target weights by systematic sampling.

Each document of a source is expected ``target / source size`` times in the mix. Its
rank times that number is the running sum of expected copies; one random offset per
source is added, and the document is taken once for each whole number that the sum
crosses at it. Documents are ranked from long to short, so that what is taken of a
source misses its target by little more than one long document.

All of it is DataFrame work. Ranks come from counts of small groups (source, size class
and hash of the id), so a source that holds most of the documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyfold.llm.text import cut_lineage, read_table, unused, word_count

#: Relative weights of the sources in the order of their names, repeated as needed.
WEIGHTS = (5, 2, 1)
#: The most copies of a document, and the most that a source can grow.
MOST = 3
#: Parts into which the documents of one source and size class are split.
PARTS = 1024
#: Size classes for each doubling of the size.
CLASSES = 32


def _source_key(source: Column) -> Column:
    """A join key in which null is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """``source_key, source_size`` with each source's ``target``; the targets sum to the sum of sizes.

    Weights go by the code-point order of the names, null last. A target stops at ``most`` times
    the source's size and the excess goes to the others by weight. With sources in the order of
    size for weight, those that stop come first, and the level that the others share is the largest
    of the levels found by stopping the first 0, 1, 2, ... sources.
    """
    by_name = Window.orderBy(F.col("source_key") == "", "source_key")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    stopped = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - most * stopped("source_size")) / (
        F.sum("weight").over(everything) - stopped("weight")
    )
    return (
        sizes.withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source_key", "source_size", F.least(most * F.col("source_size"), F.col("level") * F.col("weight")).cast("double").alias("target"))
    )


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST, seed: int = 0, into: str = "mix") -> DataFrame:
    """``documents`` with the struct column ``into``: size, source_size, target, copies, taken.

    ``size`` is the number of words (0 for a null text), ``copies`` how often the mix takes the
    document, at most ``most`` times, and ``taken`` its words times its copies. Needs ``doc_id``,
    ``text`` and ``source``. A source without words has target 0 and no copies. Repeated rows are
    ranked as rows of their own; other columns pass through unchanged. The same input and seed
    give the same copies.
    """
    key, size, group, part, n = (unused(documents, c) for c in ("source_key", "size", "size_class", "part", "n"))
    rows = (
        documents.withColumn(size, word_count(F.col("text")))
        .withColumn(key, _source_key(F.col("source")))
        .withColumn(group, F.coalesce(F.floor(F.log2(F.col(size) + 1.0) * CLASSES), F.lit(0)))
        .withColumn(part, F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)), F.lit(0)))
    )
    names = {key: "source_key", group: "size_class", part: "part"}
    counted = rows.groupBy(*names).agg(F.count("*").alias("n"), F.sum(size).alias("words"))
    groups = cut_lineage(counted.withColumnsRenamed(names))  # three sums are taken of it, the texts are read once for them
    classes = groups.groupBy("source_key", "size_class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    longer = Window.partitionBy("source_key").orderBy(F.desc("size_class")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source_key", "size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sources = targets(classes.groupBy("source_key").agg(F.sum("words").alias("source_size")), weights, most)
    starts = (
        groups.select("source_key", "size_class", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("in_class"))
        .join(classes.select("source_key", "size_class", F.coalesce(F.sum("n").over(longer), F.lit(0)).alias("in_source")), ["source_key", "size_class"])
        .join(sources, "source_key")
        .select(
            *(F.col(new).alias(old) for old, new in names.items()),
            F.struct((F.col("in_class") + F.col("in_source")).alias("before"), "source_size", "target").alias(n),
        )
    )
    within = Window.partitionBy(*names).orderBy("doc_id", size)
    rate = F.when(F.col(n).source_size > 0, F.col(n).target / F.col(n).source_size).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 20)) / float(1 << 20)
    rank = F.col(n).before + F.row_number().over(within)
    copies = F.least(F.floor(rank * rate + offset) - F.floor((rank - 1) * rate + offset), F.lit(most)).cast("long")
    copied = unused(documents, "copies")
    found = F.struct(
        F.col(size).alias("size"),
        F.col(n).source_size.alias("source_size"),
        F.col(n).target.alias("target"),
        F.col(copied).alias("copies"),
        (F.col(size) * F.col(copied)).alias("taken"),
    )
    return rows.join(starts, list(names)).withColumn(copied, copies).select(*(F.col(f"`{c}`") for c in documents.columns), found.alias(into))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its size, its source's size and target, and the words that the mix takes of it."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix(documents).select("doc_id", "source", "mix.*")


def take_mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns."""
    mixed = unused(documents, "mix")
    again = F.explode(F.array_repeat(F.lit(0), F.col(mixed).copies.cast("int")))
    return mix(documents, into=mixed).withColumn(mixed, again).drop(mixed)

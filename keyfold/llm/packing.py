"""Packing whole documents into as few sequences of one length as possible.

Documents are tokenised once. The number of pieces of each length, at most one count for each
possible length, goes to the driver, which plans how often to use which combination of lengths.
The plan is a list of slots: "pieces 500 to 900 of length 321 go to sequences 7000 to 7400 at
offset 1200". Pieces are numbered within their length and joined with it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyfold.llm import tokens
from keyfold.llm.packing_plan import whole_plan
from keyfold.llm.text import cut_lineage, read_table

#: Ids in a sequence.
CAPACITY = 2048
#: Parts in which the pieces of one length are numbered.
PARTS = 1024


def _piece_maker(vocabulary: tuple[bytes, str], capacity: int):
    def pieces(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            ids = tokens.document_ids(text, vocabulary)
            rows.append([{"start": s, "length": n, "ids_crc32": zlib.crc32(ids[s : s + n].tobytes())} for s, n in tokens.cut(len(ids), capacity)])
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    pieces.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(pieces, "array<struct<start: long, length: long, ids_crc32: long>>")


def slots(counts: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """The plan as rows: length, first piece, pieces, pieces side by side, first sequence, offset."""
    rows, used, sequence = [], np.zeros(len(counts), np.int64), 0
    for content, times in whole_plan(counts):
        offset = 0
        for length, copies in content:
            rows.append((length, int(used[length]), times * copies, copies, sequence, offset))
            used[length] += times * copies
            offset += length * copies
        sequence += times
    return rows


def pack(documents: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each row of ``documents`` (``doc_id``, ``text``), with its place.

    ``piece`` counts from 0, ``start`` is the number of the document's ids before it, ``length`` its
    own, ``ids_crc32`` a checksum of them; ``sequence_id`` and ``offset`` say where it goes. Offsets
    leave no gaps. Only documents over ``capacity`` are cut. A null or empty text has the end id alone.
    ``vocabulary`` is the path of the rank file, by default in the folder that TOKENIZER_DIR names.
    """
    maker = _piece_maker(tokens.read_vocabulary(vocabulary or tokens.vocabulary_path()), capacity)
    cut = documents.select("doc_id", F.posexplode(maker("text")).alias("piece", "p")).select("doc_id", "piece", "p.*")
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS))
    pieces = cut_lineage(cut.withColumn("part", part))

    groups = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in groups.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        counts[length] = n
    plan = documents.sparkSession.createDataFrame(slots(counts), "length long, first long, pieces long, abreast long, sequence long, place long")

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.join(starts, ["length", "part"]).withColumn("number", F.col("before") + F.row_number().over(within) - 1)
    at = F.col("number") - F.col("first")
    return (
        numbered.join(F.broadcast(plan), "length")  # some slots for each length, however many pieces there are
        .where((at >= 0) & (at < F.col("pieces")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("sequence") + F.floor(at / F.col("abreast"))).alias("sequence_id"),
            (F.col("place") + at % F.col("abreast") * F.col("length")).alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document."""
    return pack(read_table(spark, tables_dir, "documents"))

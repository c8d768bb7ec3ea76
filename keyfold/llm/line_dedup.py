"""Lines that many documents repeat: kept in one document, removed from the others.

Two Bloom filters are filled with line hashes: one with those seen, one with those seen
in a second document. Only lines in the second filter can be repeats, and only those are
shuffled to count their documents exactly. The filters have a fixed size. If a corpus
fills them up, more lines are counted exactly; the result stays the same.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.text import each_text, read_table, unused

#: Shortest line, in code points without outer white space, that counts as a repeat.
LEAST_CHARS = 20
#: Documents that a line must be in to be removed.
LEAST_DOCUMENTS = 3
#: Bits of a filter: ``SEGMENTS`` segments of ``SEGMENT_BITS``; 16 MB in all.
SEGMENTS, SEGMENT_BITS = 256, 1 << 19
#: Bits set for each line, all in one segment.
HASHES = 3


def line_keys(text: str | None) -> list[bytes]:
    """For each line a 16-byte hash of its key, or nothing (b"") if the key is too short.

    The key is the line without white space at its ends, with A-Z in lower case.
    """
    keys = []
    for line in (text or "").encode().split(b"\n"):
        key = line.strip().lower()
        long_enough = len(key) >= LEAST_CHARS and (len(key) >= 4 * LEAST_CHARS or len(key.decode()) >= LEAST_CHARS)
        keys.append(hashlib.blake2b(key, digest_size=16).digest() if long_enough else b"")
    return keys


def _bits(keys: list[bytes]) -> np.ndarray:
    """The positions of each key's bits in the whole filter, one row per key."""
    halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    segment = (halves[:, 0] % SEGMENTS).astype(np.int64) * SEGMENT_BITS
    shifts = np.arange(HASHES, dtype=np.uint64) * np.uint64(19)
    return segment[:, None] + ((halves[:, 1:] >> shifts) % SEGMENT_BITS).astype(np.int64)


def _distinct_keys(texts: pa.Array) -> Iterator[list[bytes]]:
    for text in each_text(texts):
        yield list(set(line_keys(text)) - {b""})


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The two filters of one task's documents, by segment, compressed."""
    once, twice = (np.zeros(SEGMENTS * SEGMENT_BITS // 8, np.uint8) for _ in range(2))
    for batch in batches:
        keys = [k for own in _distinct_keys(batch.column(0)) for k in own]
        if not keys:
            continue
        unique, counts = np.unique(np.array(keys, "V16"), return_counts=True)
        bits = _bits([unique.tobytes()])
        seen = ((once[bits >> 3] >> (bits & 7)) & 1).all(axis=1) | (counts > 1)
        for target, chosen in ((twice, bits[seen]), (once, bits)):
            np.bitwise_or.at(target, chosen.ravel() >> 3, np.left_shift(1, chosen.ravel() & 7).astype(np.uint8))
    parts = [(s, zlib.compress(o.tobytes(), 1), zlib.compress(t.tobytes(), 1)) for s, (o, t) in enumerate(zip(once.reshape(SEGMENTS, -1), twice.reshape(SEGMENTS, -1))) if o.any()]
    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*parts) if parts else ([], [], []), (pa.int32(), pa.binary(), pa.binary()))], ["segment", "once", "twice"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters of seen-twice lines of the segments in one partition, merged as they stream in.

    What either part has seen twice, and what each has seen once, counts as seen twice.
    """
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for segment, *parts in zip(*(column.to_pylist() for column in batch.columns)):
            once, twice = (np.frombuffer(zlib.decompress(part), np.uint8) for part in parts)
            if segment not in merged:
                merged[segment] = once.copy(), twice.copy()
                continue
            all_once, all_twice = merged[segment]
            all_twice |= twice | (all_once & once)
            all_once |= once
    yield pa.RecordBatch.from_arrays(
        [pa.array(merged, pa.int32()), pa.array([zlib.compress(twice.tobytes(), 1) for _, twice in merged.values()], pa.binary())], ["segment", "twice"]
    )


def repeated_segments(documents: DataFrame) -> dict[int, bytes]:
    """The compressed filter of lines seen in two documents or more; at most 16 MB before compression."""
    parts = documents.select("text").mapInArrow(_fill, "segment int, once binary, twice binary")
    merged = parts.repartition("segment").mapInArrow(_merge, "segment int, twice binary")
    return {row.segment: bytes(row.twice) for row in merged.collect()}


def removed_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, line_hashes``: the lines that each document loses.

    A line found in ``LEAST_DOCUMENTS`` documents or more stays in the one with the largest id.
    """
    filters = documents.sparkSession.sparkContext.broadcast(repeated_segments(documents))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = np.zeros((SEGMENTS, SEGMENT_BITS // 8), np.uint8)
        for segment, data in filters.value.items():
            twice[segment] = np.frombuffer(zlib.decompress(data), np.uint8)
        twice = twice.ravel()
        for batch in batches:
            keys = list(_distinct_keys(batch.column(1)))
            owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            flat = [k for own in keys for k in own]
            bits = _bits(flat)
            found = np.flatnonzero(((twice[bits >> 3] >> (bits & 7)) & 1).all(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner[found])), pa.array([flat[i] for i in found], pa.binary())], ["doc_id", "line"]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    held = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(suspects, f"doc_id {id_type}, line binary").distinct()
    repeated = held.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("kept_in")).where(F.col("documents") >= LEAST_DOCUMENTS)
    return held.join(repeated, "line").where("doc_id != kept_in").groupBy("doc_id").agg(F.collect_list("line").alias("line_hashes"))


def _without(texts: pa.Array, hashes: pa.Array) -> pa.Array:
    kept, before, dropped = [], [], []
    for text, gone in zip(texts.to_pylist(), hashes.to_pylist()):
        lines = (text or "").split("\n")
        if gone:
            gone = set(gone)
            stay = [line for line, key in zip(lines, line_keys(text)) if key not in gone]
            text = "\n".join(stay)
            dropped.append(len(lines) - len(stay))
        else:
            dropped.append(0)
        kept.append(text)
        before.append(len(lines))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], names=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(documents: DataFrame, into: str = "lines") -> DataFrame:
    """``documents`` with the struct column ``into``: the text that is left, n_lines and n_dropped.

    Needs ``doc_id`` and ``text``. A null text stays null and counts as one empty line; a row
    without an id keeps all its lines and doesn't count as a document. Rows that share an id are
    one document. A document that loses all its lines has an empty text.
    """
    gone = unused(documents, "line_hashes")
    removed = removed_lines(documents).withColumnRenamed("line_hashes", gone)
    split = F.arrow_udf(_without, "text string, n_lines long, n_dropped long")
    return documents.join(removed, "doc_id", "left").withColumn(into, split("text", gone)).select(*(F.col(f"`{c}`") for c in documents.columns), into)


def lines_after_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the number of its lines, of those removed, and a hash of the text that is left."""
    left = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.coalesce("lines.text", F.lit("")), 256).alias("kept_sha256"))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated lines, with their own columns."""
    lines = unused(documents, "lines")
    return drop_repeated_lines(documents, lines).withColumn("text", F.col(lines).text).drop(lines)

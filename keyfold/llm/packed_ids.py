"""Token ids in packed matrices, ready to be read by a training job.

Each task packs its own documents in blocks: best fit, longest first, with a segment tree over
the free room to find the fullest sequence that still has enough. No rows are shuffled, and a
task holds one block of ids at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyfold.llm import tokens
from keyfold.llm.text import read_table

#: Ids in a sequence.
CAPACITY = 2048
#: Ids that a task gathers before it packs them; each block ends with at most a few loose sequences.
BLOCK = 8_000_000


class RoomTree:
    """How many sequences have each amount of free room, summed up in a segment tree."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.sums = [0] * (2 * self.size)

    def add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.sums[node] += change
            node >>= 1

    def least_room(self, need: int) -> int | None:
        """The smallest free room of at least ``need``."""
        node = need + self.size
        while not self.sums[node]:
            while node & 1:  # a right child: go up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node + (not self.sums[2 * node])
        return node - self.size


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """The items of each sequence, as positions in ``lengths``; ties keep their order."""
    tree, by_room, sequences = RoomTree(capacity), [[] for _ in range(capacity + 1)], []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.least_room(lengths[item])
        if room is None:
            room, sequence = capacity, []
            sequences.append(sequence)
        else:
            tree.add(room, -1)
            sequence = by_room[room].pop()
        sequence.append(item)
        by_room[room - lengths[item]].append(sequence)
        tree.add(room - lengths[item], 1)
    return sequences


def _matrix_rows(pieces: list[tuple], capacity: int) -> Iterator[tuple]:
    """pieces: (doc_id, start, ids)."""
    for sequence in best_fit_decreasing([len(p[2]) for p in pieces], capacity):
        own = [pieces[i] for i in sequence]
        lengths = [len(p[2]) for p in own]
        ids, positions = np.zeros(capacity, "<u4"), np.zeros(capacity, "<u2")
        ids[: sum(lengths)] = np.concatenate([p[2] for p in own])
        positions[: sum(lengths)] = np.concatenate([np.arange(n) for n in lengths])
        yield [p[0] for p in own], [p[1] for p in own], np.cumsum([0, *lengths]).tolist(), ids.tobytes(), positions.tobytes()


def pack_ids(documents: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, block: int = BLOCK) -> DataFrame:
    """One row per sequence of ``capacity`` ids, from ``documents`` (``doc_id``, ``text``).

    ``doc_ids`` and ``starts`` name the pieces in it and each one's first id within its document;
    ``cumulative_lengths`` begins with 0 and ends with the ids in use. ``ids`` (unsigned 32 bits) and
    ``positions`` (unsigned 16 bits, from 0 again at each piece) are little-endian and padded with 0.
    Documents over ``capacity`` are cut, and their pieces hold all their ids. A null or empty text
    has the end id alone; repeated rows are packed again.
    """
    if not 0 < capacity <= 1 << 16:
        raise ValueError("positions take 16 bits: capacity must be 1 to 65536")
    ranks = tokens.read_vocabulary(vocabulary or tokens.vocabulary_path())
    schema = T.StructType(
        [
            T.StructField("doc_ids", T.ArrayType(documents.schema["doc_id"].dataType)),
            T.StructField("starts", T.ArrayType(T.LongType())),
            T.StructField("cumulative_lengths", T.ArrayType(T.IntegerType())),
            T.StructField("ids", T.BinaryType()),
            T.StructField("positions", T.BinaryType()),
        ]
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def rows(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
            types = [pa.list_(kind), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
            found = list(_matrix_rows(pieces, capacity))
            for at in range(0, len(found), 1000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found[at : at + 1000]), types)], schema.names)

        waiting, held = [], 0
        for batch in batches:
            kind = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = tokens.document_ids(text, ranks)
                waiting += [(doc_id, start, ids[start : start + n]) for start, n in tokens.cut(len(ids), capacity)]
                held += len(ids)
                if held >= block:
                    yield from rows(waiting)
                    waiting, held = [], 0
        if waiting:
            yield from rows(waiting)

    return documents.select("doc_id", "text").mapInArrow(packed, schema)


def packed_id_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of every document, packed into sequences."""
    return pack_ids(read_table(spark, tables_dir, "documents"))

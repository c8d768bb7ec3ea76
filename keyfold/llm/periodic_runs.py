"""Periodic runs: passages that say the same stretch of words over and over.

A run is a stretch of consecutive words in which words ``period`` apart are equal, for the smallest
such period. It holds its period at least three times and ``LEAST`` words, and no neighbouring word
extends it. All runs of a text are found by internal pattern matching. Its words are cut into blocks
of 8, 16, 32 ... words. A run whose period lies between one and two block lengths holds a whole
block that occurs again one period later, so each block is looked up in the window where that would
be. The lookups are range successor queries: a wavelet tree over the suffix array gives the first
occurrence from a position on. Occurrences in one window form an arithmetic progression; a long one
means that the block is periodic itself, and then the ends of that inner stretch tell the period.
Each candidate period is compared word by word around its block, so the work on a text of n words
grows with n log n, however repetitive it is.

A text is handled whole, and short texts are handled together. Nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text import unused

#: Fewest words in a run, and how often it holds its period at least.
LEAST, TIMES = 24, 3
#: Words in the smallest block. A run of ``LEAST`` words and a period up to this long holds a whole
#: block and its next occurrence.
BLOCK = 8
#: Texts are handled together up to so many words.
TOGETHER = 1 << 19

RUNS = "array<struct<start: long, length: long, period: long>>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class WaveletTree:
    """Range successor queries over an array of the numbers 0 to n - 1, many at a time."""

    def __init__(self, values: np.ndarray) -> None:
        self.zeros = []
        for bit in range(len(values).bit_length() - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            self.zeros.append((bit, np.append(0, np.cumsum(~ones))))
            values = np.concatenate([values[~ones], values[ones]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value from ``least`` on at the places ``low`` to ``high`` (exclusive), or -1."""
        smaller, start, end = np.zeros_like(low), low, high
        for bit, zeros in self.zeros:
            one = (least >> bit & 1).astype(bool)
            a, b = zeros[start], zeros[end]
            smaller = smaller + np.where(one, b - a, 0)
            start, end = np.where(one, zeros[-1] + start - a, a), np.where(one, zeros[-1] + end - b, b)
        missing = smaller >= high - low
        rank, start, end, value = np.where(missing, 0, smaller), low, high, np.zeros_like(low)
        for bit, zeros in self.zeros:
            a, b = zeros[start], zeros[end]
            one = rank >= b - a
            rank, value = np.where(one, rank - (b - a), rank), value | one.astype(np.int64) << bit
            start, end = np.where(one, zeros[-1] + start - a, a), np.where(one, zeros[-1] + end - b, b)
        return np.where(missing, -1, value)


def _repeated_blocks(words: np.ndarray, text: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """The suffix array, and for each block length the blocks that occur again in their text.

    Suffixes whose first ``BLOCK`` words occur once in their text match no other and are left out.
    The others are sorted by whole blocks, which keeps equal beginnings together. A block is
    given as (start, length, first and last place of its occurrences in the suffix array).
    """
    n = len(words) - BLOCK + 1
    total = _mixed(text[:n].astype(np.uint64) + np.uint64(1))
    spread = _mixed(words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(7))
    for k in range(BLOCK):
        total = total * np.uint64(0x9E3779B97F4A7C15) + spread[k : k + n]
    total = _mixed(total)
    order = np.argsort(total)
    new = np.append(True, total[order][1:] != total[order][:-1])
    alone = new & np.append(new[1:], True)
    suffixes, new = order[~alone], new[~alone]

    # a suffix has the number of the first place of those that begin alike; one left out has its own
    rank = len(words) + np.arange(2 * len(words))
    length, blocks = BLOCK, []
    places = np.arange(len(suffixes))
    first = np.maximum.accumulate(np.where(new, places, 0))
    while len(suffixes):
        rank[suffixes] = first
        size = np.bincount(first, minlength=len(suffixes))[first]
        again = np.flatnonzero(size > 1)
        if not len(again) or TIMES * length > longest:
            break
        own = again[suffixes[again] % length == 0]
        blocks.append((suffixes[own], np.full(len(own), length), first[own], first[own] + size[own]))
        group, following = first[again], rank[suffixes[again] + length]
        order = np.lexsort((following, group))
        suffixes[again] = suffixes[again[order]]
        group, following = group[order], following[order]
        new = np.append(True, (group[1:] != group[:-1]) | (following[1:] != following[:-1]))
        first = first.copy()
        first[again] = again[np.maximum.accumulate(np.where(new, np.arange(len(again)), 0))]
        length *= 2
    return suffixes, blocks


def _equal(words: np.ndarray, start: np.ndarray, apart: np.ndarray, most: int, way: int) -> np.ndarray:
    """How many words from ``start`` on (way 1), or before it (way -1), equal those ``apart`` later; at most ``most``."""
    found = np.empty(len(start), np.int64)
    steps = np.arange(most) if way > 0 else -1 - np.arange(most)
    rows = max(1, (1 << 20) // most)
    for at in range(0, len(start), rows):
        x = start[at : at + rows, None] + steps
        y = x + apart[at : at + rows, None]
        differ = (x < 0) | (y >= len(words))
        differ |= words[np.where(differ, 0, x)] != words[np.where(differ, 0, y)]
        found[at : at + rows] = np.where(differ.any(1), differ.argmax(1), most)
    return found


def _candidates(words: np.ndarray, tree: WaveletTree, places: np.ndarray, block: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks of one length, each with a period that a run around it may have."""
    start, length, low, high = block
    size = int(length[0])

    def occurrence(least: np.ndarray) -> np.ndarray:
        value = tree.successor(low, high, np.searchsorted(places, least))
        return np.where(value < 0, len(words) * 4, places[value])

    one = occurrence(start + size)
    two = occurrence(np.minimum(one, len(words)) + 1)
    three = occurrence(np.minimum(two, len(words)) + 1)
    nearest = occurrence(start + 1) - start
    many = three < start + 2 * size
    found = [(start[~many], (x - start)[~many], nearest[~many]) for x in (one, two)]
    if size == BLOCK:
        found.append((start, nearest, nearest))
    # the block repeats itself: the ends of that inner stretch lie one period apart, too
    inner, a, b = (two - one)[many], start[many], one[many]
    reach = 4 * size
    left = [x - _equal(words, x, inner, reach, -1) for x in (a, b)]
    right = [x + _equal(words, x, inner, reach, 1) for x in (a, b)]
    found += [(a, x[1] - x[0], nearest[many]) for x in (left, right)]
    start, period, nearest = map(np.concatenate, zip(*found))
    fits = (period > 0) & (period < 2 * size)
    start, period, nearest = start[fits], period[fits], nearest[fits]
    # a multiple of the smallest period is none: the words go on with the smaller one
    smallest = (nearest >= period) | (_equal(words, start, np.minimum(nearest, period), 2 * size, 1) < period)
    return start[smallest], period[smallest]


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words`` (numbers), by start, then period.

    ``text`` holds the number of the text that each word belongs to. Between two texts there must
    be a word that occurs nowhere else.
    """
    none = np.empty((0, 3), np.int64)
    if len(words) < LEAST:
        return none
    longest = int(np.bincount(text).max())
    suffixes, blocks = _repeated_blocks(words, text, longest)
    places = np.sort(suffixes)
    tree = WaveletTree(np.searchsorted(places, suffixes))
    parts = [none]
    for block in blocks:
        if len(block[0]):
            size = int(block[1][0])
            start, period = _candidates(words, tree, places, block)
            before, after = _equal(words, start, period, size, -1), _equal(words, start, period, 2 * size, 1)
            parts.append(np.stack([start - before, start + after, period], 1)[after >= size])
    start, end, period = np.concatenate(parts).T
    if not len(start):
        return none
    # blocks in a row show parts of one run
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    shift = period * (len(words) + 1)
    reached = np.maximum.accumulate(end + shift)
    first = np.flatnonzero(np.append(True, (start + shift)[1:] > reached[:-1]))
    last = np.append(first[1:], len(start)) - 1
    start, period = start[first], period[first]
    length = reached[last] - shift[last] - start + period
    long = length >= np.maximum(LEAST, TIMES * period)
    runs = np.stack([start, length, period], 1)[long]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _together(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of each text, in lists of texts with ``TOGETHER`` words or one more text."""
    part, size = [], 0
    for text in texts:
        part.append((text or "").encode().split())
        size += len(part[-1])
        if size >= TOGETHER:
            yield part
            part, size = [], 0
    yield part


def _collapse(texts: pa.Array) -> pa.Array:
    runs, sizes, collapsed = [np.empty((0, 3), np.int64)], [0], []
    for part in _together(texts.to_pylist()):
        numbers: defaultdict[bytes, int] = defaultdict(count(len(part)).__next__)  # lower numbers stand between texts
        lengths = np.array([len(words) + 1 for words in part], np.int64)
        ids = np.empty(lengths.sum(), np.int64)
        starts = np.cumsum(lengths) - lengths
        for k, (at, words) in enumerate(zip(starts, part)):
            ids[at : at + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            ids[at + len(words)] = k
        found = find_runs(ids, np.repeat(np.arange(len(part)), lengths))
        owner = np.searchsorted(starts, found[:, 0], side="right") - 1
        found[:, 0] -= starts[owner]
        ends = np.cumsum(np.bincount(owner, minlength=len(part)))
        for words, first, last in zip(part, np.append(0, ends[:-1]), ends):
            if first < last:
                dropped = np.zeros(len(words) + 1, np.int64)
                np.add.at(dropped, found[first:last, 0] + found[first:last, 2], 1)
                np.add.at(dropped, found[first:last, 0] + found[first:last, 1], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
            collapsed.append(b" ".join(words))
        runs.append(found)
        sizes.append(np.bincount(owner, minlength=len(part)))
    table = np.concatenate(runs)
    fields = pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=["start", "length", "period"])
    offsets = pa.array(np.cumsum(np.hstack(sizes)), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, fields), pa.array(collapsed, pa.binary()).cast(pa.string())], names=["runs", "collapsed"]
    )


_collapse.__annotations__ = {"texts": pa.Array, "return": pa.Array}


def collapse_runs(documents: DataFrame, into: str = "periodic") -> DataFrame:
    """``documents`` with one more column: the runs of each text, and the text with each run said once.

    The column is the struct named by ``into``. Its field ``runs`` has start (word number from 0),
    length and period in words, by start, then period. ``collapsed`` has the words joined by one
    space, without those that some run contains after its first period. A null or empty text has no
    runs and collapses to an empty one. Repeated rows, null ids and other columns pass through.
    """
    if into.lower() in (c.lower() for c in documents.columns):
        raise ValueError(f"the documents have a column {into} already")
    return documents.withColumn(into, F.arrow_udf(_collapse, f"runs {RUNS}, collapsed string")("text"))


def summarise_runs(documents: DataFrame) -> DataFrame:
    """One row for each row of ``documents`` (``doc_id``, ``text``): how repetitive it is, and digests to compare runs by.

    ``start, length, period`` and ``exponent_milli`` (thousandths of length / period, rounded down)
    are those of the run that repeats most; of equals, the first one. They are null without a run.
    ``runs_sha256`` covers a line ``start,length,period`` for each run, ``collapsed_sha256`` the
    text with each run said once.
    """
    into = unused(documents, "periodic")
    found = collapse_runs(documents, into).select("doc_id", f"{into}.*")
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    more = lambda best, run: best.isNull() | (run.length * best.period > best.length * run.period)
    most = F.aggregate("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), "runs", "collapsed").select(
        "doc_id",
        "n_runs",
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

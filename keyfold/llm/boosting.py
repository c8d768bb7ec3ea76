"""Gradient-boosted trees for yes/no questions, kept as flat numpy arrays.

Complete binary trees of one depth are grown on binned features, from sums over the rows:
``fit`` takes them over arrays, ``fit_table`` over a table that Spark holds. Every tree is
a row of three arrays (feature, threshold and leaf value), so that ``FlatTrees``
scores a whole batch with a few array operations for each level of each tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows in a block of a table, and trees after which blocks are kept anew with their scores.
BLOCK_ROWS, KEEP_AFTER = 250_000, 5
BLOCK = "codes binary, yes binary, total binary"


@dataclass(frozen=True)
class FlatTrees:
    """Node ``i`` has its children at ``2 * i + 1`` (value <= threshold) and ``2 * i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of "yes" for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


class Coded:
    """Rows with binned features (one line of ``codes`` per feature) and the raw scores that trees gave them so far."""

    def __init__(self, codes: np.ndarray, yes: np.ndarray, total: np.ndarray):
        self.codes, self.yes, self.total = codes, yes, total
        self.rows = np.arange(len(yes))

    def _node(self, feature: np.ndarray, cut: np.ndarray, level: int) -> np.ndarray:
        """The node of ``level`` that each row comes to."""
        node = np.zeros(len(self.rows), np.int64)
        for first in (2**k - 1 for k in range(level)):
            node = 2 * node + (self.codes[feature[first + node], self.rows] > cut[first + node])
        return node

    def add(self, feature: np.ndarray, cut: np.ndarray, leaf: np.ndarray) -> None:
        for f, c, values in zip(feature, cut, leaf):
            self.total += values[self._node(f, c, len(values).bit_length() - 1)]

    def sums(self, feature: np.ndarray, cut: np.ndarray, level: int, bins: int) -> np.ndarray:
        """Sums of gradient and weight for each feature, node of ``level`` and bin."""
        p = 1 / (1 + np.exp(-self.total))
        key = self._node(feature, cut, level) * bins
        size = 2**level * bins
        found = [[np.bincount(key + c, v, size) for v in (self.yes - p, p * (1 - p))] for c in self.codes]
        return np.array(found).reshape(len(self.codes), 2, -1, bins)


def _codes(columns: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, columns)]).astype(np.uint8)


def fit(x: np.ndarray, y: np.ndarray, monotone: list[int] | None = None, bins: int = 64, **options) -> FlatTrees:
    """Fit trees to the 0/1 labels ``y`` of rows in memory; see :func:`grow` for the options."""
    n, width = x.shape
    if n == 0 or y.min() == y.max():
        return grow([np.empty(0)] * width, n, y.sum(), None, monotone, bins, **options)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
    rows = Coded(_codes(x.T, cuts), y, np.full(n, log_odds(n, y.sum())))

    def sums(done: tuple[np.ndarray, ...], feature: np.ndarray, cut: np.ndarray, level: int) -> np.ndarray:
        if level == 0:
            rows.add(*(a[-1:] for a in done))
        return rows.sums(feature, cut, level, bins)

    return grow(cuts, n, y.sum(), sums, monotone, bins, **options)


def fit_table(rows: DataFrame, width: int, monotone: list[int] | None = None, bins: int = 64, **options) -> FlatTrees:
    """Fit trees to all rows of a table with ``x array<double>`` (``width`` features) and ``y double`` (0 or 1).

    ``rows`` should be cheap to read. Its features are binned once and kept by the executors, one byte
    each, in blocks of about ``BLOCK_ROWS`` rows. For each level of a tree, every block sends its sums
    for each bin, which are as many for a large block as for a small one. Bins are cut at approximate quantiles.
    """
    n, yes = rows.agg(F.count("y"), F.coalesce(F.sum("y"), F.lit(0.0))).first()
    if yes in (0, n):
        return grow([np.empty(0)] * width, n, yes, None, monotone, bins, **options)
    names = [f"x{i}" for i in range(width)]
    columns = rows.select(*(F.col("x")[i].alias(name) for i, name in enumerate(names)))
    cuts = [np.unique(c) for c in columns.approxQuantile(names, np.linspace(0, 1, bins)[1:-1].tolist(), 0.1 / bins)]
    base = log_odds(n, yes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, labels = [np.empty((width, 0), np.uint8)], [np.empty(0)]
        for batch in batches:
            codes.append(_codes(batch.column("x").flatten().to_numpy().reshape(-1, width).T, cuts))
            labels.append(batch.column("y").to_numpy())
        y = np.concatenate(labels)
        yield _block(Coded(np.concatenate(codes, axis=1), y, np.full(len(y), base)))

    blocks = rows.select("x", "y").coalesce(-(-n // BLOCK_ROWS)).mapInArrow(encode, BLOCK).persist()
    added, old = 0, None

    def sums(done: tuple[np.ndarray, ...], feature: np.ndarray, cut: np.ndarray, level: int) -> np.ndarray:
        nonlocal blocks, added, old
        if len(done[0]) - added == KEEP_AFTER:  # from here on, blocks hold the scores of the trees so far
            old, blocks = blocks, blocks.mapInArrow(_each_block(lambda b, new=tuple(a[added:] for a in done): b.add(*new) or _block(b)), BLOCK).persist()
            added = len(done[0])
        new = tuple(a[added:] for a in done)

        def summed(block: Coded) -> pa.RecordBatch:
            block.add(*new)
            return pa.RecordBatch.from_pydict({"sums": [block.sums(feature, cut, level, bins).tobytes()]})

        parts = blocks.mapInArrow(_each_block(summed), "sums binary").collect()
        if old is not None:
            old.unpersist()
            old = None
        return sum(np.frombuffer(r.sums) for r in parts).reshape(width, 2, -1, bins)

    try:
        return grow(cuts, n, yes, sums, monotone, bins, **options)
    finally:
        blocks.unpersist()


def _block(rows: Coded) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"codes": [rows.codes.tobytes()], "yes": [rows.yes.tobytes()], "total": [rows.total.tobytes()]})


def _each_block(change: Callable[[Coded], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, yes, total in zip(*(c.to_pylist() for c in batch.columns)):
                if yes:
                    y = np.frombuffer(yes)
                    yield change(Coded(np.frombuffer(codes, np.uint8).reshape(-1, len(y)), y, np.frombuffer(total).copy()))

    return apply


def log_odds(n: int, yes: float) -> float:
    share = (yes + 0.5) / (n + 1)
    return float(np.log(share / (1 - share)))


def grow(
    cuts: list[np.ndarray],
    n: int,
    yes: float,
    sums: Callable[..., np.ndarray] | None,
    monotone: list[int] | None = None,
    bins: int = 64,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    l2: float = 1.0,
    least_weight: float = 1.0,
) -> FlatTrees:
    """Grow trees by Newton boosting on the logistic loss, for ``n`` rows of which ``yes`` are labelled 1.

    ``sums(done, feature, cut, level)`` gives the sums of gradient and weight over all rows, by feature,
    node and bin; ``done`` holds the finished trees, ``feature`` and ``cut`` the splits of the present one.

    ``monotone`` has one sign per feature: with +1 the score never falls as the
    feature grows, with -1 it never rises, with 0 it is free. A split that breaks
    its sign is not taken, and the midpoint of a signed split's two values bounds
    all values below it. Without rows, or with one class only, every score is that
    class's smoothed share.
    """
    signs = np.asarray(monotone or [0] * len(cuts))
    base = log_odds(n, yes)
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    cut = np.full((trees, inner), bins)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if yes in (0, n):
        return FlatTrees(feature[:0], threshold[:0], leaf[:0], base)
    for t in range(trees):
        low, high = np.array([-np.inf]), np.array([np.inf])
        for level in range(depth):
            nodes = 2**level
            each = np.arange(nodes)
            best = np.zeros(nodes)
            chosen = np.zeros((nodes, 2), np.int64)
            middle = np.zeros(nodes)
            found = np.zeros(nodes, bool)
            by_bin = sums((feature[:t], cut[:t], leaf[:t]), feature[t], cut[t], level)
            whole_sums = by_bin[0].sum(axis=2)
            left_sums = whole_sums.copy()  # a node without a split sends all rows to the left
            for f in range(len(cuts)):
                g, h = by_bin[f].cumsum(axis=2)
                g2, h2 = g[:, -1:] - g, h[:, -1:] - h
                left, right = (np.clip(a / (b + l2), low[:, None], high[:, None]) for a, b in ((g, h), (g2, h2)))
                whole = np.clip(g[:, -1:] / (h[:, -1:] + l2), low[:, None], high[:, None])
                worth = lambda a, b, value: a * value - 0.5 * (b + l2) * value**2
                gain = worth(g, h, left) + worth(g2, h2, right) - worth(g[:, -1:], h[:, -1:], whole)
                gain[(h < least_weight) | (h2 < least_weight) | (signs[f] * (right - left) < 0)] = 0
                gain[:, len(cuts[f]) :] = 0
                at = gain.argmax(1)
                better = gain[each, at] > best + 1e-9
                best[better] = gain[each, at][better]
                chosen[better] = np.stack([np.full(nodes, f), at], 1)[better]
                middle[better] = ((left + right) / 2)[each, at][better]
                left_sums[:, better] = np.stack([g[each, at], h[each, at]])[:, better]
                found |= better
            first = nodes - 1
            for i in np.flatnonzero(found):
                feature[t, first + i], cut[t, first + i] = chosen[i]
                threshold[t, first + i] = cuts[chosen[i, 0]][chosen[i, 1]]
            low, high = np.repeat(low, 2), np.repeat(high, 2)
            sign = np.where(found, signs[chosen[:, 0]], 0)
            up, down = np.flatnonzero(sign > 0), np.flatnonzero(sign < 0)
            high[2 * up], low[2 * up + 1] = middle[up], middle[up]
            low[2 * down], high[2 * down + 1] = middle[down], middle[down]
        g, h = np.stack([left_sums, whole_sums - left_sums], axis=2).reshape(2, -1)
        leaf[t] = rate * np.clip(g / (h + l2), low, high)
    return FlatTrees(feature, threshold, leaf, base)


def threshold_for_precision(score: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The lowest score from which at least ``precision`` of held-out rows are "yes".

    Above every score (so that nothing is selected) if no threshold reaches it.
    """
    if not len(score):
        return np.inf
    order = np.argsort(-score, kind="stable")
    right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    last_of_tie = np.append(np.diff(score[order]) != 0, True)
    good = np.flatnonzero((right >= precision) & last_of_tie)
    return float(score[order][good[-1]]) if len(good) else np.inf

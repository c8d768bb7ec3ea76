"""Ordered scans per key that stay balanced when one key is huge.

Questions such as "rank of each message among its key's messages" or "the
previous message of the same key" are window functions partitioned by key.
A plain window puts all rows of a key into one task, which fails when a
single key holds a large share of the data.  The functions here split each
key's rows into consecutive *segments* of the ordering column (``offset``
divided by a segment width), solve the problem inside each segment with a
window over ``(key, segment)``, and carry the state across segments through
a small per-segment summary (one row per key and segment).  The result
equals the plain window for any segment width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEGMENT_WIDTH = 1 << 16


def _segment(order_col: str, width: int):
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def rank_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "version",
    segment_width: int = DEFAULT_SEGMENT_WIDTH,
    with_total: str | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key by ``order``.

    ``order[0]`` must be a numeric column; it defines the segments.  With
    ``with_total``, also add that column holding the key's number of rows.
    """
    keys, order = list(keys), list(order)
    seg = "_seg"
    d = df.withColumn(seg, _segment(order[0], segment_width))
    counts = d.groupBy(*keys, seg).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    carried = [seg, "_base"]
    if with_total:
        counts = counts.withColumn(with_total, F.sum("_n").over(Window.partitionBy(*keys)).cast("int"))
        carried.append(with_total)
    local = Window.partitionBy(*keys, seg).orderBy(*order)
    d = d.withColumn("_local", F.row_number().over(local))
    return (
        d.join(counts.select(*keys, *carried), [*keys, seg])
        .withColumn(out, (F.col("_base") + F.col("_local")).cast("int"))
        .drop(seg, "_base", "_local")
    )


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    segment_width: int = DEFAULT_SEGMENT_WIDTH,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the key's earlier rows (NULL if none)."""
    keys, order = list(keys), list(order)
    seg = "_seg"
    d = df.withColumn(seg, _segment(order[0], segment_width))
    summary = d.groupBy(*keys, seg).agg(F.max(value).alias("_segmax"))
    before = Window.partitionBy(*keys).orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.max("_segmax").over(before))
    local = Window.partitionBy(*keys, seg).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max(value).over(local))
    return (
        d.join(summary.select(*keys, seg, "_carry"), [*keys, seg])
        .withColumn(out, F.greatest(F.col("_carry"), F.col("_local")))
        .drop(seg, "_carry", "_local")
    )


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
    segment_width: int = DEFAULT_SEGMENT_WIDTH,
) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the key's previous row by ``order``.

    Also adds ``prefix + "exists"``, true when the row has a predecessor.
    """
    keys, order, values = list(keys), list(order), list(values)
    seg = "_seg"
    d = df.withColumn(seg, _segment(order[0], segment_width))
    payload = F.struct(F.lit(True).alias("_exists"), *[F.col(v) for v in values])
    last = d.groupBy(*keys, seg).agg(F.max_by(payload, F.struct(*order)).alias("_last"))
    by_seg = Window.partitionBy(*keys).orderBy(seg)
    carry = last.select(*keys, seg, F.lag("_last").over(by_seg).alias("_carry"))
    local = Window.partitionBy(*keys, seg).orderBy(*order)
    d = d.withColumn("_prev_local", F.lag(payload).over(local))
    d = d.join(carry, [*keys, seg])
    prev = F.coalesce(F.col("_prev_local"), F.col("_carry"))
    cols = [prev.getField("_exists").isNotNull().alias(prefix + "exists")]
    cols += [prev.getField(v).alias(prefix + v) for v in values]
    return d.select(*[c for c in df.columns], *cols)


def next_value(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str,
    segment_width: int = DEFAULT_SEGMENT_WIDTH,
) -> DataFrame:
    """Add ``out``: the next greater ``order`` value within the key (NULL for the last).

    ``df`` should hold distinct ``(keys, order)`` rows.
    """
    keys = list(keys)
    seg = "_seg"
    d = df.withColumn(seg, _segment(order, segment_width))
    first = d.groupBy(*keys, seg).agg(F.min(order).alias("_segmin"))
    by_seg = Window.partitionBy(*keys).orderBy(seg)
    carry = first.select(*keys, seg, F.lead("_segmin").over(by_seg).alias("_carry"))
    local = Window.partitionBy(*keys, seg).orderBy(order)
    d = d.withColumn("_next_local", F.lead(order).over(local))
    return (
        d.join(carry, [*keys, seg])
        .withColumn(out, F.coalesce(F.col("_next_local"), F.col("_carry")))
        .drop(seg, "_next_local", "_carry")
    )

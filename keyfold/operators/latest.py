"""Latest row per key.

``latest_per_key`` is an aggregation (``max_by`` over an ordering struct), not
a window: Spark pre-aggregates it in every map task, so each task ships at
most one row per key to the shuffle.  A key that holds a large share of the
log therefore costs no more in the reduce stage than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest ``order``.

    ``order`` compares field by field; a NULL field sorts below any value.
    Columns listed in ``values`` (default: all non-key columns) are returned
    unchanged, NULLs included.
    """
    keys = list(keys)
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(winner.alias("_latest")).select(
        *keys, *[F.col("_latest").getField(v).alias(v) for v in values]
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the smallest ``order``."""
    keys = list(keys)
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    winner = F.min_by(F.struct(*[F.col(v) for v in values]), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(winner.alias("_first")).select(
        *keys, *[F.col("_first").getField(v).alias(v) for v in values]
    )

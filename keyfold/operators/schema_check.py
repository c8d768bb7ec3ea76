"""Comparing a frame's columns with a declared layout."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A batch's columns differ from the target's; both sides are listed."""

    def __init__(self, batch_side: Sequence[tuple[str, str]], target_side: Sequence[tuple[str, str]]):
        self.batch_side = sorted(batch_side)
        self.target_side = sorted(target_side)
        super().__init__(
            "batch columns differ from the target's\n"
            f"  batch:  {self.batch_side}\n  target: {self.target_side}"
        )


def column_set(schema: T.StructType) -> set[tuple[str, str]]:
    """``(name, type)`` pairs of the top-level fields."""
    return {(f.name, f.dataType.simpleString()) for f in schema.fields}


def require_same_columns(schema: T.StructType, expected: Iterable[tuple[str, str]]) -> None:
    """Raise :class:`SchemaMismatch` unless the ``(name, type)`` sets are equal.

    Names compare case-sensitively; order and nullability are ignored.
    """
    have, want = column_set(schema), set(expected)
    if have != want:
        raise SchemaMismatch(sorted(have), sorted(want))

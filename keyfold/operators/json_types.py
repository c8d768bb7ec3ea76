"""JSON type checks of individual fields, without a declared schema.

``from_json`` nulls a mistyped field silently.  To tell a present-but-null
field from an absent or mistyped one, the message is parsed once more as a
VARIANT, whose ``schema_of_variant`` reports the JSON type of each value:
``BIGINT`` for integers, ``DECIMAL``/``DOUBLE`` for other numbers,
``STRING``, ``BOOLEAN``, ``OBJECT<...>``, ``ARRAY<...>``, ``VOID`` for null;
a missing field is SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALAR_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "STRING", "BOOLEAN")


def variant_of(text: Column) -> Column:
    """The JSON text as a VARIANT; NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def member(v: Column, name: str) -> Column:
    """Member ``name`` of an object variant (SQL NULL when absent)."""
    quoted = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.variant_get(v, f"$['{quoted}']", "variant")


def json_type(v: Column) -> Column:
    """JSON type name of a variant value (``VOID`` for JSON null, NULL when absent)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_integer(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def is_scalar(t: Column) -> Column:
    return t.isin(*SCALAR_TYPES) | t.startswith("DECIMAL")


def fits(t: Column, kind: str) -> Column:
    """Whether JSON type name ``t`` fits a declared ``kind``: object, integer or string."""
    if kind == "object":
        return t.startswith("OBJECT")
    if kind == "integer":
        return is_integer(t)
    return is_scalar(t)

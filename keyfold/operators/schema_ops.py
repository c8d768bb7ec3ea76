"""Schema inference, reporting and comparison."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain_type(t: T.DataType) -> T.DataType:
    """The JSON reader's type for a type found in variants."""
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _plain_type(f.dataType)) for f in t])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_plain_type(t.elementType))
    if isinstance(t, T.DecimalType):
        return T.DoubleType()
    return T.StringType() if isinstance(t, (T.NullType, T.VariantType)) else t


def infer_json_schema(texts: DataFrame) -> T.StructType:
    """One JSON schema merged over every row of the one-column frame ``texts``.

    Each task merges the types of its own messages, and only the merged types travel: integers
    become ``bigint``, other numbers ``double`` (mixed integer and double widen to ``double``),
    ``true``/``false`` ``boolean``, text ``string``, a field that is only
    ever null ``string``, and other conflicts ``string``.  Objects become
    structs, merged field by field.  Values that are not JSON objects are
    ignored.
    """
    document = texts.select(F.explode(F.array(F.try_parse_json(texts.columns[0]))).alias("v"))
    objects = document.filter(F.schema_of_variant("v").startswith("OBJECT"))
    found = objects.agg(F.schema_of_variant_agg("v")).first()[0]
    # the word OBJECT stands for STRUCT, but not inside quoted names
    ddl = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], found)
    merged = T.StructType.fromDDL(f"document {ddl}")["document"].dataType
    return _plain_type(merged) if isinstance(merged, T.StructType) else T.StructType()


def infer_single_schema(spark: SparkSession, text: str) -> str:
    """DDL schema of one JSON message, as ``schema_of_json`` infers it."""
    return spark.range(1).select(F.schema_of_json(F.lit(text))).first()[0]


def leaf_fields(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """``(dot.joined.path, type)`` of every leaf field, structs expanded."""
    out: list[tuple[str, str]] = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(leaf_fields(f.dataType, path + "."))
        else:
            out.append((path, f.dataType.simpleString()))
    return out


def field_of(schema: T.StructType, path: str) -> T.DataType | None:
    """Type at a dot-separated path, or None when absent."""
    t: T.DataType = schema
    for part in path.split("."):
        if not isinstance(t, T.StructType) or part not in t.fieldNames():
            return None
        t = t[part].dataType
    return t


def column_pairs(frame: DataFrame) -> DataFrame:
    """Rows ``(column_name, data_type)`` of a layout frame, distinct."""
    return frame.select("column_name", "data_type").distinct()


def layout_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(name, type)`` pairs in exactly one of two layouts, with the side they are on."""
    l, r = column_pairs(left), column_pairs(right)
    left_only = l.subtract(r).withColumn("side", F.lit("left_only"))
    right_only = r.subtract(l).withColumn("side", F.lit("right_only"))
    return left_only.unionByName(right_only).select("side", "column_name", "data_type")

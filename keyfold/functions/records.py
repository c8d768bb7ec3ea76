"""Change-record schemas and envelope parsing.

A change message's ``value`` is UTF-8 JSON in one of these envelopes:

``wrapped``   ``{"payload": {<row>, __op, __table, __source_ts_ms, __deleted}}``
``bare``      ``{<row>, __op, __table, __source_ts_ms, __deleted}``
``after``     ``{"payload": {"after": {<row>}}}`` (only the after-image is read)
``full``      ``{"payload": {"before": row, "after": row, "op", "ts_ms",
"source": {..., "ts_ms"}}}``

Parsing uses ``from_json`` in permissive mode: names match case-sensitively,
a NULL, empty, malformed or differently-enveloped value gives all-NULL fields,
a field of the wrong JSON type alone is NULL, any JSON scalar fits a string
field as its text, and unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_TYPE = T.StructType(
    [
        T.StructField("scale", T.IntegerType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# Business columns of the customer row image, in declared order.
BUSINESS_FIELDS = [
    ("FIRST_NAME", T.StringType()),
    ("LAST_NAME", T.StringType()),
    ("EMAIL", T.StringType()),
    ("PHONE", T.StringType()),
    ("CREATED_AT", T.LongType()),
]

# Flattened change metadata carried next to the row image.
META_FIELDS = [
    ("__op", T.StringType()),
    ("__table", T.StringType()),
    ("__source_ts_ms", T.LongType()),
    ("__deleted", T.StringType()),
]


def record_schema(extra: list[tuple[str, T.DataType]] | None = None) -> T.StructType:
    """The flat change record: ``ID``, business columns, four metadata fields."""
    fields = [T.StructField("ID", ID_TYPE, True)]
    fields += [T.StructField(n, t, True) for n, t in BUSINESS_FIELDS]
    fields += [T.StructField(n, t, True) for n, t in (extra or [])]
    fields += [T.StructField(n, t, True) for n, t in META_FIELDS]
    return T.StructType(fields)


def row_image_schema(extra: list[tuple[str, T.DataType]] | None = None) -> T.StructType:
    """A row image without change metadata (``before``/``after`` of ``full``)."""
    fields = [T.StructField("ID", ID_TYPE, True)]
    fields += [T.StructField(n, t, True) for n, t in BUSINESS_FIELDS]
    fields += [T.StructField(n, t, True) for n, t in (extra or [])]
    return T.StructType(fields)


# Columns that appeared later at the source in full envelopes.
LATE_IMAGE_FIELDS = [("SEGMENT", T.StringType()), ("CREDIT_LIMIT", T.DoubleType())]


def full_envelope_schema(image: T.StructType | None = None) -> T.StructType:
    """Schema of ``full`` envelopes: both images, op and source time."""
    image = image or row_image_schema(LATE_IMAGE_FIELDS)
    source = T.StructType([T.StructField("ts_ms", T.LongType(), True)])
    payload = T.StructType(
        [
            T.StructField("before", image, True),
            T.StructField("after", image, True),
            T.StructField("source", source, True),
            T.StructField("op", T.StringType(), True),
            T.StructField("ts_ms", T.LongType(), True),
        ]
    )
    return T.StructType([T.StructField("payload", payload, True)])


def value_text(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def envelope_schema(schema: T.StructType, envelope: str) -> T.StructType:
    """Wrap a record schema in the JSON envelope it arrives in."""
    if envelope == "bare":
        return schema
    if envelope == "wrapped":
        return T.StructType([T.StructField("payload", schema, True)])
    if envelope == "after":
        after = T.StructType([T.StructField("after", schema, True)])
        return T.StructType([T.StructField("payload", after, True)])
    raise ValueError(f"unknown envelope {envelope!r}; use 'wrapped', 'bare' or 'after'")


def record_column(schema: T.StructType, envelope: str, value: Column | str = "value") -> Column:
    """The parsed record of each message as one struct column."""
    parsed = F.from_json(value_text(value), envelope_schema(schema, envelope))
    if envelope == "bare":
        return parsed
    if envelope == "wrapped":
        return parsed.getField("payload")
    return parsed.getField("payload").getField("after")


def parse_changes(
    df: DataFrame,
    schema: T.StructType | None = None,
    envelope: str = "wrapped",
    keep: list[str] | tuple[str, ...] = ("partition", "offset"),
    value: str = "value",
) -> DataFrame:
    """Parse ``value`` and flatten the record next to the ``keep`` columns.

    Missing structs flatten to NULL fields, so every message yields a row.
    """
    schema = schema or record_schema()
    kept = [c for c in keep if c in df.columns]
    return parse_once(df, record_column(schema, envelope, value), kept).select(*kept, "_rec.*")


def parse_once(df: DataFrame, parsed: Column, keep: list[str], name: str = "_rec") -> DataFrame:
    """Evaluate ``parsed`` once per row, as column ``name`` next to ``keep``.

    The parsed struct is produced by a one-element ``explode``.  Filters on
    parsed fields then stay above it: without this, the optimizer pushes such
    a filter below the projection and inlines ``from_json`` into it, parsing
    every message several times.
    """
    return df.select(*keep, F.explode(F.array(parsed)).alias(name))


def parse_full(df: DataFrame, keep=("partition", "offset"), image: T.StructType | None = None) -> DataFrame:
    """Parse ``full`` envelopes into ``before``, ``after``, ``op``, ``source_ts_ms``."""
    parsed = F.from_json(value_text("value"), full_envelope_schema(image)).getField("payload")
    kept = [c for c in keep if c in df.columns]
    return parse_once(df, parsed, kept, "_p").select(
        *kept,
        F.col("_p.before").alias("before"),
        F.col("_p.after").alias("after"),
        F.col("_p.op").alias("op"),
        F.col("_p.source.ts_ms").alias("source_ts_ms"),
    )

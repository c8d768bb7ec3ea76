"""A keyed table on plain Parquet, kept current by upserts.

Parquet has no ``MERGE``, so a keyed table is stored merge-on-read:

``<table>/_meta/``                       one JSON row: keys, ordering, buckets, columns,
                                         the identity of the writer (its checkpoint)
``<table>/_layout/``                     declared columns (name, type, nullability, key, buckets)
``<table>/<data>/write_seq=<n>/bucket=<b>/``  rows written by write number ``n``

The description names the ``<data>`` folder. Replacing a table starts a new one, and compaction
writes each base to a folder of its own, so nothing that a reader may be using is overwritten.
Descriptions are only ever added; the one with the highest version holds.

Write number 0 is the base (empty at creation, or the result of a
compaction or import); micro-batch ``b`` of a stream is write ``b + 1``.
Each upsert keeps the latest row per key of its batch and overwrites its
own ``write_seq`` folder, so writing the same batch again (a replay after a
failure) replaces rather than duplicates it: at-least-once delivery gives an
exactly-once table.  Rows are hash-partitioned into ``bucket`` folders by
``pmod(xxhash64(keys), buckets)``, so a key lookup reads one bucket.

Reading keeps, per key, the row with the greatest ordering value (by default
the log position ``(offset, partition)``), ties broken by the later write.
A row with a true ``_removed`` marks its key as deleted: a key whose latest row
is such a mark is not in the table, until a newer row brings it back.
:func:`compact` writes that result as a single write to a new location,
which bounds read cost as history grows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.operators.latest import latest_per_key

ORDER_COL = "_order"
SEQ_COL = "write_seq"
BUCKET_COL = "bucket"
REMOVED_COL = "_removed"
HIDDEN = (ORDER_COL, SEQ_COL, BUCKET_COL, REMOVED_COL)


class TableIdentityError(RuntimeError):
    """Raised when a writer with a different identity writes to a table."""


def bucket_of(keys: Sequence[str], buckets: int):
    """Hash bucket of a key: ``pmod(xxhash64(keys), buckets)``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _read_meta(spark: SparkSession, path: str) -> dict | None:
    try:
        row = spark.read.text(f"{path}/_meta").orderBy(F.get_json_object("value", "$.version").cast("long").desc()).first()
    except AnalysisException:
        return None
    return json.loads(row[0]) if row else None


def _write_meta(spark: SparkSession, path: str, meta: dict) -> dict:
    """Add ``meta`` as the table's newest description: one file, which appears as a whole or not at all."""
    meta = dict(meta, version=(_read_meta(spark, path) or {}).get("version", 0) + 1)
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "value string").coalesce(1).write.mode("append").text(f"{path}/_meta")
    return meta


def _new_folder(name: str) -> str:
    return f"{name}-{uuid.uuid4().hex[:12]}"


def layout_frame(spark: SparkSession, schema: T.StructType, keys: Sequence[str], buckets: int) -> DataFrame:
    """Declared layout of a table as rows (one per column)."""
    rows = [
        (f.name, i + 1, f.dataType.simpleString(), f.name not in keys and f.nullable, f.name in keys,
         buckets if f.name in keys else None)
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(
        rows,
        "column_name string, ordinal int, data_type string, nullable boolean, is_key boolean, hash_buckets int",
    )


LOG_ORDER = T.StructType(
    [T.StructField("offset", T.LongType(), True), T.StructField("partition", T.IntegerType(), True)]
)


def create_keyed_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    buckets: int,
    order: T.StructType = LOG_ORDER,
    identity: str | None = None,
    write_empty: bool = True,
) -> None:
    """Create, or replace, an empty keyed table with a non-null key.

    ``order`` names and types the columns that decide which row of a key is
    the latest (default: the log position ``offset``, then ``partition``).
    """
    keys = list(keys)
    missing = [k for k in keys if k not in schema.fieldNames()]
    if missing:
        raise ValueError(f"key columns {missing} are not in the schema")
    fields = [
        T.StructField(f.name, f.dataType, f.nullable and f.name not in keys) for f in schema.fields
    ]
    schema = T.StructType(fields)
    meta = {
        "keys": keys,
        "order": order.json(),
        "buckets": buckets,
        "columns": [[f.name, f.dataType.simpleString(), f.nullable] for f in schema.fields],
        "schema": schema.json(),
        "identity": identity,
        "data": _new_folder("data"),
    }
    layout_frame(spark, schema, keys, buckets).coalesce(1).write.mode("overwrite").parquet(f"{path}/_layout")
    if write_empty:
        empty = (
            spark.createDataFrame([], schema)
            .withColumn(ORDER_COL, F.lit(None).cast(order))
            .withColumn(BUCKET_COL, bucket_of(keys, buckets))
        )
        empty.write.partitionBy(BUCKET_COL).parquet(f"{path}/{meta['data']}/{SEQ_COL}=0")
    _write_meta(spark, path, meta)


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    """The declared layout of a table created by :func:`create_keyed_table`."""
    return spark.read.parquet(f"{path}/_layout")


def table_meta(spark: SparkSession, path: str) -> dict:
    meta = _read_meta(spark, path)
    if meta is None:
        raise FileNotFoundError(f"no keyed table at {path}")
    return meta


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    """Declared schema of the table's visible columns."""
    return T.StructType.fromJson(json.loads(table_meta(spark, path)["schema"]))


def ensure_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    buckets: int = 3,
    order: T.StructType = LOG_ORDER,
    identity: str | None = None,
) -> dict:
    """Open a table, creating it on first use; refuse a writer of another identity."""
    meta = _read_meta(spark, path)
    if meta is None:
        create_keyed_table(spark, path, schema, keys, buckets, order, identity, write_empty=False)
        return table_meta(spark, path)
    if identity is not None and meta.get("identity") not in (None, identity):
        raise TableIdentityError(
            f"table {path} is written by {meta.get('identity')!r}, not {identity!r}"
        )
    return meta


def _staged(batch: DataFrame, meta: dict, allow_null_keys: bool = False) -> DataFrame:
    """The latest row per key of ``batch``, with the columns that the table stores."""
    keys = meta["keys"]
    schema = T.StructType.fromJson(json.loads(meta["schema"]))
    order = T.StructType.fromJson(json.loads(meta["order"]))
    fail = F.raise_error(F.lit("NULL key in a keyed-table write"))
    staged = batch.select(
        *[
            (F.coalesce(F.col(f.name), fail) if f.name in keys and not allow_null_keys else F.col(f.name))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ],
        F.struct(*[F.col(o.name).cast(o.dataType).alias(o.name) for o in order.fields]).alias(ORDER_COL),
        (F.col(REMOVED_COL) if REMOVED_COL in batch.columns else F.lit(None)).cast("boolean").alias(REMOVED_COL),
    )
    latest = latest_per_key(staged, keys, [ORDER_COL], [c for c in staged.columns if c not in keys])
    return latest.withColumn(BUCKET_COL, bucket_of(keys, meta["buckets"]))


def upsert_batch(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    write_seq: int,
    allow_null_keys: bool = False,
    meta: dict | None = None,
) -> str:
    """Write one batch into the table at ``path``, as write number ``write_seq``; returns the folder written.

    ``batch`` holds the table's columns plus its ordering columns, and may hold
    ``_removed``; only the latest row per key is written.  A NULL key fails the write unless
    ``allow_null_keys`` (for tables where NULL is a key value of its own):
    filter (and count) such rows before.  ``meta`` (as returned by
    :func:`ensure_table`) saves reading the table description again.
    """
    meta = meta or table_meta(spark, path)
    latest = _staged(batch, meta, allow_null_keys)
    folder = f"{path}/{meta['data']}/{SEQ_COL}={int(write_seq)}"
    latest.write.mode("overwrite").partitionBy(BUCKET_COL).parquet(folder)
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller wrote itself and that no description names any more."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def _nullable(t: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in t.fields])


def _stored_schema(meta: dict) -> T.StructType:
    schema = T.StructType.fromJson(json.loads(meta["schema"]))
    order = T.StructType.fromJson(json.loads(meta["order"]))
    return T.StructType(
        _nullable(schema).fields
        + [
            T.StructField(ORDER_COL, order, True),
            T.StructField(REMOVED_COL, T.BooleanType(), True),
            T.StructField(SEQ_COL, T.LongType(), True),
            T.StructField(BUCKET_COL, T.IntegerType(), True),
        ]
    )


def _all_rows(spark: SparkSession, path: str, meta: dict) -> DataFrame:
    """Every stored row: the newest compacted base plus the writes after it."""
    stored = _stored_schema(meta)
    try:
        data = f"{path}/{meta['data']}"
        raw = spark.read.schema(stored).option("basePath", data).parquet(data)
    except AnalysisException:  # nothing written yet
        raw = spark.createDataFrame([], stored)
    base = meta.get("base")
    if base is None:
        return raw
    upto = int(base["upto"])
    base_schema = T.StructType([f for f in stored.fields if f.name != SEQ_COL])
    compacted = (
        spark.read.schema(base_schema)
        .option("basePath", f"{path}/{base['folder']}")
        .parquet(f"{path}/{base['folder']}")
        .withColumn(SEQ_COL, F.lit(upto).cast("bigint"))
    )
    return compacted.unionByName(raw.filter(F.col(SEQ_COL) > F.lit(upto)))


def _latest_rows(rows: DataFrame, meta: dict) -> DataFrame:
    """The latest of the stored ``rows`` of each key, marks of removed keys included."""
    names = T.StructType.fromJson(json.loads(meta["schema"])).fieldNames()
    values = [n for n in names if n not in meta["keys"]] + [ORDER_COL, REMOVED_COL]
    return latest_per_key(rows, meta["keys"], [ORDER_COL, SEQ_COL], values).select(*names, ORDER_COL, REMOVED_COL)


def _present(latest: DataFrame) -> DataFrame:
    return latest.filter(~F.coalesce(REMOVED_COL, F.lit(False))).drop(REMOVED_COL)


def read_keyed_table(spark: SparkSession, path: str, with_order: bool = False) -> DataFrame:
    """Current rows of a keyed table: the latest row per key over all writes."""
    meta = table_meta(spark, path)
    current = _present(_latest_rows(_all_rows(spark, path, meta), meta))
    return current if with_order else current.drop(ORDER_COL)


def lookup(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Current rows of the keys listed in ``keys`` (a frame holding the key columns).

    The requested keys are tagged with their hash bucket.  The set of
    buckets involved (at most the table's bucket count, so a handful of
    integers) is read first and becomes a partition filter, so only those
    bucket folders are scanned; the rows are then semi-joined on
    ``(bucket, keys)`` before the latest row per key is chosen, so only the
    requested keys are aggregated.
    """
    meta = table_meta(spark, path)
    key_cols = meta["keys"]
    wanted = keys.select(*key_cols).distinct().withColumn(BUCKET_COL, bucket_of(key_cols, meta["buckets"]))
    buckets = [r[0] for r in wanted.select(BUCKET_COL).distinct().collect()]
    stored = _all_rows(spark, path, meta).filter(F.col(BUCKET_COL).isin(buckets))
    rows = stored.join(wanted, [BUCKET_COL, *key_cols], "left_semi")
    return _present(_latest_rows(rows, meta)).drop(ORDER_COL)


def compact_in_place(spark: SparkSession, path: str, upto: int, older: DataFrame | None = None) -> dict:
    """Fold writes up to ``upto`` into a new compacted base of the same table.

    The base is written to a new folder and only then recorded in the table
    description, so readers switch to it at once, and doing it again after a
    failure never touches the base in use.  Writes after
    ``upto`` stay where they are and are applied on top of the base.
    ``older`` adds staged rows that lie before all writes.
    Returns the new table description.
    """
    meta = table_meta(spark, path)
    rows = _all_rows(spark, path, meta).filter(F.col(SEQ_COL) <= F.lit(int(upto)))
    if older is not None:
        rows = rows.unionByName(older.withColumn(SEQ_COL, F.lit(-1).cast("bigint")))
    folder = _new_folder(f"base/upto-{int(upto)}")
    current = _latest_rows(rows, meta).withColumn(BUCKET_COL, bucket_of(meta["keys"], meta["buckets"]))
    current.write.partitionBy(BUCKET_COL).parquet(f"{path}/{folder}")
    return _write_meta(spark, path, dict(meta, base={"folder": folder, "upto": int(upto)}))


def backfill(spark: SparkSession, path: str, batch: DataFrame) -> bool:
    """Add rows that the table's writer never read, where the table has no newer row of their key.

    ``batch`` is as for :func:`upsert_batch`.  The rows go into a new base of the table, beneath
    the writes that come after it, so a running writer is not disturbed.  Returns whether anything
    had to change; filling again with the same rows changes nothing and writes nothing.
    """
    meta = table_meta(spark, path)
    stored = _all_rows(spark, path, meta)
    names = [F.col(k).alias(f"_have_{k}") for k in meta["keys"]]
    have = _latest_rows(stored, meta).select(*names, F.col(ORDER_COL).alias("_have"))
    staged = _staged(batch, meta)
    same_key = [F.col(k).eqNullSafe(F.col(f"_have_{k}")) for k in meta["keys"]]
    missing = staged.join(have, same_key, "left").filter(F.col("_have").isNull() | (F.col("_have") < F.col(ORDER_COL)))
    if missing.isEmpty():
        return False
    last = stored.agg(F.max(SEQ_COL)).first()[0]
    compact_in_place(spark, path, last or 0, missing.select(*staged.columns))
    return True


def compact(spark: SparkSession, source: str, target: str) -> None:
    """Write the current rows of ``source`` to ``target`` as a single write.

    The table identity, keys, ordering and buckets move along, so the
    writer that owns ``source`` can continue on ``target``.
    """
    meta = table_meta(spark, source)
    current = _latest_rows(_all_rows(spark, source, meta), meta)
    data = _new_folder("data")
    read_layout(spark, source).write.mode("overwrite").parquet(f"{target}/_layout")
    out = current.withColumn(BUCKET_COL, bucket_of(meta["keys"], meta["buckets"]))
    out.write.partitionBy(BUCKET_COL).parquet(f"{target}/{data}/{SEQ_COL}=0")
    _write_meta(spark, target, {k: v for k, v in meta.items() if k != "base"} | {"data": data})

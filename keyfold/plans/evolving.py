"""Replication of records whose source table changes: undeclared fields are kept, not lost.

The declared fields of a record become columns of the replica. All other fields of the same
message go into ``extra_fields``, as pairs of name and value, so a column that appears at the
source while the stream runs is in the replica from its first message on.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.keys import base64_bytes, unsigned_key
from keyfold.functions.records import parse_once, record_column, record_schema
from keyfold.operators.schema_ops import field_of, infer_json_schema
from keyfold.plans import sql_common as S
from keyfold.plans.customers import LOG_ORDER
from keyfold.session import run_folder
from keyfold.sinks import keyed_table
from keyfold.sources.logs import stream_log
from keyfold.streaming.replicator import Replicator, run_until_caught_up

EXTRA_FIELDS = "array<struct<name:string,value:string>>"


def extra_fields(fields: Column, declared: list[str]) -> Column:
    """The entries of the map ``fields`` whose names are not ``declared``, sorted by name; empty if there are none."""
    entries = F.filter(F.map_entries(fields), lambda e: ~e.key.isin(declared))
    pairs = F.transform(entries, lambda e: F.struct(e.key.alias("name"), e.value.alias("value")))
    return F.coalesce(F.array_sort(pairs), F.array().cast(EXTRA_FIELDS))


def record_rows(log: DataFrame, record: T.StructType, key: str = "ID", envelope: str = "wrapped", extras: bool = True) -> DataFrame:
    """A replica row for each message: the decoded key, the other fields of ``record``, and what it leaves out.

    The field ``key`` is a struct whose ``value`` holds the bytes of an unsigned big-endian integer, or
    their base64 text. It becomes ``<key>_numeric``; all names become lower case. With ``extras`` a
    column ``extra_fields`` follows: a text as it is, null for a JSON null, other values as JSON.
    """
    both = F.struct(record_column(record, envelope).alias("known"))
    if extras:
        both = F.struct(record_column(record, envelope).alias("known"), _all_fields(envelope).alias("all"))
    parsed = parse_once(log, both, list(LOG_ORDER))
    value = F.col(f"_rec.known.{key}.value")
    if record[key].dataType["value"].dataType == T.StringType():
        value = base64_bytes(value)
    columns = [unsigned_key(value).alias(f"{key}_numeric".lower())]
    columns += [F.col("_rec.known").getField(f.name).alias(f.name.lower()) for f in record if f.name != key]
    if extras:
        columns.append(extra_fields(F.col("_rec.all"), record.fieldNames()).alias("extra_fields"))
    return parsed.select(*columns, *LOG_ORDER)


def _all_fields(envelope: str) -> Column:
    """The fields of each message's record, by name."""
    fields = T.MapType(T.StringType(), T.StringType())
    if envelope == "bare":
        return F.from_json(F.col("value").cast("string"), fields)
    return record_column(fields, envelope)


def replica_schema(record: T.StructType, key: str = "ID", extras: bool = True) -> T.StructType:
    """The columns that ``record_rows`` gives, without the log position."""
    fields = [T.StructField(f"{key}_numeric".lower(), T.LongType(), False)]
    fields += [T.StructField(f.name.lower(), f.dataType, True) for f in record if f.name != key]
    if extras:
        fields += T.StructType.fromDDL(f"extra_fields {EXTRA_FIELDS}").fields
    return T.StructType(fields)


def inferred_record(log: DataFrame, envelope: str, store: str) -> T.StructType:
    """The record that all messages of ``log`` share, inferred at the first call and kept in ``store`` for later ones."""
    spark = log.sparkSession
    try:
        found = spark.read.text(store).first()[0]
    except AnalysisException:
        document = infer_json_schema(log.select(F.col("value").cast("string")))
        record = document if envelope == "bare" else field_of(document, "payload")
        if not isinstance(record, T.StructType) or not record.fields:
            raise ValueError("no message of the log holds a record to infer fields from") from None
        found = record.json()
        spark.createDataFrame([(found,)], "value string").coalesce(1).write.text(store)
    return T.StructType.fromJson(json.loads(found))


def replicate_records(
    stream: DataFrame, target: str, checkpoint: str, record: T.StructType, key: str = "ID", envelope: str = "wrapped"
) -> Replicator:
    """Bring ``target`` up to date with ``stream``, keeping undeclared fields; resumes on the same checkpoint."""
    schema = replica_schema(record, key)
    sink = Replicator(
        target=target,
        prepare=lambda batch: record_rows(batch, record, key, envelope),
        keys=schema.fieldNames()[:1],
        schema=schema,
        identity=checkpoint,
    )
    run_until_caught_up(stream, sink, checkpoint)
    return sink


def replicate_evolving_schema(spark: SparkSession, tables: str, record: T.StructType | None = None) -> DataFrame:
    """Soft-delete replica of the change log that also keeps the fields which ``record`` doesn't declare."""
    work = run_folder(spark, "replicate_evolving_schema")
    stream = stream_log(spark, tables, "change_log.parquet")
    replicate_records(stream, f"{work}/customers", f"{work}/checkpoints/customers", record or record_schema())
    return keyed_table.read_keyed_table(spark, f"{work}/customers")


_DECLARED = ", ".join(f"'{name}'" for name in record_schema().fieldNames())

EVOLVING_REPLICA_SQL = f"""
SELECT {S.REPLICA_SELECT},
       list_transform(
         list_sort(list_filter(json_keys(v, '$.payload'), lambda field: field NOT IN ({_DECLARED}))),
         lambda field: {{'name': field, 'value': json_extract_string(v, '$.payload."' || field || '"')}}) AS extra_fields
FROM ({S.latest_by_key(S.flat_changes())})"""

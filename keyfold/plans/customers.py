"""The customer change log: table access and the shared parse-and-decode steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.keys import unsigned_key
from keyfold.functions.records import parse_changes, record_schema
from keyfold.sources.logs import read_log

# Soft-delete replica columns: decoded key, five business columns, four metadata fields.
REPLICA_COLUMNS = [
    "id_numeric", "first_name", "last_name", "email", "phone", "created_at",
    "__op", "__table", "__source_ts_ms", "__deleted",
]
# Source field of each replica column (the key is decoded from ID.value).
REPLICA_SOURCES = {
    "first_name": "FIRST_NAME", "last_name": "LAST_NAME", "email": "EMAIL", "phone": "PHONE",
    "created_at": "CREATED_AT", "__op": "__op", "__table": "__table",
    "__source_ts_ms": "__source_ts_ms", "__deleted": "__deleted",
}
BUSINESS = ["FIRST_NAME", "LAST_NAME", "EMAIL", "PHONE", "CREATED_AT"]
LOG_ORDER = ["offset", "partition"]
# Columns identifying a message, in display order.
POSITION = ["partition", "offset"]


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One input table of the ``tables`` folder."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def log_table(spark: SparkSession, tables: str, name: str = "change_log", spread: bool = True) -> DataFrame:
    """A change-log table of the ``tables`` folder."""
    return read_log(spark, f"{tables}/{name}.parquet", spread=spread)


def is_true(c: str | Column) -> Column:
    """NULL-safe test for the exact text ``true``."""
    c = F.col(c) if isinstance(c, str) else c
    return c.eqNullSafe(F.lit("true"))


def decoded_changes(log: DataFrame, envelope: str = "wrapped", keep=("partition", "offset")) -> DataFrame:
    """Parsed change records with ``id_numeric`` decoded from ``ID.value``."""
    parsed = parse_changes(log, record_schema(), envelope, keep=list(keep))
    return parsed.withColumn("id_numeric", unsigned_key(F.col("ID.value")))


def replica_rows(parsed: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Parsed records projected to the replica's lower-case columns."""
    cols = [F.col("id_numeric")] + [F.col(src).alias(dst) for dst, src in REPLICA_SOURCES.items()]
    kept = [F.col(c) for c in keep if c in parsed.columns]
    return parsed.select(*cols, *kept)


def distinct_messages(log: DataFrame, columns=("partition", "offset", "value")) -> DataFrame:
    """One row per ``(partition, offset)`` with only ``columns`` kept.

    The shuffle this needs is keyed by log position, which spreads evenly
    whatever the key distribution, and it also spreads the JSON parsing
    that follows over all tasks.
    """
    cols = list(dict.fromkeys(["partition", "offset", *columns]))
    return log.select(*cols).dropDuplicates(["partition", "offset"])


def distinct_changes(
    spark: SparkSession,
    tables: str,
    name: str = "change_log",
    envelope: str = "wrapped",
    extra=(),
    columns=None,
) -> DataFrame:
    """Parsed, key-decoded messages of a log, one row per ``(partition, offset)``.

    Messages are parsed where they are read, and only ``columns`` (default:
    all parsed fields) travel through the de-duplication shuffle, which is
    far narrower than the raw JSON.
    """
    log = log_table(spark, tables, name)
    parsed = decoded_changes(log.select("partition", "offset", "value", *extra), envelope,
                             keep=("partition", "offset", *extra))
    if columns is not None:
        parsed = parsed.select("partition", "offset", *dict.fromkeys([*extra, *columns]))
    return parsed.dropDuplicates(["partition", "offset"])


def utc_date_of_ms(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).try_cast("int"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

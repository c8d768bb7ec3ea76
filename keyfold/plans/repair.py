"""Repairs of data: fill in changes that a late start missed, erase deleted customers, undo a faulty release."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.keys import base64_bytes, unsigned_key
from keyfold.functions.records import parse_once, record_column, value_text
from keyfold.operators.latest import latest_per_key
from keyfold.plans import sql_common as S
from keyfold.plans.customers import decoded_changes, is_true, log_table, replica_rows, table
from keyfold.plans.replication import BUSINESS_SCHEMA, REPLICA_SCHEMA, business_rows, soft_delete_rows
from keyfold.session import run_folder
from keyfold.sinks import keyed_table
from keyfold.sources.batches import assign_batches, missed_messages
from keyfold.sources.logs import MESSAGE_ID, stream_log
from keyfold.streaming.replicator import Replicator, run_until_caught_up

logger = logging.getLogger(__name__)

BACKFILLED_SCHEMA = T.StructType([*BUSINESS_SCHEMA.fields, T.StructField("backfilled", T.BooleanType(), True)])


def fill_missed_changes(spark: SparkSession, target: str, log: DataFrame, ranges: DataFrame, checkpoint: str) -> bool:
    """Add to ``target`` what ``checkpoint`` never read of ``log``, where the table has no newer row.

    Returns whether the table changed; a second call changes nothing.
    """
    missed = business_rows(missed_messages(log, ranges, checkpoint)).withColumn("backfilled", F.lit(True))
    return keyed_table.backfill(spark, target, missed.filter(F.col("ID").isNotNull()))


def backfill_late_start(spark: SparkSession, tables: str, checkpoint: str = "replica_ignore_deletes") -> DataFrame:
    """The business table of a replication that started part-way, completed with the changes before and between.

    ``backfilled`` tells rows that came from messages the replication had not read.
    """
    ranges = table(spark, tables, "offset_ranges")
    work = run_folder(spark, "backfill_late_start")
    sink = Replicator(
        target=f"{work}/customers_current",
        accept=lambda batch: assign_batches(batch, ranges, checkpoint),
        prepare=lambda batch: business_rows(batch).withColumn("backfilled", F.lit(False)),
        keys=["ID"],
        schema=BACKFILLED_SCHEMA,
        identity=f"{work}/checkpoint",
    )
    run_until_caught_up(stream_log(spark, tables, "change_log.parquet"), sink, f"{work}/checkpoint")
    fill_missed_changes(spark, sink.target, log_table(spark, tables), ranges, checkpoint)
    return keyed_table.read_keyed_table(spark, sink.target)


def _digits(number: Column) -> Column:
    """Hexadecimal digits without leading zeros; none for zero."""
    return F.regexp_replace(F.hex(number), "^0+", "")


def customer_of_key(key: str = "key") -> Column:
    """The customer that a message key names, as hexadecimal digits of any length; null if it can't be decoded."""
    parsed = F.from_json(F.col(key).cast("string"), "ID struct<value: string>")
    return _digits(base64_bytes(parsed.ID.value))


def deleted_customers(log: DataFrame) -> DataFrame:
    """``customer`` for everyone whose last change at the source is a delete.

    The last change has the greatest source time, however late it arrived; of equals, the
    greatest offset, then partition. Messages without a source time are no changes.
    """
    change = T.StructType.fromDDL("__op string, __deleted string, __source_ts_ms bigint")
    parsed = parse_once(log, F.struct(customer_of_key().alias("customer"), record_column(change, "wrapped").alias("c")), ["partition", "offset"])
    changes = parsed.select("_rec.customer", "_rec.c.*", "partition", "offset").filter("customer is not null and __source_ts_ms is not null")
    last = latest_per_key(changes, ["customer"], ["__source_ts_ms", "offset", "partition"], ["__op", "__deleted"])
    return last.filter((F.col("__op") == "d") | (F.col("__deleted") == "true")).select("customer")


def erase_customers(spark: SparkSession, log: DataFrame, replica: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``log`` and ``replica`` without deleted customers, as ``change_log.parquet`` and ``customer_replica.parquet``.

    All messages of a deleted customer go, tombstones and broken ones too. Repeated copies of a
    message are stored once. The list of customers is written first, so that Spark knows its
    size: it is broadcast if it is small, and else busy customers' messages are split over tasks.
    """
    deleted_customers(log).write.parquet(f"{folder}/deleted")
    deleted = spark.read.schema("customer string").parquet(f"{folder}/deleted")
    kept = log.withColumn("customer", customer_of_key()).join(deleted, "customer", "left_anti")
    kept.select(*log.columns).dropDuplicates(MESSAGE_ID).write.parquet(f"{folder}/change_log.parquet")
    owner = F.when(F.col("id_numeric") >= 0, _digits(F.col("id_numeric")))
    rest = replica.withColumn("customer", owner).join(deleted, "customer", "left_anti")
    rest.select(*replica.columns).write.parquet(f"{folder}/customer_replica.parquet")
    read = lambda name, like: spark.read.schema(like.schema).parquet(f"{folder}/{name}.parquet")
    return read("change_log", log), read("customer_replica", replica)


def purge_deleted_customers(spark: SparkSession, tables: str) -> DataFrame:
    """The change log without customers deleted at the source; the replica is rewritten, too."""
    log, replica = log_table(spark, tables), table(spark, tables, "customer_replica")
    return erase_customers(spark, log, replica, run_folder(spark, "purge_deleted_customers"))[0]


BUSINESS_COLUMNS = ["first_name", "last_name", "email", "phone", "created_at"]


def repairs_for_period(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """What to put back for each customer to undo the changes the source made from ``start`` until before ``end``.

    ``action`` is ``insert`` for a customer that the period removed, ``delete`` for one that it
    brought, and ``update`` for one whose business columns it changed; these columns hold the
    values from before the period. ``changed_since`` warns of later changes, which a repair would
    overwrite. Changes are ordered by source time, so late arrivals count where they belong. Each
    customer is reduced to two states within the tasks that read the log.
    """
    rows = replica_rows(decoded_changes(log, keep=["offset", "partition"]), keep=["offset", "partition"])
    changes = rows.filter("id_numeric is not null and __source_ts_ms is not null")
    begin, until = (F.lit(round(t.timestamp() * 1000)) for t in (start, end))
    at = F.col("__source_ts_ms")
    state = F.struct(F.struct(*BUSINESS_COLUMNS).alias("customer"), "__deleted")
    last = lambda when: F.max_by(state, F.when(when, F.struct("__source_ts_ms", "offset", "partition")))
    ends = changes.groupBy("id_numeric").agg(
        last(at < begin).alias("old"),
        last((at >= begin) & (at < until)).alias("bad"),
        F.max((at >= begin) & (at < until)).alias("touched"),
        F.max(at >= until).alias("changed_since"),
    )
    gone = lambda name: F.col(name).isNull() | is_true(f"{name}.__deleted")
    differs = ~F.col("old.customer").eqNullSafe(F.col("bad.customer"))
    action = (
        F.when(gone("old") & ~gone("bad"), "delete")
        .when(~gone("old") & gone("bad"), "insert")
        .when(~gone("old") & ~gone("bad") & differs, "update")
    )
    found = ends.filter("touched").withColumn("action", action).filter("action is not null")
    before = [F.when(F.col("action") != "delete", F.col(f"old.customer.{c}")).alias(c) for c in BUSINESS_COLUMNS]
    return found.select("id_numeric", "action", *before, "changed_since")


def undo_faulty_changes(
    spark: SparkSession,
    tables: str,
    start: datetime = datetime(2026, 2, 10, tzinfo=UTC),
    end: datetime = datetime(2026, 2, 11, tzinfo=UTC),
) -> DataFrame:
    """Per customer, what restores the state before a faulty release that was live from ``start`` to ``end``."""
    return repairs_for_period(log_table(spark, tables), start, end)


RECOVERED_SCHEMA = T.StructType([*REPLICA_SCHEMA.fields, T.StructField("recovered", T.BooleanType(), True)])


def changes_without_key(log: DataFrame) -> DataFrame:
    """Replica rows of changes whose record has no readable key, with the key that the message itself names.

    ``id_numeric`` is null where that one can't be read either. Messages that are broken JSON or have
    an empty payload are no changes.
    """
    text = value_text("value")
    is_change = F.try_parse_json(text).isNotNull() & (F.size(F.json_object_keys(F.get_json_object(text, "$.payload"))) > 0)
    named = unsigned_key(base64_bytes(F.from_json(F.col("key").cast("string"), "ID struct<value: string>").ID.value))
    keep = ["partition", "offset", "key", "value"]
    lost = replica_rows(decoded_changes(log, keep=keep), keep=keep).filter(F.col("id_numeric").isNull()).filter(is_change)
    return lost.withColumn("id_numeric", named).drop("key", "value").dropDuplicates(["partition", "offset"])


def recover_changes(spark: SparkSession, target: str, log: DataFrame, folder: str) -> int:
    """Add changes without a readable key to ``target`` where it has no newer row; returns how many stay lost."""
    found = changes_without_key(log)
    found.write.parquet(f"{folder}/without_key")
    lost = spark.read.schema(found.schema).parquet(f"{folder}/without_key")
    keyed_table.backfill(spark, target, lost.filter("id_numeric is not null").withColumn("recovered", F.lit(True)))
    return lost.filter("id_numeric is null").count()


def recover_unreadable_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Customers whose current row is one that replication had dropped for its unreadable key.

    The log is replicated as usual, then the dropped changes are added under the key of their message.
    """
    work = run_folder(spark, "recover_unreadable_keys")
    sink = Replicator(
        target=f"{work}/customers",
        prepare=lambda batch: soft_delete_rows(batch).withColumn("recovered", F.lit(False)),
        keys=["id_numeric"],
        schema=RECOVERED_SCHEMA,
        identity=f"{work}/checkpoint",
    )
    run_until_caught_up(stream_log(spark, tables, "change_log.parquet"), sink, f"{work}/checkpoint")
    still_lost = recover_changes(spark, sink.target, log_table(spark, tables), work)
    logger.warning("%d changes have no readable key in the message either and stay lost", still_lost)
    return keyed_table.read_keyed_table(spark, sink.target).filter("recovered").drop("recovered")


BACKFILLED_SQL = f"""
SELECT id_numeric AS "ID", first_name AS "FIRST_NAME", last_name AS "LAST_NAME", email AS "EMAIL", phone AS "PHONE",
       created_at AS "CREATED_AT", NOT was_read AS backfilled
FROM ({S.latest_by_key(f'''
  SELECT c.*, EXISTS (SELECT 1 FROM offset_ranges r WHERE r.checkpoint = 'replica_ignore_deletes'
                        AND r."partition" = c.part AND c.off >= r.start_offset AND c.off < r.end_offset) AS was_read
  FROM ({S.flat_changes()}) c WHERE deleted <> 'true' ''')})"""

_KEY_BYTES = S.id_bytes("CAST(decode(k) AS JSON)", "$")

PURGED_LOG_SQL = f"""
WITH changes AS (
  SELECT *, regexp_replace(hex({_KEY_BYTES}), '^0+', '') AS customer FROM ({S.flat_changes()})),
deleted AS (
  SELECT customer FROM (
    SELECT * FROM changes WHERE customer IS NOT NULL AND source_ts_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY source_ts_ms DESC, off DESC, part DESC) = 1)
  WHERE op = 'd' OR deleted = 'true')
SELECT DISTINCT ON ("partition", "offset") l.* FROM change_log l JOIN changes c ON c.part = l."partition" AND c.off = l."offset"
WHERE c.customer IS NULL OR c.customer NOT IN (SELECT customer FROM deleted)"""


_BY_SOURCE_TIME = "source_ts_ms DESC, off DESC, part DESC"
_FAULTY = "source_ts_ms >= epoch_ms(TIMESTAMP '2026-02-10') AND source_ts_ms < epoch_ms(TIMESTAMP '2026-02-11')"

UNDONE_SQL = f"""
WITH changes AS (SELECT * FROM ({S.flat_changes()}) WHERE id_numeric IS NOT NULL AND source_ts_ms IS NOT NULL),
old AS ({S.latest_by_key("SELECT * FROM changes WHERE source_ts_ms < epoch_ms(TIMESTAMP '2026-02-10')", _BY_SOURCE_TIME)}),
bad AS ({S.latest_by_key(f"SELECT * FROM changes WHERE {_FAULTY}", _BY_SOURCE_TIME)}),
live AS (SELECT * FROM old WHERE deleted IS DISTINCT FROM 'true'),
compared AS (
  SELECT bad.id_numeric, live.id_numeric IS NULL AS was_gone, bad.deleted IS NOT DISTINCT FROM 'true' AS is_gone,
         (live.first_name, live.last_name, live.email, live.phone, live.created_at)
           IS DISTINCT FROM (bad.first_name, bad.last_name, bad.email, bad.phone, bad.created_at) AS differs,
         live.first_name, live.last_name, live.email, live.phone, live.created_at
  FROM bad LEFT JOIN live ON live.id_numeric = bad.id_numeric)
SELECT id_numeric, CASE WHEN was_gone THEN 'delete' WHEN is_gone THEN 'insert' ELSE 'update' END AS action,
       first_name, last_name, email, phone, created_at,
       id_numeric IN (SELECT id_numeric FROM changes WHERE source_ts_ms >= epoch_ms(TIMESTAMP '2026-02-11')) AS changed_since
FROM compared WHERE was_gone <> is_gone OR (NOT was_gone AND NOT is_gone AND differs)"""

_NAMED_KEYS = f"""
SELECT * REPLACE (coalesce(id_numeric, CASE WHEN json_type(v, '$.payload') = 'OBJECT' AND len(json_keys(v, '$.payload')) > 0
                                            THEN {S.unsigned_key(_KEY_BYTES)} END) AS id_numeric),
       id_numeric IS NULL AS recovered
FROM ({S.flat_changes()})"""

RECOVERED_SQL = f"SELECT {S.REPLICA_SELECT} FROM ({S.latest_by_key(_NAMED_KEYS)}) WHERE recovered"

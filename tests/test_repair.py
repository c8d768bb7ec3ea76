"""Steps of the repair jobs that their results alone don't show."""

import base64
import json
import os
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from keyfold.plans import repair, snapshots
from keyfold.plans.customers import log_table, table
from keyfold.plans.replication import business_rows
from keyfold.sinks import keyed_table
from keyfold.sources.batches import assign_batches, missed_messages

CHECKPOINT = "replica_ignore_deletes"


def _rows(df):
    return sorted(map(str, df.collect()))


def test_missed_and_read_messages_make_up_the_log(spark, tables):
    log, ranges = log_table(spark, tables), table(spark, tables, "offset_ranges")
    read, missed = assign_batches(log, ranges, CHECKPOINT).drop("batch_id"), missed_messages(log, ranges, CHECKPOINT)
    assert read.count() > 0 and missed.count() > 0
    assert _rows(read.select(*log.columns).union(missed.select(*log.columns))) == _rows(log)


def test_filling_twice_changes_nothing(spark, tables, scratch):
    log, ranges = log_table(spark, tables), table(spark, tables, "offset_ranges")
    target = f"{scratch}/customers"
    keyed_table.create_keyed_table(spark, target, repair.BACKFILLED_SCHEMA, ["ID"], 3)
    read = business_rows(assign_batches(log, ranges, CHECKPOINT)).withColumn("backfilled", F.lit(False))
    keyed_table.upsert_batch(spark, read.filter("ID is not null"), target, 1)
    started_late = keyed_table.read_keyed_table(spark, target).count()
    assert repair.fill_missed_changes(spark, target, log, ranges, CHECKPOINT)
    filled, described = _rows(keyed_table.read_keyed_table(spark, target)), keyed_table.table_meta(spark, target)
    assert len(filled) > started_late
    assert not repair.fill_missed_changes(spark, target, log, ranges, CHECKPOINT)
    assert _rows(keyed_table.read_keyed_table(spark, target)) == filled
    assert keyed_table.table_meta(spark, target) == described


def test_no_data_of_deleted_customers_remains(spark, tables, scratch):
    log, replica = log_table(spark, tables), table(spark, tables, "customer_replica")
    deleted = {r[0] for r in repair.deleted_customers(log).collect()}
    kept_log, kept_replica = repair.erase_customers(spark, log, replica, scratch)
    assert deleted and not deleted & {r[0] for r in kept_log.select(repair.customer_of_key()).distinct().collect()}
    ids = {r.id_numeric for r in replica.collect()}
    expected = {i for i in ids if f"{i:X}".lstrip("0") not in deleted}
    assert expected < ids
    assert {r.id_numeric for r in kept_replica.collect()} == expected
    assert spark.read.parquet(f"{scratch}/customer_replica.parquet").count() == len(expected)


def test_snapshots_are_stored_by_day_and_keep_quiet_customers(spark, tables, scratch):
    found = snapshots.write_daily_snapshots(spark, log_table(spark, tables), scratch)
    days = {str(r[0]) for r in found.select("snapshot_date").distinct().collect()}
    assert {d.split("=")[1] for d in os.listdir(f"{scratch}/snapshots") if "=" in d} == days and len(days) > 20
    quiet = spark.read.parquet(f"{scratch}/states_by_day").groupBy("id_numeric").count().filter("count = 1")
    assert found.join(quiet, "id_numeric").groupBy("id_numeric").count().agg(F.max("count")).first()[0] > 20


def test_empty_log(spark, tables, scratch):
    none = log_table(spark, tables).filter("false")
    assert snapshots.write_daily_snapshots(spark, none, f"{scratch}/a").count() == 0
    assert repair.erase_customers(spark, none, table(spark, tables, "customer_replica").limit(2), f"{scratch}/b")[1].count() == 2


def test_repairs_restore_the_state_before_the_period(spark):
    """Made-up customers, each with a state before, in and after the faulty day."""
    day = 86_400_000
    start = datetime(2026, 2, 10, tzinfo=UTC)
    at = lambda d: round(start.timestamp() * 1000) + d * day
    changes = [
        (1, -1, "Ann", "false"), (1, 0, "Anna", "false"), (1, 2, "Anne", "false"),
        (2, -1, "Bob", None), (2, 0, "Bob", "true"),
        (3, 0, "Cid", "false"),
        (4, -1, "Dee", "false"), (4, 0, "Dee", "false"),
        (5, -1, "Eve", "true"), (5, 0, "Eve", "true"),
        (6, -1, "Fay", "false"), (6, 1, "Faye", "false"),
    ]
    payload = lambda key, d, name, deleted: {
        "ID": {"scale": 0, "value": base64.b64encode(bytes([key])).decode()}, "FIRST_NAME": name, "__source_ts_ms": at(d), "__deleted": deleted,
    }
    rows = [(0, i, bytearray(json.dumps({"payload": payload(*c)}).encode())) for i, c in enumerate(changes)]
    log = spark.createDataFrame(rows, "partition int, offset long, value binary")
    found = repair.repairs_for_period(log, start, start + timedelta(days=1)).orderBy("id_numeric").collect()
    assert [(r.id_numeric, r.action, r.first_name, r.changed_since) for r in found] == [
        (1, "update", "Ann", True),
        (2, "insert", "Bob", False),
        (3, "delete", None, False),
    ]

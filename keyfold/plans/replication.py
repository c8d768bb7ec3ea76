"""Replication jobs: keep a keyed customer table current from a change log.

The streaming jobs run a real Structured Streaming query (file source over
the log export, ``foreachBatch`` upserts into a keyed Parquet table, one
checkpoint per target) until they have caught up, then return the table.
The same :class:`~keyfold.streaming.replicator.Replicator` runs unchanged
against a Kafka source (:func:`keyfold.sources.logs.kafka_log`) on a cluster.

Jobs defined over the micro-batches of a past run use the offset ranges that
run recorded (table ``offset_ranges``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.keys import register_sql_decoder
from keyfold.functions.records import parse_changes, record_schema
from keyfold.operators.latest import latest_per_key
from keyfold.plans import sql_common as S
from keyfold.plans.customers import (
    BUSINESS,
    LOG_ORDER,
    REPLICA_COLUMNS,
    REPLICA_SOURCES,
    decoded_changes,
    is_true,
    log_table,
    replica_rows,
    table,
)
from keyfold.session import run_folder
from keyfold.sinks import keyed_table
from keyfold.sources.batches import assign_batches, batch_ids
from keyfold.sources.logs import stream_log
from keyfold.streaming.replay import replay_recorded_batches, stream_recorded_batches
from keyfold.streaming.replicator import Replicator, run_until_caught_up

log = logging.getLogger("keyfold.replication")

REPLICA_SCHEMA = T.StructType(
    [
        T.StructField("id_numeric", T.LongType(), False),
        T.StructField("first_name", T.StringType(), True),
        T.StructField("last_name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("phone", T.StringType(), True),
        T.StructField("created_at", T.LongType(), True),
        T.StructField("__op", T.StringType(), True),
        T.StructField("__table", T.StringType(), True),
        T.StructField("__source_ts_ms", T.LongType(), True),
        T.StructField("__deleted", T.StringType(), True),
    ]
)

# Six-column business table: key renamed to ID, no change metadata.
BUSINESS_SCHEMA = T.StructType(
    [T.StructField("ID", T.LongType(), False)]
    + [T.StructField(n, T.LongType() if n == "CREATED_AT" else T.StringType(), True) for n in BUSINESS]
)


# ---------------------------------------------------------------- row steps


def soft_delete_rows(log: DataFrame) -> DataFrame:
    """Replica rows of each message (wrapped envelope), with their log position."""
    return replica_rows(decoded_changes(log))


def soft_delete_replica(log: DataFrame) -> DataFrame:
    """Latest record per decoded key; deleted keys stay with their flags.

    Latest is the greatest ``(offset, partition)``.  Repeated copies of a
    message are identical, so they need no separate de-duplication here.
    """
    rows = soft_delete_rows(log).filter(F.col("id_numeric").isNotNull())
    return latest_per_key(rows, ["id_numeric"], LOG_ORDER, REPLICA_COLUMNS[1:])


def business_rows(log: DataFrame, envelope: str = "wrapped") -> DataFrame:
    """Non-delete records as six business columns (``ID`` = decoded key).

    A record is kept when ``__deleted`` is present and not exactly ``true``:
    a NULL flag is dropped, other spellings such as ``TRUE`` are kept.
    """
    parsed = decoded_changes(log, envelope).filter(F.col("__deleted") != F.lit("true"))
    return parsed.select(F.col("id_numeric").alias("ID"), *BUSINESS, *LOG_ORDER)


def by_op_rows(log: DataFrame, decoder: str = "decode_key", envelope: str = "bare") -> DataFrame:
    """Records with op ``c``, ``u`` or ``r``, keyed by the SQL decoder ``decoder``."""
    parsed = parse_changes(log, record_schema(), envelope, keep=LOG_ORDER)
    kept = parsed.filter(F.col("__op").isin("c", "u", "r"))
    return kept.selectExpr(
        f"{decoder}(ID.value) AS id_numeric",
        *[f"{src} AS {dst}" for dst, src in REPLICA_SOURCES.items()],
        *LOG_ORDER,
    )


def hard_delete_rows(log: DataFrame) -> DataFrame:
    """Rows of six columns for the keyed table; a delete marks its key as removed and carries no values.

    A delete is a record with op ``d`` or ``__deleted`` exactly ``true``.
    """
    rows = soft_delete_rows(log)
    removed = F.col("__op").eqNullSafe(F.lit("d")) | is_true("__deleted")
    values = [F.when(~removed, F.col(c)).alias(c) for c in REPLICA_COLUMNS[1:6]]
    return rows.select("id_numeric", *values, removed.alias(keyed_table.REMOVED_COL), *LOG_ORDER)


def source_time_replica(log: DataFrame) -> DataFrame:
    """Latest record per key by source commit time, then log position.

    A NULL source time ranks below every time, so late deliveries of older
    changes cannot overwrite newer ones.
    """
    rows = soft_delete_rows(log).filter(F.col("id_numeric").isNotNull())
    return latest_per_key(rows, ["id_numeric"], ["__source_ts_ms", *LOG_ORDER], REPLICA_COLUMNS[1:])


# ------------------------------------------------------------ streaming jobs


def replicate_log_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> Replicator:
    """Stream the wrapped change-log files in folder ``source`` into ``target``.

    Runs until every available file is processed; rerunning with the same
    ``checkpoint`` continues where the last run stopped.
    """
    sink = Replicator(
        target=target,
        prepare=soft_delete_rows,
        keys=["id_numeric"],
        schema=REPLICA_SCHEMA,
        identity=checkpoint,
    )
    run_until_caught_up(stream_log(spark, source, file_glob, max_files_per_trigger), sink, checkpoint)
    return sink


def replicate_soft_delete(spark: SparkSession, tables: str) -> DataFrame:
    """Flagship: replay the wrapped change log from the start into the soft-delete table."""
    work = run_folder(spark, "replicate_soft_delete")
    target, checkpoint = f"{work}/customers", f"{work}/checkpoints/customers"
    replicate_log_stream(spark, tables, target, checkpoint, file_glob="change_log.parquet")
    return keyed_table.read_keyed_table(spark, target)


def replicate_ignore_deletes(
    spark: SparkSession, tables: str, checkpoint_name: str = "replica_ignore_deletes"
) -> DataFrame:
    """Replicate changes read after the first start, skipping deletes, into six columns.

    The query started part-way into the log; the offsets it consumed are the
    ranges it recorded, so each micro-batch keeps only messages inside them.
    A deleted key keeps its previous values.
    """
    ranges = table(spark, tables, "offset_ranges")
    work = run_folder(spark, "replicate_ignore_deletes")
    sink = Replicator(
        target=f"{work}/customers_current",
        accept=lambda batch: assign_batches(batch, ranges, checkpoint_name),
        prepare=business_rows,
        keys=["ID"],
        schema=BUSINESS_SCHEMA,
        identity=f"{work}/checkpoints/customers_current",
    )
    stream = stream_log(spark, tables, "change_log.parquet")
    run_until_caught_up(stream, sink, f"{work}/checkpoints/customers_current")
    for r in sink.reports:
        log.info("batch %s: received %s, to write %s", r.batch_id, r.received, r.written)
    return keyed_table.read_keyed_table(spark, sink.target)


def replicate_by_op(spark: SparkSession, tables: str, checkpoint_name: str = "replica_by_op") -> DataFrame:
    """Replicate bare records read after the first start, keeping ops c, u and r.

    The key decoder is registered as a SQL function and used by name.
    """
    ranges = table(spark, tables, "offset_ranges")
    decoder = register_sql_decoder(spark, "decode_key")
    work = run_folder(spark, "replicate_by_op")
    sink = Replicator(
        target=f"{work}/customers",
        accept=lambda batch: assign_batches(batch, ranges, checkpoint_name),
        prepare=lambda batch: by_op_rows(batch, decoder),
        keys=["id_numeric"],
        schema=REPLICA_SCHEMA,
        identity=f"{work}/checkpoints/customers",
    )
    run_until_caught_up(stream_log(spark, tables, "bare_log.parquet"), sink, f"{work}/checkpoints/customers")
    return keyed_table.read_keyed_table(spark, sink.target)


# ------------------------------------------------------- batch-defined jobs


def soft_delete_replica_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The soft-delete replica of the whole change log as one batch query."""
    return soft_delete_replica(log_table(spark, tables))


def live_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Soft-delete replica without keys whose latest record is flagged ``true``."""
    replica = soft_delete_replica(log_table(spark, tables))
    return replica.filter(~is_true("__deleted"))


def deleted_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Keys whose current record is flagged deleted, with where and when it arrived."""
    rows = soft_delete_rows(log_table(spark, tables)).filter(F.col("id_numeric").isNotNull())
    latest = latest_per_key(rows, ["id_numeric"], LOG_ORDER, ["partition", "offset", "__source_ts_ms", "__deleted"])
    return latest.filter(is_true("__deleted")).select(
        "id_numeric", "partition", "offset", F.col("__source_ts_ms").alias("deleted_ts_ms")
    )


def replicate_hard_delete(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the log into a table from which a delete removes the key; a later insert brings it back."""
    work = run_folder(spark, "replicate_hard_delete")
    checkpoint = f"{work}/checkpoints/customers"
    sink = Replicator(
        target=f"{work}/customers",
        prepare=hard_delete_rows,
        keys=["id_numeric"],
        schema=T.StructType(REPLICA_SCHEMA.fields[:6]),
        identity=checkpoint,
    )
    run_until_caught_up(stream_log(spark, tables, "change_log.parquet"), sink, checkpoint)
    return keyed_table.read_keyed_table(spark, sink.target)


def replicate_by_source_time(spark: SparkSession, tables: str) -> DataFrame:
    """Soft-delete replica ordered by source commit time instead of arrival."""
    return source_time_replica(log_table(spark, tables))


def merge_log_into_replica(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the whole change log into the existing ``customer_replica`` table.

    The existing rows have no log position, so log rows always win over them.
    Both are aggregated together, written once as a keyed table and read back.
    """
    work = run_folder(spark, "merge_log_into_replica")
    target = f"{work}/customers"
    keyed_table.create_keyed_table(spark, target, REPLICA_SCHEMA, ["id_numeric"], 3, write_empty=False)
    existing = table(spark, tables, "customer_replica").select(
        *REPLICA_COLUMNS, F.lit(None).cast("bigint").alias("offset"), F.lit(None).cast("int").alias("partition")
    )
    rows = soft_delete_rows(log_table(spark, tables)).filter(F.col("id_numeric").isNotNull())
    keyed_table.upsert_batch(spark, existing.unionByName(rows), target, 1)
    return keyed_table.read_keyed_table(spark, target)


def _nth_batch(ranges: DataFrame, checkpoint: str, n: int):
    """Scalar subquery: the ``n``-th smallest batch id of a checkpoint."""
    ids = batch_ids(ranges, checkpoint)
    return ids.orderBy("batch_id").limit(n).agg(F.max("batch_id")).scalar()


def replica_as_of_batch(
    spark: SparkSession, tables: str, checkpoint: str = "replica_soft_delete", batch: int | None = None
) -> DataFrame:
    """The soft-delete table as it stood after micro-batch ``batch`` of a past run.

    Default ``batch``: the run's second batch.
    """
    ranges = table(spark, tables, "offset_ranges")
    upto = F.lit(batch) if batch is not None else _nth_batch(ranges, checkpoint, 2)
    tagged = assign_batches(log_table(spark, tables), ranges, checkpoint)
    return soft_delete_replica(tagged.filter(F.col("batch_id") <= upto))


def _replay_into_table(
    spark: SparkSession, tables: str, checkpoint: str, work: str, **replicator_options
) -> Replicator:
    ranges = table(spark, tables, "offset_ranges")
    sink = Replicator(
        target=f"{work}/customers",
        prepare=soft_delete_rows,
        keys=["id_numeric"],
        schema=REPLICA_SCHEMA,
        identity=checkpoint,
        **replicator_options,
    )
    keyed_table.ensure_table(spark, sink.target, REPLICA_SCHEMA, ["id_numeric"], 3, identity=checkpoint)
    replay_recorded_batches(
        spark, log_table(spark, tables, "change_log"), ranges, checkpoint, f"{work}/staged", sink
    )
    return sink


def compact_replica(spark: SparkSession, tables: str, checkpoint: str = "replica_soft_delete") -> DataFrame:
    """Compact a replica stored as one write per micro-batch into one current table.

    The run's batches are replayed into a keyed table (one write each), which
    is then compacted into a new location that keeps the checkpoint identity.
    """
    work = run_folder(spark, "compact_replica")
    sink = _replay_into_table(spark, tables, checkpoint, work)
    keyed_table.compact(spark, sink.target, f"{work}/customers_compacted")
    return keyed_table.read_keyed_table(spark, f"{work}/customers_compacted")


def replicate_with_compaction(
    spark: SparkSession, tables: str, checkpoint: str = "replica_soft_delete", every: int = 2
) -> DataFrame:
    """Soft-delete replication that compacts its table in place every ``every`` batches.

    The run's batches are replayed through the flagship replicator; every
    ``every``-th batch folds the writes so far into a new base of the table,
    and reads combine the newest base with the writes after it.
    """
    work = run_folder(spark, "replicate_with_compaction")
    sink = _replay_into_table(spark, tables, checkpoint, work, compact_every=every)
    return keyed_table.read_keyed_table(spark, sink.target)


def _stream_batches_into_table(
    spark: SparkSession, tables: str, checkpoint: str, work: str, **replicator_options
) -> Replicator:
    """Run the recorded batches as a stream with a checkpoint of its own, into the table ``<work>/customers``."""
    sink = Replicator(
        target=f"{work}/customers",
        prepare=soft_delete_rows,
        keys=["id_numeric"],
        schema=REPLICA_SCHEMA,
        identity=f"{work}/checkpoint",
        **replicator_options,
    )
    ranges = table(spark, tables, "offset_ranges")
    stream_recorded_batches(spark, log_table(spark, tables), ranges, checkpoint, work, sink, f"{work}/checkpoint")
    return sink


def continue_on_error(
    spark: SparkSession, tables: str, checkpoint: str = "replica_soft_delete", failing_batch: int | None = None
) -> DataFrame:
    """Soft-delete replication that logs a failed batch write, commits the batch and goes on.

    The write of ``failing_batch`` (default: the run's third batch) fails;
    the replicator logs it, records the lost batch and its row count, and the
    remaining batches are applied. A restart does not bring the lost batch back.
    """
    ids = [r[0] for r in batch_ids(table(spark, tables, "offset_ranges"), checkpoint).orderBy("batch_id").collect()]
    number = ids.index(failing_batch) if failing_batch is not None else 2
    work = run_folder(spark, "continue_on_error")
    sink = _stream_batches_into_table(spark, tables, checkpoint, work, on_error="continue", fail_batches=[number])
    for r in sink.reports:
        if r.status == "lost":
            log.warning("lost batch %s with %s rows", ids[r.batch_id], r.received)
    return keyed_table.read_keyed_table(spark, sink.target)


def target_layout(spark: SparkSession, tables: str, table_name: str) -> list[tuple[str, str]]:
    """``(column, type)`` pairs of a declared target layout (one row per column)."""
    rows = (
        table(spark, tables, "target_schemas")
        .filter(F.col("table_name") == F.lit(table_name))
        .select("column_name", "data_type")
        .collect()
    )
    return [(r[0], r[1]) for r in rows]


def replicate_guarded(
    spark: SparkSession,
    tables: str,
    target_table: str = "crm.customers_replica",
    checkpoint: str = "replica_ignore_deletes",
) -> DataFrame:
    """Replicate into a declared target, stopping at the first batch whose columns differ.

    Fails at start when the log has no message to sample.  Each non-empty
    batch's ``(name, type)`` set is compared with the target's before the
    write. A mismatch raises an error that lists both sides: the query ends, the
    batch stays uncommitted and comes back after a restart, and the table keeps
    the batches written before it. So it is with a failed write.
    """
    from keyfold.plans.schemas import sample_messages_frame

    if sample_messages_frame(log_table(spark, tables, "change_log", spread=False), 1).isEmpty():
        raise RuntimeError("the change log holds no message to sample")
    expected = target_layout(spark, tables, target_table)
    work = run_folder(spark, "replicate_guarded")
    sink = _stream_batches_into_table(spark, tables, checkpoint, work, expected_columns=expected)
    return keyed_table.read_keyed_table(spark, sink.target)


def upsert_whole_log(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the whole change log as one batch into a new keyed table and read it back."""
    target = f"{run_folder(spark, 'upsert_batch')}/customers"
    keyed_table.create_keyed_table(spark, target, REPLICA_SCHEMA, ["id_numeric"], 3, write_empty=False)
    rows = soft_delete_rows(log_table(spark, tables)).filter(F.col("id_numeric").isNotNull())
    keyed_table.upsert_batch(spark, rows, target, 1)
    return keyed_table.read_keyed_table(spark, target)


def resume_after_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Run the flagship stream, stop, and start it again on the same checkpoint.

    The second run finds every offset committed and writes nothing, so the
    table is unchanged: a restart neither loses nor repeats work.
    """
    work = run_folder(spark, "checkpoint_resume")
    target, checkpoint = f"{work}/customers", f"{work}/checkpoints/customers"
    replicate_log_stream(spark, tables, target, checkpoint, file_glob="change_log.parquet")
    second = replicate_log_stream(spark, tables, target, checkpoint, file_glob="change_log.parquet")
    if any(r.status == "written" for r in second.reports):
        raise RuntimeError("a restarted query wrote batches that were already committed")
    return keyed_table.read_keyed_table(spark, target)


def fail_and_replay(spark: SparkSession, tables: str) -> DataFrame:
    """A batch write fails, the query stops uncommitted, and a restart replays it.

    The first run injects a failure into the write of batch 0; the error is
    logged and re-raised, so the batch is not committed.  The restart on the
    same checkpoint receives the same batch again and completes the table.
    """
    from pyspark.errors import StreamingQueryException

    work = run_folder(spark, "fail_and_replay")
    target, checkpoint = f"{work}/customers", f"{work}/checkpoints/customers"
    first = Replicator(
        target=target, prepare=soft_delete_rows, keys=["id_numeric"], schema=REPLICA_SCHEMA,
        identity=checkpoint, fail_batches=[0],
    )
    try:
        run_until_caught_up(stream_log(spark, tables, "change_log.parquet"), first, checkpoint)
    except StreamingQueryException as failure:
        log.warning("first run stopped: %s", str(failure).splitlines()[0])
    else:
        raise RuntimeError("the injected failure did not stop the query")
    replicate_log_stream(spark, tables, target, checkpoint, file_glob="change_log.parquet")
    return keyed_table.read_keyed_table(spark, target)


def changed_rows_last_batch(spark: SparkSession, tables: str, checkpoint: str = "replica_soft_delete") -> DataFrame:
    """Current replica rows of the keys the latest micro-batch of a run changed.

    This is the feed a downstream consumer refreshes from after each batch:
    the keys come from the batch's messages, and their rows are looked up in
    the keyed table built by the flagship stream, reading only the hash
    buckets that hold them.
    """
    work = run_folder(spark, "changed_rows_last_batch")
    target, ck = f"{work}/customers", f"{work}/checkpoints/customers"
    replicate_log_stream(spark, tables, target, ck, file_glob="change_log.parquet")
    ranges = table(spark, tables, "offset_ranges")
    last = batch_ids(ranges, checkpoint).agg(F.max("batch_id")).scalar()
    tagged = assign_batches(log_table(spark, tables), ranges, checkpoint).filter(F.col("batch_id") == last)
    keys = soft_delete_rows(tagged).filter(F.col("id_numeric").isNotNull()).select("id_numeric")
    return keyed_table.lookup(spark, target, keys)


def changed_rows_since_batch(
    spark: SparkSession, tables: str, batch: int | None = None, checkpoint: str = "replica_soft_delete"
) -> DataFrame:
    """Export the current rows of all keys that changed after micro-batch ``batch`` (default: the run's second).

    Deleted keys are exported too, with their flag. Only what the run has read counts. One
    aggregation finds each key's latest row together with the last batch that touched it.
    """
    ranges = table(spark, tables, "offset_ranges")
    after = F.lit(batch) if batch is not None else _nth_batch(ranges, checkpoint, 2)
    tagged = assign_batches(log_table(spark, tables), ranges, checkpoint)
    rows = replica_rows(decoded_changes(tagged, keep=[*LOG_ORDER, "batch_id"]), keep=[*LOG_ORDER, "batch_id"])
    values = F.max_by(F.struct(*REPLICA_COLUMNS[1:]), F.struct(*LOG_ORDER)).alias("row")
    latest = rows.filter(F.col("id_numeric").isNotNull()).groupBy("id_numeric").agg(values, F.max("batch_id").alias("last"))
    export = f"{run_folder(spark, 'changed_rows_since_batch')}/changed_customers"
    latest.filter(F.col("last") > after).select("id_numeric", "row.*").write.parquet(export)
    return spark.read.parquet(export)


# ------------------------------------------------ expected results as DuckDB SQL
# DuckDB statements of what the jobs above return, over the raw tables.

SOFT_DELETE_REPLICA_SQL = f"SELECT {S.REPLICA_SELECT} FROM ({S.latest_by_key(S.flat_changes())})"

LIVE_CUSTOMERS_SQL = f"""
SELECT {S.REPLICA_SELECT} FROM ({S.latest_by_key(S.flat_changes())})
WHERE deleted IS DISTINCT FROM 'true'"""

DELETED_KEYS_SQL = f"""
SELECT id_numeric, part AS "partition", off AS "offset", source_ts_ms AS deleted_ts_ms
FROM ({S.latest_by_key(S.flat_changes())}) WHERE deleted = 'true'"""

HARD_DELETE_REPLICA_SQL = f"""
SELECT id_numeric, first_name, last_name, email, phone, created_at
FROM ({S.latest_by_key(S.flat_changes())})
WHERE op IS DISTINCT FROM 'd' AND deleted IS DISTINCT FROM 'true'"""

SOURCE_TIME_REPLICA_SQL = f"""
SELECT {S.REPLICA_SELECT}
FROM ({S.latest_by_key(S.flat_changes(), "source_ts_ms DESC NULLS LAST, off DESC, part DESC")})"""

IGNORE_DELETES_REPLICA_SQL = f"""
SELECT id_numeric AS "ID", first_name AS "FIRST_NAME", last_name AS "LAST_NAME", email AS "EMAIL",
       phone AS "PHONE", created_at AS "CREATED_AT"
FROM ({S.latest_by_key(f"SELECT * FROM ({S.batches_of('replica_ignore_deletes')}) WHERE deleted <> 'true'")})"""

BY_OP_REPLICA_SQL = f"""
SELECT {S.REPLICA_SELECT}
FROM ({S.latest_by_key(f'''
  SELECT * REPLACE (CASE WHEN octet_length(id_bytes) = 0 THEN NULL ELSE id_numeric END AS id_numeric)
  FROM ({S.batches_of('replica_by_op', 'bare_log', S.flat_changes('bare_log', '$'))})
  WHERE op IN ('c', 'u', 'r')''')})"""

REPLICA_AS_OF_SECOND_BATCH_SQL = f"""
SELECT {S.REPLICA_SELECT}
FROM ({S.latest_by_key(f'''
  SELECT * FROM ({S.batches_of('replica_soft_delete')})
  WHERE batch_id <= (SELECT batch_id FROM (SELECT DISTINCT batch_id FROM offset_ranges
                      WHERE checkpoint = 'replica_soft_delete') ORDER BY batch_id LIMIT 1 OFFSET 1)''')})"""

REPLICA_WITHOUT_THIRD_BATCH_SQL = f"""
SELECT {S.REPLICA_SELECT}
FROM ({S.latest_by_key(f'''
  SELECT * FROM ({S.batches_of('replica_soft_delete')})
  WHERE batch_id <> (SELECT batch_id FROM (SELECT DISTINCT batch_id FROM offset_ranges
                      WHERE checkpoint = 'replica_soft_delete') ORDER BY batch_id LIMIT 1 OFFSET 2)''')})"""

GUARDED_REPLICA_SQL = f"""
SELECT {S.REPLICA_SELECT} FROM ({S.latest_by_key(S.batches_of('replica_ignore_deletes'))})"""

MERGED_REPLICA_SQL = f"""
WITH log_rows AS (SELECT {S.REPLICA_SELECT} FROM ({S.latest_by_key(S.flat_changes())}))
SELECT * FROM log_rows
UNION ALL
SELECT * FROM customer_replica r WHERE r.id_numeric NOT IN (SELECT id_numeric FROM log_rows)"""

CHANGED_ROWS_SINCE_SECOND_BATCH_SQL = f"""
WITH read_rows AS (SELECT * FROM ({S.batches_of('replica_soft_delete')}))
SELECT {S.REPLICA_SELECT} FROM ({S.latest_by_key('SELECT * FROM read_rows')})
WHERE id_numeric IN (
  SELECT id_numeric FROM read_rows
  WHERE batch_id > (SELECT batch_id FROM (SELECT DISTINCT batch_id FROM offset_ranges
                     WHERE checkpoint = 'replica_soft_delete') ORDER BY batch_id LIMIT 1 OFFSET 1))"""

EXISTING_TABLE_SQL = "SELECT * FROM customer_replica"

CHANGED_ROWS_LAST_BATCH_SQL = f"""
SELECT {S.REPLICA_SELECT} FROM ({S.latest_by_key(S.flat_changes())})
WHERE id_numeric IN (
  SELECT id_numeric FROM ({S.batches_of('replica_soft_delete')})
  WHERE batch_id = (SELECT max(batch_id) FROM offset_ranges WHERE checkpoint = 'replica_soft_delete'))"""

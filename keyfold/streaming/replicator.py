"""Micro-batch replication into a keyed table.

:class:`Replicator` is the function handed to ``foreachBatch``.  For every
micro-batch it

1. skips the batch when it is empty;
2. applies the job's ``prepare`` step (parse, decode, filter, project);
3. counts rows received, rows to write and NULL keys with one
   ``Observation`` attached to the write, so counting costs no extra job;
4. drops NULL keys (or fails, with ``on_null_key="fail"``);
5. optionally checks the batch schema against the target layout and prints
   a preview of the rows;
6. upserts the rows as write ``batch_id + 1`` of the keyed table.

A write error is logged and re-raised by default, so the batch is not
committed and the same batch id (same offsets) is replayed after a restart;
because each write replaces its own folder, the replay has no double effect.
With ``on_error="continue"`` the error is logged, the lost batch id and its
row count are recorded, and the query goes on.

Every ``compact_every``-th batch folds the writes so far into a
new compacted base of the table, so reads of a long-running replica stay
proportional to its size rather than to its history.  Folders that this
replicator wrote are removed once they have been folded for a whole such
interval, which leaves readers time to finish.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyfold.operators.schema_check import require_same_columns
from keyfold.sinks import keyed_table

log = logging.getLogger("keyfold.replicator")

#: Batches after which a table is compacted, unless the caller says otherwise.
COMPACT_EVERY = 20


@dataclass
class BatchReport:
    batch_id: int
    received: int = 0
    written: int = 0
    null_keys: int = 0
    status: str = "written"
    error: str | None = None


@dataclass
class Replicator:
    """``foreachBatch`` function that upserts each micro-batch into a keyed table.

    ``prepare`` turns a raw micro-batch into rows with the table's columns
    (``schema``) plus the ordering columns of ``order``; ``keys`` are the
    primary-key columns and ``buckets`` the number of hash buckets.
    ``identity`` (the checkpoint) is stored with the table, and a writer with
    another identity is refused.  ``on_null_key`` is ``"drop"`` (count and
    skip) or ``"fail"``; ``on_error`` is ``"fail"`` (re-raise, so the batch
    is replayed) or ``"continue"`` (record the batch as lost).
    ``accept`` picks the messages of a batch that the job reads at all; only these count as received.
    ``expected_columns`` checks the batch's ``(name, type)`` set before the
    write; ``preview_rows`` prints that many rows first.  ``fail_batches``
    makes the writes of the listed batch ids fail, for failure drills.
    ``compact_every`` compacts the table every N batches (``None``: never).  ``reports`` keeps
    one :class:`BatchReport` per batch handled.
    """

    target: str
    prepare: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    schema: T.StructType
    order: T.StructType = keyed_table.LOG_ORDER
    buckets: int = 3
    identity: str | None = None
    accept: Callable[[DataFrame], DataFrame] | None = None
    on_null_key: str = "drop"
    on_error: str = "fail"
    expected_columns: Sequence[tuple[str, str]] | None = None
    preview_rows: int = 0
    fail_batches: Sequence[int] = ()
    compact_every: int | None = COMPACT_EVERY
    reports: list[BatchReport] = field(default_factory=list)
    _meta: dict | None = field(default=None, repr=False)
    _own: list[str] = field(default_factory=list, repr=False)
    _folded: list[str] = field(default_factory=list, repr=False)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        report = BatchReport(batch_id)
        try:
            if self._meta is None:  # also for an empty batch: the replica of an empty log is an empty table
                self._meta = keyed_table.ensure_table(
                    spark, self.target, self.schema, self.keys, self.buckets, self.order, self.identity
                )
            if batch.isEmpty():
                log.info("batch %s is empty; nothing written", batch_id)
                self.reports.append(BatchReport(batch_id, status="empty"))
                return
            self._write(spark, batch, batch_id, report)
        except Exception as exc:  # the sink decides: replay or go on
            report.status, report.error = "failed", str(exc).splitlines()[0][:500]
            log.error("batch %s failed: %s", batch_id, report.error)
            if self.on_error != "continue":
                self.reports.append(report)
                raise
            report.status = "lost"
            report.received = batch.count()
            log.error("batch %s lost with %s rows; continuing", batch_id, report.received)
        self.reports.append(report)
        if report.status == "written" and self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self._compact(spark, batch_id)

    def _compact(self, spark: SparkSession, batch_id: int) -> None:
        """Fold the writes so far; the batch is stored whether or not this succeeds."""
        try:
            self._meta = keyed_table.compact_in_place(spark, self.target, batch_id + 1)
            for folder in self._folded:
                keyed_table.remove_folder(spark, folder)
            self._folded, self._own = self._own, [f"{self.target}/{self._meta['base']['folder']}"]
        except Exception as exc:
            if self.on_error != "continue":
                raise
            log.error("compaction after batch %s failed, the table stays as it was: %s", batch_id, exc)

    def _write(self, spark: SparkSession, batch: DataFrame, batch_id: int, report: BatchReport) -> None:
        base = spread(batch)
        if self.accept:
            base = self.accept(base)
        null_key = F.lit(False)
        for k in self.keys:
            null_key = null_key | F.col(k).isNull()
        if self.expected_columns is not None:
            require_same_columns(self.prepare(base).select(*self.schema.fieldNames()).schema, self.expected_columns)
        if self.preview_rows:
            print(f"batch {batch_id}")
            preview = self.prepare(base)
            if self.on_null_key == "drop":
                preview = preview.filter(~null_key)
            preview.select(*self.schema.fieldNames()).show(self.preview_rows, truncate=False)
        seen = Observation(f"received_{batch_id}")
        out = Observation(f"prepared_{batch_id}")
        rows = self.prepare(base.observe(seen, F.count(F.lit(1)).alias("rows"))).observe(
            out,
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(null_key, 1).otherwise(0)).alias("null_keys"),
        )
        if self.on_null_key == "drop":
            rows = rows.filter(~null_key)
        if batch_id in self.fail_batches:
            raise RuntimeError(f"write of batch {batch_id} failed (injected)")
        self._own.append(keyed_table.upsert_batch(spark, rows, self.target, batch_id + 1, meta=self._meta))
        received = seen.get
        prepared = out.get
        report.received = int(received.get("rows") or 0)
        report.null_keys = int(prepared.get("null_keys") or 0)
        report.written = int(prepared.get("rows") or 0) - (
            report.null_keys if self.on_null_key == "drop" else 0
        )
        log.info(
            "batch %s: received %s rows, writing %s, dropped %s NULL keys",
            batch_id, report.received, report.written, report.null_keys,
        )


def spread(batch: DataFrame) -> DataFrame:
    """Deal a micro-batch over all task slots when its source split it into fewer.

    A micro-batch from a few large files (or few topic partitions) arrives
    in few partitions; parsing is CPU-bound, so spreading it first pays off.
    Batches that already have enough partitions are left as they are.
    """
    slots = batch.sparkSession.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() < slots:
        return batch.repartition(slots)
    return batch


def run_until_caught_up(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    query_name: str | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop (``availableNow`` trigger).

    Restarting with the same ``checkpoint`` resumes after the last committed
    batch.
    """
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def start(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a long-running replication query (default trigger or a fixed interval)."""
    writer = stream.writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

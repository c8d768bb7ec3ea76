"""Streaming jobs over the change log: window counts, watermarked counts, re-delivery removal,
and the day-partitioned archive."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.plans import sql_common as S
from keyfold.plans.customers import decoded_changes, utc_date
from keyfold.session import run_folder
from keyfold.sinks import keyed_table
from keyfold.sources.logs import stream_log
from keyfold.streaming import windows
from keyfold.streaming.replicator import run_until_caught_up

ARCHIVE_SCHEMA = (
    "partition int, offset bigint, arrival_date date, id_numeric bigint, first_name string, last_name string, "
    "email string, phone string, created_at bigint, __op string, __table string, __source_ts_ms bigint, __deleted string"
)
ARCHIVE_COLUMNS = [field.split()[0] for field in ARCHIVE_SCHEMA.split(", ")]


def change_rate_windows(spark: SparkSession, tables: str, log_name: str = "change_log") -> DataFrame:
    """Counts per op in five-minute source-time windows; every message counted however late."""
    work = run_folder(spark, "change_rate_windows")
    target = f"{work}/window_counts"
    windows.change_counts_by_window(
        spark, stream_log(spark, tables, f"{log_name}.parquet"), target, f"{work}/checkpoints/window_counts"
    )
    return keyed_table.read_keyed_table(spark, target)


def change_rate_watermarked(spark: SparkSession, tables: str, log_name: str = "change_log") -> DataFrame:
    """Five-minute counts by source time, closed behind a one-hour watermark; later messages dropped."""
    work = run_folder(spark, "change_rate_watermarked")
    out = f"{work}/closed_windows"
    windows.watermarked_change_counts(
        stream_log(spark, tables, f"{log_name}.parquet"), out, f"{work}/checkpoints/closed_windows"
    )
    return spark.read.schema(windows.WINDOW_SCHEMA).parquet(out)


def dedupe_within_watermark(spark: SparkSession, tables: str, log_name: str = "change_log") -> DataFrame:
    """Messages kept after removing re-deliveries read within three hours."""
    work = run_folder(spark, "dedupe_within_watermark")
    out = f"{work}/deduplicated"
    windows.dedupe_redeliveries(
        stream_log(spark, tables, f"{log_name}.parquet"), out, f"{work}/checkpoints/deduplicated"
    )
    return spark.read.parquet(out)


def archive_rows(batch: DataFrame) -> DataFrame:
    """Every message of a batch, parsed, with its UTC arrival date (one row per position)."""
    msgs = batch.select("partition", "offset", "timestamp", "value").dropDuplicates(["partition", "offset"])
    parsed = decoded_changes(msgs, keep=("partition", "offset", "timestamp"))
    return parsed.select(
        "partition", "offset", utc_date("timestamp").alias("arrival_date"), "id_numeric",
        F.col("FIRST_NAME").alias("first_name"), F.col("LAST_NAME").alias("last_name"),
        F.col("EMAIL").alias("email"), F.col("PHONE").alias("phone"), F.col("CREATED_AT").alias("created_at"),
        "__op", "__table", "__source_ts_ms", "__deleted",
    )


def archive_changes(spark: SparkSession, source: str, file_glob: str | None, archive: str, checkpoint: str):
    """Stream parsed changes into ``archive``, partitioned by arrival date.

    A log position that the archive holds already is not written again, so neither a replayed
    batch nor a rerun from the start with a new checkpoint adds copies. Only the days that a
    batch touches are looked at.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.select(F.min(utc_date("timestamp")), F.max(utc_date("timestamp"))).first()
        rows = archive_rows(batch)
        try:
            stored = read_archive(spark, archive)
        except AnalysisException:  # nothing written yet
            stored = None
        if stored is not None:
            days = F.col("arrival_date").isNull() if first is None else F.col("arrival_date").between(first, last) | F.col("arrival_date").isNull()
            held = stored.where(days).select(F.col("partition").alias("p"), F.col("offset").alias("o"))
            rows = rows.join(held, F.col("partition").eqNullSafe(F.col("p")) & F.col("offset").eqNullSafe(F.col("o")), "left_anti")
        rows.write.mode("append").partitionBy("arrival_date").parquet(archive)

    return run_until_caught_up(stream_log(spark, source, file_glob), write, checkpoint)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archive, one row per log position."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).select(*ARCHIVE_COLUMNS)


def archive_changes_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every parsed change message into a history table partitioned by arrival day."""
    work = run_folder(spark, "archive_changes_by_day")
    archive_changes(spark, tables, "change_log.parquet", f"{work}/archive", f"{work}/checkpoints/archive")
    return read_archive(spark, f"{work}/archive")


# ------------------------------------------------ expected results as DuckDB SQL

CHANGE_RATE_WINDOWS_SQL = f"""
SELECT epoch_ms(w * 300000) AS window_start, epoch_ms(w * 300000 + 300000) AS window_end, op,
       count(*) AS messages
FROM (SELECT CAST(floor(source_ts_ms / 300000) AS BIGINT) AS w, op FROM ({S.flat_changes()})
      WHERE source_ts_ms IS NOT NULL)
GROUP BY w, op"""

ARCHIVE_SQL = f"""
SELECT part AS "partition", off AS "offset", {S.utc_arrival_day('ts')} AS arrival_date, {S.REPLICA_SELECT}
FROM ({S.flat_changes()})"""

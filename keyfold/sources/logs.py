"""Change-log sources.

A change log has the columns of Spark's Kafka source: ``key``, ``value``
(binary), ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``.  Offline, the same rows come from a Parquet export; on a
cluster they come from Kafka.  Everything downstream only relies on these
columns, so both work unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

MESSAGE_ID = ["topic", "partition", "offset"]


def read_log(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """Batch read of a Parquet log export.

    Parsing JSON dominates the cost of every job, and a Parquet row group is
    read by one task, however many splits its file has.  When one task would
    get over twice its share of the messages, ``spread`` deals them over all
    task slots so the parse runs in parallel; an evenly stored export is read
    as it is.  Where the messages lie is known from the files' footers.

    Messages are dealt by a hash of their position: dealing them in turn would
    first sort the raw messages of each task.
    """
    df = spark.read.schema(LOG_SCHEMA).parquet(path)
    if not spread:
        return df
    slots = spark.sparkContext.defaultParallelism
    held = df.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count"), F.sum("count"), F.max("task")).first()
    if (held[0] or 0) * slots > 2 * (held[1] or 0):
        df = df.repartition(max(slots, held[2] + 1), "partition", "offset")
    return df


def one_per_offset(df: DataFrame) -> DataFrame:
    """Keep one row per ``(topic, partition, offset)``.

    Overlapping exports repeat whole messages at the same position; such rows
    are identical, so any one of them stands for the message.  Select only
    the columns a job needs before calling this, so the shuffle stays narrow.
    """
    return df.dropDuplicates([c for c in MESSAGE_ID if c in df.columns])


def _pattern(folder: str, file_glob: str | None) -> str:
    """``folder``, or the files and folders in it that ``file_glob`` names.

    The brackets make any name a pattern: Spark wants a plain path of a stream to be a folder.
    """
    return f"{folder}/{file_glob.replace('.', '[.]')}" if file_glob else folder


def read_log_files(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """What :func:`stream_log` reads from the same place, as a batch."""
    return spark.read.schema(LOG_SCHEMA).parquet(_pattern(folder, file_glob))


def stream_log(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Streaming read of the Parquet log files in ``folder``.

    ``file_glob`` restricts what is read (e.g. ``"change_log*.parquet"``), be it files or
    folders of part files; new files in them are picked up as they arrive, in modification order.
    ``recursive`` also reads files in sub-folders (without treating folder
    names as columns).
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_pattern(folder, file_glob))


def kafka_log(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Streaming read of a Kafka topic (needs the Kafka connector on the classpath).

    ``options`` pass through, e.g. ``maxOffsetsPerTrigger`` for rate control.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def end_offsets(df: DataFrame) -> DataFrame:
    """Next offset per ``(topic, partition)``: where a reader "at latest" starts."""
    return df.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("start_offset"))


def from_offsets(df: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after the saved start offset of their partition.

    ``starts`` has one row per ``(topic, partition)`` (see :func:`end_offsets`);
    partitions without a saved start are read from the beginning, as a
    partition that appears after the first start would be.
    """
    s = starts.select("topic", "partition", "start_offset")
    joined = df.join(s, ["topic", "partition"], "left")
    return joined.filter(
        F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    ).drop("start_offset")


def saved_start_offsets(spark: SparkSession, log: DataFrame, store: str) -> DataFrame:
    """Start offsets saved at a query's first start ("latest" for file sources).

    On the first call the next offset of every ``(topic, partition)`` of
    ``log`` is written to ``store``; later calls read them back, so a restart
    keeps the original starting point instead of skipping what arrived while
    the query was stopped.
    """
    try:
        return spark.read.parquet(store)
    except AnalysisException:
        end_offsets(log).write.mode("errorifexists").parquet(store)
        return spark.read.parquet(store)

"""Small text helpers that several document jobs share.

A *word* is a run of characters other than the six ASCII white-space characters.
``bytes.split``, ``bytes.strip`` and ``bytes.lower`` know only ASCII, which is
exactly what these definitions ask for, so the helpers work on UTF-8 bytes.
"""

from __future__ import annotations

import gc
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import checkpoint_root

ASCII_SPACES = b" \t\n\x0b\x0c\r"
#: The same definition of a word for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of ``tables_dir``, stored as one Parquet file or as a folder of them."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def each_text(texts: pa.Array) -> Iterator[str | None]:
    """The texts in their order; only a few hundred at a time are held as Python strings."""
    for start in range(0, len(texts), 256):
        yield from texts.slice(start, 256).to_pylist()


def hash64(data: bytes) -> int:
    """A signed 64-bit hash that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows, read back from the folder of reliable checkpoints.

    Uses the folder that ``spark.checkpoint.dir`` names, which all executors share.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results have been written.

    It does so once the driver has collected its garbage. The driver of a long loop has so little of
    its own that this may not happen before the executors' disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores appended as it takes to clash with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Most rows of a join side of a few numbers each that are sent to every executor.
SMALL_ROWS = 1_000_000


def if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``SMALL_ROWS`` rows; a larger one is shuffled.

    Counts the rows, so ``df`` should be cheap to read, and its rows no wider than a few numbers.
    """
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df

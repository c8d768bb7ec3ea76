"""The replication path works for any record schema and for composite keys."""

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.records import parse_changes
from keyfold.sinks import keyed_table
from keyfold.sources.logs import LOG_SCHEMA, stream_log
from keyfold.streaming.replicator import Replicator, run_until_caught_up

ORDER_LINE = T.StructType(
    [
        T.StructField("ORDER_ID", T.LongType()),
        T.StructField("LINE", T.IntegerType()),
        T.StructField("STATUS", T.StringType()),
        T.StructField("AMOUNT", T.DoubleType()),
        T.StructField("__op", T.StringType()),
    ]
)
TARGET = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("line", T.IntegerType(), False),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)


def _prepare(batch):
    parsed = parse_changes(batch, ORDER_LINE, "bare", keep=["partition", "offset"])
    return parsed.select(
        F.col("ORDER_ID").alias("order_id"), F.col("LINE").alias("line"), F.col("STATUS").alias("status"),
        F.col("AMOUNT").alias("amount"), "offset", "partition",
    )


def _file(spark, folder, name, records):
    # Made-up order-line change records for the test.
    rows = [(None, json.dumps(r).encode() if r is not None else None, "orders", 0, off, None, 0)
            for off, r in records]
    df = spark.createDataFrame(rows, LOG_SCHEMA).withColumn("timestamp", F.current_timestamp())
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging/{name}")
    import shutil

    for i, f in enumerate(spark.read.parquet(f"{folder}/staging/{name}").inputFiles()):
        shutil.copy(f.replace("file:", ""), f"{folder}/log/{name}-{i}.parquet")


def test_composite_keys_replicate(spark, scratch):
    os.makedirs(f"{scratch}/log")
    _file(spark, scratch, "a", [
        (0, {"ORDER_ID": 7, "LINE": 1, "STATUS": "new", "AMOUNT": 10, "__op": "c"}),
        (1, {"ORDER_ID": 7, "LINE": 2, "STATUS": "new", "AMOUNT": 5.5, "__op": "c"}),
        (2, {"ORDER_ID": 8, "LINE": 1, "STATUS": "new", "AMOUNT": 1, "__op": "c"}),
    ])
    _file(spark, scratch, "b", [
        (3, {"ORDER_ID": 7, "LINE": 1, "STATUS": "paid", "AMOUNT": 10, "__op": "u"}),
        (4, {"ORDER_ID": 7, "LINE": None, "STATUS": "lost", "__op": "u"}),
        (5, None),
    ])
    target, ck = f"{scratch}/order_lines", f"{scratch}/ck"
    sink = Replicator(target=target, prepare=_prepare, keys=["order_id", "line"], schema=TARGET,
                      identity=ck, buckets=4)
    run_until_caught_up(stream_log(spark, f"{scratch}/log", max_files_per_trigger=1), sink, ck)
    got = sorted(tuple(r) for r in keyed_table.read_keyed_table(spark, target).collect())
    assert got == [(7, 1, "paid", 10.0), (7, 2, "new", 5.5), (8, 1, "new", 1.0)]
    assert sum(r.null_keys for r in sink.reports) == 2

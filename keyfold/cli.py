"""Command-line entry point, for ``spark-submit`` or ``python -m keyfold.cli``.

``replicate`` keeps a keyed table current from a change log::

    python -m keyfold.cli replicate \\
        --source /exports/customers --target /tables/customers \\
        --checkpoint /checkpoints/customers

    spark-submit keyfold/cli.py replicate --format kafka \\
        --source broker:9092 --topic dbz01.CRM.CUSTOMERS \\
        --target /tables/customers --checkpoint /checkpoints/customers --follow

Without ``--follow`` the query processes what is available and stops
(``availableNow``); with it the query keeps running.  Rerunning with the
same ``--checkpoint`` resumes after the last committed micro-batch.

``--keep`` chooses the records: ``all`` (deleted keys stay, flagged), ``not-deleted``
(delete records are skipped; six business columns) or ``changes`` (ops c, u and r only).
``--expected-columns "id_numeric bigint, ..."`` fails a batch whose columns differ before
it is written; the batch comes back after a restart.

``--record "ID struct<scale: int, value: binary>, NAME string, ..."`` replicates another table than
customers: its fields become columns, and fields that it leaves out go to ``extra_fields``.
``--record inferred`` takes the record of the log files that are there at the first start, and
keeps to it in later runs. ``--key`` names the key field.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyfold.functions.keys import register_sql_decoder
from keyfold.plans.customers import decoded_changes, replica_rows
from keyfold.plans.evolving import inferred_record, record_rows, replica_schema
from keyfold.plans.replication import BUSINESS_SCHEMA, REPLICA_SCHEMA, business_rows, by_op_rows
from keyfold.sources.logs import from_offsets, kafka_log, read_log_files, saved_start_offsets, stream_log
from keyfold.streaming.replicator import COMPACT_EVERY, Replicator, run_until_caught_up, start


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="keyfold")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("replicate", help="replicate a change log into a keyed table")
    r.add_argument("--source", required=True, help="folder of Parquet log exports, or Kafka bootstrap servers")
    r.add_argument("--target", required=True, help="keyed table folder")
    r.add_argument("--checkpoint", required=True, help="streaming checkpoint folder (one per target)")
    r.add_argument("--format", choices=["parquet", "kafka"], default="parquet")
    r.add_argument("--topic", help="Kafka topic (with --format kafka)")
    r.add_argument("--glob", help="file name pattern within --source (parquet)")
    r.add_argument("--envelope", choices=["wrapped", "bare"], default="wrapped")
    r.add_argument("--keep", choices=["all", "not-deleted", "changes"], default="all", help="records to replicate")
    r.add_argument("--record", help="fields of the record, as DDL, or 'inferred' (with --keep all)")
    r.add_argument("--key", default="ID", help="key field of --record")
    r.add_argument("--expected-columns", help="columns that each batch must have, as DDL")
    r.add_argument("--starting", choices=["earliest", "latest"], default="earliest")
    r.add_argument("--max-files-per-trigger", type=int)
    r.add_argument("--max-offsets-per-trigger", type=int)
    r.add_argument("--on-error", choices=["fail", "continue"], default="fail")
    r.add_argument("--compact-every", type=int, default=COMPACT_EVERY)
    r.add_argument("--follow", action="store_true", help="keep running instead of stopping when caught up")
    return p


def replicate(spark: SparkSession, args: argparse.Namespace) -> Replicator:
    if args.format == "kafka":
        if not args.topic:
            raise SystemExit("--topic is required with --format kafka")
        options = {}
        if args.max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(args.max_offsets_per_trigger)
        stream = kafka_log(spark, args.source, args.topic, args.starting, **options)
        starts = None
    else:
        stream = stream_log(spark, args.source, args.glob, args.max_files_per_trigger)
        starts = None
        if args.starting == "latest":
            existing = read_log_files(spark, args.source, args.glob)
            starts = saved_start_offsets(spark, existing, f"{args.checkpoint}/start_offsets")

    decoder = register_sql_decoder(spark, "decode_key") if args.keep == "changes" else None
    schema = BUSINESS_SCHEMA if args.keep == "not-deleted" else REPLICA_SCHEMA
    record = None
    if args.record:
        if args.keep != "all" or (args.record == "inferred" and args.format == "kafka"):
            raise SystemExit("--record needs --keep all, and log files to infer it from")
        if args.record == "inferred":
            record = inferred_record(read_log_files(spark, args.source, args.glob), args.envelope, f"{args.checkpoint}/record")
        else:
            record = T.StructType.fromDDL(args.record)
        schema = replica_schema(record, args.key)
    expected = None
    if args.expected_columns:
        expected = [(f.name, f.dataType.simpleString()) for f in T.StructType.fromDDL(args.expected_columns)]

    def prepare(batch: DataFrame) -> DataFrame:
        if starts is not None:
            batch = from_offsets(batch, starts)
        if record is not None:
            return record_rows(batch, record, args.key, args.envelope)
        if args.keep == "not-deleted":
            return business_rows(batch, args.envelope)
        if args.keep == "changes":
            return by_op_rows(batch, decoder, args.envelope)
        return replica_rows(decoded_changes(batch, args.envelope))

    sink = Replicator(
        target=args.target,
        prepare=prepare,
        keys=schema.fieldNames()[:1],
        schema=schema,
        identity=args.checkpoint,
        expected_columns=expected,
        on_error=args.on_error,
        compact_every=args.compact_every,
    )
    if args.follow:
        start(stream, sink, args.checkpoint).awaitTermination()
    else:
        run_until_caught_up(stream, sink, args.checkpoint)
    return sink


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"keyfold-{args.command}").getOrCreate()
    if args.command == "replicate":
        replicate(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())

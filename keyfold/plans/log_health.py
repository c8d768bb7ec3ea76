"""Log health jobs: repeated deliveries, gaps, skew, sizes, compaction, quarantine.

All of them count each ``(partition, offset)`` once: overlapping exports
repeat identical rows at the same position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.keys import STRICT_BASE64, unsigned_key
from keyfold.functions.records import parse_once, value_text
from keyfold.operators import json_types as J
from keyfold.operators.latest import latest_per_key
from keyfold.operators.ordered import next_value
from keyfold.plans import sql_common as S
from keyfold.plans.customers import (
    decoded_changes,
    distinct_messages,
    log_table,
    utc_date,
)
from keyfold.plans.full_images import full_changes
from keyfold.plans.schemas import PAYLOAD_KINDS
from keyfold.session import run_folder

LOGS = ["change_log", "bare_log", "after_log"]
ENVELOPES = {"change_log": "wrapped", "bare_log": "bare"}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def keyed_messages(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Distinct messages of a log with the decoded key of their row image."""
    log = log_table(spark, tables, name).select("partition", "offset", "value")
    if name == "after_log":
        keyed = full_changes(log)
    else:
        keyed = decoded_changes(log, ENVELOPES[name])
    return keyed.select("partition", "offset", "id_numeric").dropDuplicates(["partition", "offset"])


def duplicate_delivery_report(spark: SparkSession, tables: str) -> DataFrame:
    """Messages delivered more than once at different offsets (same partition, same bytes)."""
    log = log_table(spark, tables, spread=False).filter(F.col("value").isNotNull())
    msgs = distinct_messages(log.withColumn("digest", F.sha2("value", 256)), ("digest",))  # no payload is shuffled
    groups = msgs.groupBy("partition", "digest").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return groups.filter(F.col("deliveries") >= 2).select("partition", "first_offset", "last_offset", "deliveries")


def dedupe_replayed(log_df: DataFrame) -> DataFrame:
    """Keep each message's first delivery; tombstones are all kept.

    Copies of a message at one position are deliveries of the same value, so one grouping removes them too.
    """
    firsts = (
        log_df.filter(F.col("value").isNotNull())
        .groupBy("partition", "value")
        .agg(F.min(F.struct("offset", "key")).alias("_first"))
        .select("partition", F.col("_first.offset").alias("offset"), F.col("_first.key").alias("key"), "value")
    )
    tombstones = distinct_messages(log_df.filter(F.col("value").isNull()), ("key", "value"))
    return firsts.unionByName(tombstones)


def dedupe_replayed_changes(spark: SparkSession, tables: str) -> DataFrame:
    """The change log without re-delivered messages, written and read back."""
    out = f"{run_folder(spark, 'dedupe_replayed_changes')}/change_log_deduped"
    dedupe_replayed(log_table(spark, tables, spread=False)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def offset_gaps(log_df: DataFrame, segment_width: int | None = None) -> DataFrame:
    """Maximal runs of absent offsets between the smallest and largest offset of each partition."""
    offsets = log_df.select("partition", "offset").distinct()
    opts = {"segment_width": segment_width} if segment_width else {}
    with_next = next_value(offsets, ["partition"], "offset", "next_offset", **opts)
    return with_next.filter(F.col("next_offset") > F.col("offset") + 1).select(
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next_offset") - 1).alias("gap_end"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def offset_gap_check(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of missing offsets inside each partition of each log export."""
    frames = [
        offset_gaps(log_table(spark, tables, name, spread=False)).select(F.lit(name).alias("log"), "*")
        for name in LOGS
    ]
    return _union(frames)


def partition_skew_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per log partition: messages, keyed messages, distinct keys and the busiest key's share."""
    frames = []
    for name in LOGS:
        msgs = keyed_messages(spark, tables, name)
        per_key = msgs.groupBy("partition", "id_numeric").agg(F.count(F.lit(1)).alias("n"))
        keyed = per_key.filter(F.col("id_numeric").isNotNull())
        stats = per_key.groupBy("partition").agg(
            F.sum("n").alias("messages"),
            F.sum(F.when(F.col("id_numeric").isNotNull(), F.col("n")).otherwise(0)).alias("keyed"),
            F.count("id_numeric").alias("distinct_keys"),
        )
        top = keyed.groupBy("partition").agg(
            F.max(F.struct(F.col("n"), (-F.col("id_numeric")).alias("neg"))).alias("_top")
        )
        frames.append(
            stats.join(top, "partition", "left").select(
                F.lit(name).alias("log"),
                "partition",
                "messages",
                "keyed",
                "distinct_keys",
                (-F.col("_top.neg")).alias("top_key"),
                F.coalesce(F.col("_top.n"), F.lit(0)).cast("bigint").alias("top_messages"),
                (F.coalesce(F.col("_top.n"), F.lit(0)) / F.col("messages")).alias("top_share"),
            )
        )
    return _union(frames)


def key_partition_check(spark: SparkSession, tables: str) -> DataFrame:
    """Keys whose messages occur in more than one log partition, per log."""
    frames = []
    for name in LOGS:
        msgs = keyed_messages(spark, tables, name).filter(F.col("id_numeric").isNotNull())
        per_key = msgs.groupBy("id_numeric").agg(
            F.count_distinct("partition").cast("int").alias("partitions"),
            F.count(F.lit(1)).alias("messages"),
        )
        frames.append(per_key.filter(F.col("partitions") > 1).select(F.lit(name).alias("log"), "*"))
    return _union(frames)


def message_size_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Daily message volume and value size per log, tombstones included."""
    frames = []
    for name in LOGS:
        msgs = distinct_messages(
            log_table(spark, tables, name, spread=False).withColumn(
                "_bytes", F.coalesce(F.octet_length("value"), F.lit(0))
            ).withColumn("_tomb", F.col("value").isNull()),
            ("partition", "offset", "timestamp", "_bytes", "_tomb"),
        )
        frames.append(
            msgs.groupBy(utc_date("timestamp").alias("arrival_date"))
            .agg(
                F.count(F.lit(1)).alias("messages"),
                F.count_if("_tomb").alias("tombstones"),
                F.sum("_bytes").cast("bigint").alias("value_bytes"),
                F.max("_bytes").cast("bigint").alias("max_value_bytes"),
            )
            .select(F.lit(name).alias("log"), "*")
        )
    return _union(frames)


def compacted_log(log_df: DataFrame) -> DataFrame:
    """Last message per message key (byte-exact); keys ending in a tombstone removed."""
    last = latest_per_key(log_df.select("key", "partition", "offset", "value"), ["key"], ["offset", "partition"],
                          ["partition", "offset", "value"])
    return last.filter(F.col("value").isNotNull())


def compacted_log_view(spark: SparkSession, tables: str) -> DataFrame:
    """The change log as a compacted topic keeps it, written and read back."""
    out = f"{run_folder(spark, 'compacted_log_view')}/change_log_compacted"
    compacted_log(log_table(spark, tables, spread=False)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def field_types(payload_col: str = "payload") -> Column:
    """JSON type names of the declared payload fields (and of ``ID.scale`` / ``ID.value``),
    plus the ``ID.value`` text, as one struct."""
    payload = F.col(payload_col)
    ident = J.member(payload, "ID")
    id_value = J.member(ident, "value")
    return F.struct(
        *[J.json_type(J.member(payload, name)).alias(name) for name, _ in PAYLOAD_KINDS],
        J.json_type(J.member(ident, "scale")).alias("_scale"),
        J.json_type(id_value).alias("_id_value"),
        F.try_variant_get(id_value, "$", "string").alias("_id_text"),
        J.is_object(payload).alias("_payload_object"),
    )


def quarantine_reason(types_col: str = "types", valid_col: str = "valid") -> Column:
    """First reason a wrapped change message cannot be applied, or NULL when it can.

    ``valid_col`` tells whether the value is a JSON object; ``types_col``
    holds the :func:`field_types` of its payload.
    """
    t = F.col(types_col)
    id_text = t.getField("_id_text")
    key_ok = (
        (t.getField("_id_value") == "STRING")
        & id_text.rlike(STRICT_BASE64)
        & unsigned_key(F.try_to_binary(id_text, F.lit("base64"))).isNotNull()
    )
    field_bad = F.lit(False)
    for name, kind in PAYLOAD_KINDS:
        ft = t.getField(name)
        field_bad = field_bad | (ft.isNotNull() & (ft != "VOID") & ~J.fits(ft, kind))
    scale_t = t.getField("_scale")
    field_bad = field_bad | (scale_t.isNotNull() & (scale_t != "VOID") & ~J.is_integer(scale_t))
    return (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~F.col(valid_col) | ~t.getField("_payload_object"), F.lit("malformed"))
        .when(~F.coalesce(key_ok, F.lit(False)), F.lit("bad_key"))
        .when(field_bad, F.lit("bad_field"))
    )


def tag_bad_messages(log_df: DataFrame) -> DataFrame:
    """``partition, offset, value, reason``: why a message can't be applied, or NULL if it can."""
    cols = ["partition", "offset", "value"]
    msgs = distinct_messages(log_df, cols)
    doc = parse_once(msgs, J.variant_of(value_text("value")), cols, "_v")
    doc = doc.select(*cols, J.is_object(F.col("_v")).alias("valid"), J.member(F.col("_v"), "payload").alias("_p"))
    payload = parse_once(doc, F.col("_p"), [*cols, "valid"], "payload")
    typed = parse_once(payload, field_types(), [*cols, "valid"], "types")
    return parse_once(typed, quarantine_reason(), cols, "reason")


def quarantine_bad_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine change messages that cannot be applied, with the first reason that applies.

    The log is tagged once and written in two parts. The quarantine is one (and
    is returned); the other, the good messages, is upserted into a soft-delete
    keyed table next to it.
    """
    from keyfold.plans.replication import REPLICA_SCHEMA, soft_delete_rows
    from keyfold.sinks import keyed_table

    work = run_folder(spark, "quarantine_bad_messages")
    tagged = tag_bad_messages(log_table(spark, tables, spread=False))
    tagged = tagged.withColumn("quarantined", F.col("reason").isNotNull())
    tagged.write.partitionBy("quarantined").parquet(f"{work}/messages")
    messages = spark.read.schema(tagged.schema).parquet(f"{work}/messages")
    replica = f"{work}/customers"
    keyed_table.create_keyed_table(spark, replica, REPLICA_SCHEMA, ["id_numeric"], 3, write_empty=False)
    keyed_table.upsert_batch(spark, soft_delete_rows(messages.filter(~F.col("quarantined"))), replica, 1)
    return messages.filter("quarantined").select(
        "partition", "offset", "reason", value_text("value").alias("raw_value")
    )


# ------------------------------------------------ expected results as DuckDB SQL

_DISTINCT = 'SELECT DISTINCT ON ("partition", "offset") * FROM {log}'

DUPLICATE_DELIVERY_REPORT_SQL = f"""
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS deliveries
FROM ({_DISTINCT.format(log='change_log')}) WHERE "value" IS NOT NULL
GROUP BY "partition", "value" HAVING count(*) >= 2"""

DEDUPED_LOG_SQL = f"""
SELECT "partition", "offset", "key", "value"
FROM ({_DISTINCT.format(log='change_log')}) m
WHERE "value" IS NULL
   OR "offset" = (SELECT min(d."offset") FROM change_log d
                  WHERE d."partition" = m."partition" AND d."value" = m."value")"""

OFFSET_GAPS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS log, "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end,
       next_offset - "offset" - 1 AS missing
FROM (SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS next_offset
      FROM (SELECT DISTINCT "partition", "offset" FROM {name}))
WHERE next_offset > "offset" + 1"""
    for name in LOGS
)

_KEYED_BY_LOG = {
    "change_log": f"SELECT part, off, id_numeric FROM ({S.flat_changes('change_log')})",
    "bare_log": f"SELECT part, off, id_numeric FROM ({S.flat_changes('bare_log', '$')})",
    "after_log": f"SELECT part, off, id_numeric FROM ({S.full_changes('after_log')})",
}

PARTITION_SKEW_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS log, part AS "partition", count(*) AS messages, count(id_numeric) AS keyed,
       count(DISTINCT id_numeric) AS distinct_keys,
       (SELECT id_numeric FROM ({q}) t WHERE t.part = m.part AND id_numeric IS NOT NULL
        GROUP BY id_numeric ORDER BY count(*) DESC, id_numeric LIMIT 1) AS top_key,
       coalesce((SELECT count(*) FROM ({q}) t WHERE t.part = m.part AND id_numeric IS NOT NULL
        GROUP BY id_numeric ORDER BY count(*) DESC, id_numeric LIMIT 1), 0) AS top_messages,
       coalesce((SELECT count(*) FROM ({q}) t WHERE t.part = m.part AND id_numeric IS NOT NULL
        GROUP BY id_numeric ORDER BY count(*) DESC, id_numeric LIMIT 1), 0) / count(*) AS top_share
FROM ({q}) m GROUP BY part"""
    for name, q in _KEYED_BY_LOG.items()
)

KEY_PARTITION_CHECK_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS log, id_numeric, CAST(count(DISTINCT part) AS INTEGER) AS partitions, count(*) AS messages
FROM ({q}) WHERE id_numeric IS NOT NULL GROUP BY id_numeric HAVING count(DISTINCT part) > 1"""
    for name, q in _KEYED_BY_LOG.items()
)

MESSAGE_SIZE_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS log, {S.utc_arrival_day('"timestamp"')} AS arrival_date, count(*) AS messages,
       count(*) FILTER (WHERE "value" IS NULL) AS tombstones,
       CAST(coalesce(sum(octet_length("value")), 0) AS BIGINT) AS value_bytes,
       CAST(coalesce(max(octet_length("value")), 0) AS BIGINT) AS max_value_bytes
FROM ({_DISTINCT.format(log=name)}) GROUP BY 2"""
    for name in LOGS
)

COMPACTED_LOG_SQL = """
SELECT "key", "partition", "offset", "value" FROM (
  SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "offset" DESC, "partition" DESC) AS rn FROM change_log)
WHERE rn = 1 AND "value" IS NOT NULL"""


def _fits(path: str, kind: str) -> str:
    t = f"json_type(v, '{path}')"
    if kind == "object":
        return f"{t} = 'OBJECT'"
    if kind == "integer":
        return f"{t} IN ('BIGINT', 'UBIGINT')"
    return f"{t} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')"


_BAD_FIELD = " OR ".join(
    [f"(json_type(v, '$.payload.{n}') NOT IN ('NULL') AND NOT ({_fits('$.payload.' + n, k)}))" for n, k in PAYLOAD_KINDS]
    + ["(json_type(v, '$.payload.ID.scale') NOT IN ('NULL') AND NOT (json_type(v, '$.payload.ID.scale') IN ('BIGINT', 'UBIGINT')))"]
)

QUARANTINE_SQL = f"""
SELECT part AS "partition", off AS "offset", reason, decode(val) AS raw_value FROM (
  SELECT part, off, val, CASE
    WHEN val IS NULL THEN 'tombstone'
    WHEN v IS NULL OR coalesce(json_type(v, '$.payload'), '') <> 'OBJECT' THEN 'malformed'
    WHEN {S.unsigned_key(S.id_bytes('v', '$.payload'))} IS NULL THEN 'bad_key'
    WHEN {_BAD_FIELD} THEN 'bad_field'
  END AS reason
  FROM ({S.distinct_docs('change_log')}))
WHERE reason IS NOT NULL"""

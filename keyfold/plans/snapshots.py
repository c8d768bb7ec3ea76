"""Daily snapshots: the whole customer table as it stood at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.latest import latest_per_key
from keyfold.plans import sql_common as S
from keyfold.plans.customers import LOG_ORDER, REPLICA_COLUMNS, decoded_changes, is_true, log_table, replica_rows, utc_date
from keyfold.session import run_folder

SNAPSHOT_COLUMNS = REPLICA_COLUMNS[:6]
SNAPSHOT_SCHEMA = (
    "id_numeric bigint, first_name string, last_name string, email string, phone string, created_at bigint, snapshot_date date"
)


def write_daily_snapshots(spark: SparkSession, log: DataFrame, folder: str) -> DataFrame:
    """Write one snapshot per day with messages to ``<folder>/snapshots``, partitioned by ``snapshot_date``.

    A day's snapshot has every live customer, also those without a message that day. First each
    customer's messages are reduced to one state per day, within the tasks that read them, so a
    busy customer has no more rows than days. A state then holds until the customer's next one.
    """
    keep = [*LOG_ORDER, "timestamp"]
    rows = replica_rows(decoded_changes(log, keep=keep), keep=keep).filter(F.col("id_numeric").isNotNull())
    values = [*SNAPSHOT_COLUMNS[1:], "__deleted", *LOG_ORDER]
    by_day = latest_per_key(rows.withColumn("day", utc_date("timestamp")), ["id_numeric", "day"], LOG_ORDER, values)
    by_day.write.parquet(f"{folder}/states_by_day")
    states = spark.read.schema(by_day.schema).parquet(f"{folder}/states_by_day")

    # a message may arrive a day later and still be older than one of the day before
    until_now = Window.partitionBy("id_numeric").orderBy("day")
    newest = F.max_by(F.struct(*SNAPSHOT_COLUMNS[1:], "__deleted"), F.struct(*LOG_ORDER)).over(until_now)
    lasting = states.select("id_numeric", "day", newest.alias("state"), F.lead("day").over(until_now).alias("next"))
    days = states.agg(F.collect_set("day")).scalar()  # one date per day of the log
    held = lambda day: (day >= F.col("day")) & (F.col("next").isNull() | (day < F.col("next")))
    live = lasting.filter(~is_true("state.__deleted")).withColumn("days", days)
    snapshots = live.select("id_numeric", "state.*", F.explode(F.filter("days", held)).alias("snapshot_date")).drop("__deleted")
    snapshots.hint("rebalance", "snapshot_date").write.partitionBy("snapshot_date").parquet(f"{folder}/snapshots")
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{folder}/snapshots").select("snapshot_date", *SNAPSHOT_COLUMNS)


def customer_daily_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """All live customers as they stood at the end of each day of the change log."""
    return write_daily_snapshots(spark, log_table(spark, tables), run_folder(spark, "customer_daily_snapshots"))


DAILY_SNAPSHOTS_SQL = f"""
WITH dated AS (
  SELECT *, {S.utc_arrival_day('ts')} AS day FROM ({S.flat_changes()}) WHERE id_numeric IS NOT NULL)
SELECT snapshot_date, id_numeric, first_name, last_name, email, phone, created_at
FROM (SELECT d.day AS snapshot_date, m.* FROM (SELECT DISTINCT day FROM dated) d JOIN dated m ON m.day <= d.day
      QUALIFY row_number() OVER (PARTITION BY d.day, id_numeric ORDER BY off DESC, part DESC) = 1)
WHERE deleted IS DISTINCT FROM 'true'"""

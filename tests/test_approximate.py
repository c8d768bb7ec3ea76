"""Approximate and time-bounded queries checked against exact brute-force answers."""

import os

import pandas as pd

from keyfold.plans import batches, metrics

from .sql_check import duck


def test_lag_quantiles_are_within_one_percent_of_rank(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = metrics.replication_lag_quantiles(spark, tables).toPandas().set_index("arrival_date")
    lags = metrics.lags(spark, tables).toPandas()
    for day, group in lags.groupby("arrival_date"):
        values = group["lag_ms"].sort_values().to_numpy()
        row = got.loc[day]
        assert row["messages"] == len(values)
        for q, col in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            share = (values <= row[col]).mean()
            assert row[col] in set(values)
            assert q - 0.01 - 1 / len(values) <= share <= q + 0.01 + 1 / len(values), (day, q, share)


def test_distinct_keys_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = metrics.approx_distinct_keys_daily(spark, tables).toPandas().set_index("arrival_date")
    exact = (
        metrics.distinct_changes(spark, tables, extra=("timestamp",))
        .filter("id_numeric IS NOT NULL")
        .selectExpr("CAST(timestamp AS DATE) AS arrival_date", "id_numeric")
        .toPandas()
        .groupby("arrival_date")["id_numeric"]
        .nunique()
    )
    for day, n in exact.items():
        assert abs(got.loc[day, "distinct_keys"] - n) <= 0.05 * n


def test_row_estimates_cover_every_batch(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = batches.batch_row_estimate(spark, tables).toPandas()
    ids = duck(tables).sql(
        "SELECT DISTINCT batch_id FROM offset_ranges WHERE checkpoint = 'replica_soft_delete'"
    ).df()
    assert sorted(got["batch_id"]) == sorted(ids["batch_id"])
    exact = batches.batch_messages(spark, tables, columns=()).groupBy("batch_id").count().toPandas()
    merged = pd.merge(got, exact, on="batch_id", how="left").fillna({"count": 0})
    ok = merged[merged["status"] == "ok"]
    assert (ok["approx_rows"] >= ok["count"]).all()

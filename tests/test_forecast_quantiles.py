"""Forecasts by held-out error; approximate quantiles against exact ranks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from salestide.plans.forecast import forecast_errors, seasonal_growth_forecast
from salestide.plans.reports import approx_change_quantiles, change_same_month_last_year

KEYS = ["book_id", "cat_code"]


def seasonal_series(n, growth, code, rng):
    months = np.arange(n)
    shape = 1 + 0.3 * np.sin(months * np.pi / 6)
    values = 1000 * (1 + growth) ** (months / 12) * shape * (1 + rng.normal(0, 0.01, n))
    return [(1, code, dt.date(2000 + i // 12, i % 12 + 1, 1), float(v)) for i, v in enumerate(values)]


def test_forecast_beats_naive_on_held_out_year(spark):
    rng = np.random.default_rng(7)
    rows = seasonal_series(60, 0.05, "A", rng) + seasonal_series(60, -0.03, "B", rng)
    df = spark.createDataFrame(rows, "book_id long, cat_code string, sales_date date, sales double")
    history = df.where(F.col("sales_date") < dt.date(2004, 1, 1))
    truth = df.where(F.col("sales_date") >= dt.date(2004, 1, 1)).toPandas()
    fc = seasonal_growth_forecast(history, KEYS, horizon=12).toPandas()
    merged = truth.merge(fc, on=["book_id", "cat_code", "sales_date"])
    assert len(merged) == 24
    err = (merged["forecast"] - merged["sales"]).abs() / merged["sales"]
    last = history.toPandas().sort_values("sales_date").groupby("cat_code")["sales"].last()
    naive = (merged["cat_code"].map(last) - merged["sales"]).abs() / merged["sales"]
    assert err.mean() < 0.03
    assert err.mean() < naive.mean() / 3


def test_short_series_say_why_they_have_no_forecast(spark):
    rng = np.random.default_rng(1)
    df = spark.createDataFrame(seasonal_series(23, 0.0, "S", rng),
                               "book_id long, cat_code string, sales_date date, sales double")
    rows = seasonal_growth_forecast(df, KEYS).collect()
    assert [(r["status"], r["forecast"]) for r in rows] == [("too_short", None)]


def test_forecast_errors_against_hand_made_values(spark):
    rows = [(1, "A", dt.date(y, m, 1), 125 if y == 2020 else 100) for y in (2018, 2019, 2020) for m in range(1, 13)]
    rows += [(1, "B", dt.date(2020, 1, 1), 5)]
    df = spark.createDataFrame(rows, "book_id long, cat_code string, sales_date date, sales long")
    found = {r["cat_code"]: r for r in forecast_errors(df).collect()}
    assert (found["A"]["n_months"], found["A"]["error"], found["A"]["baseline_error"]) == (12, 0.2, 0.2)
    assert (found["B"]["n_months"], found["B"]["error"], found["B"]["baseline_error"]) == (1, None, None)


def test_quantiles_are_members_within_rank_bound(spark, small_dir):
    approx = approx_change_quantiles(spark, small_dir).toPandas()
    exact = change_same_month_last_year(spark, small_dir).toPandas().dropna(subset=["change"])
    groups = dict(tuple(exact.groupby("sales_date")))
    assert set(approx["sales_date"]) == set(groups)
    for row in approx.itertuples():
        values = np.sort(groups[row.sales_date]["change"].to_numpy())
        n = len(values)
        assert row.n == n
        for q, got in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = np.nonzero(np.isclose(values, got, rtol=0, atol=1e-12))[0] + 1
            assert len(ranks) > 0
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1



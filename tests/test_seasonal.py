"""Classical decomposition: closed-form cases, a NumPy version of the same
steps on random series, and the invalid-input statuses."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from salestide.operators import seasonal

KEYS = ["book_id", "cat_code"]


def frame(spark, values, code="A"):
    rows = [(1, code, dt.date(2000 + i // 12, i % 12 + 1, 1), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "book_id long, cat_code string, sales_date date, sales double")


def collect(df):
    return df.orderBy("cat_code", "sales_date").toPandas()


def numpy_decompose(x, model, period=12):
    x = np.asarray(x, dtype=float)
    n, h = len(x), period // 2
    trend = np.full(n, np.nan)
    for i in range(h, n - h):
        trend[i] = (x[i - h] / 2 + x[i - h + 1:i + h].sum() + x[i + h] / 2) / period
    head = np.arange(h, min(h + period, n - 1 - h))
    tail = np.arange(max(h, n - 1 - h - period), n - 1 - h)
    hs, hi = np.polyfit(head, trend[head], 1)
    ts, ti = np.polyfit(tail, trend[tail], 1)
    trend[:h] = hi + hs * np.arange(h)
    trend[n - h:] = ti + ts * np.arange(n - h, n)
    detr = x - trend if model == "additive" else x / trend
    phase = np.array([detr[j::period].mean() for j in range(period)])
    phase = phase - phase.mean() if model == "additive" else phase / phase.mean()
    seas = phase[np.arange(n) % period]
    resid = x - trend - seas if model == "additive" else x / trend / seas
    return trend, seas, resid


S = [2 * j - 11 for j in range(12)]


def test_additive_closed_form(spark):
    x = [100 + 2 * i + S[i % 12] for i in range(36)]
    out = collect(seasonal.decompose(frame(spark, x), KEYS, models=("additive",), prefixed=False))
    assert out["trend"].tolist() == pytest.approx([100 + 2 * i for i in range(36)])
    assert out["seasonal"].tolist() == pytest.approx([S[i % 12] for i in range(36)])
    assert out["resid"].tolist() == pytest.approx([0] * 36, abs=1e-9)


def test_multiplicative_closed_form(spark):
    x = [100 + S[i % 12] for i in range(36)]
    out = collect(seasonal.decompose(frame(spark, x), KEYS, models=("multiplicative",), prefixed=False))
    assert out["trend"].tolist() == pytest.approx([100] * 36)
    assert out["seasonal"].tolist() == pytest.approx([1 + S[i % 12] / 100 for i in range(36)])
    assert out["resid"].tolist() == pytest.approx([1] * 36)


@pytest.mark.parametrize("n", [24, 41])
@pytest.mark.parametrize("model", ["additive", "multiplicative"])
def test_matches_numpy(spark, n, model):
    rng = np.random.default_rng(n)
    x = 200 + np.cumsum(rng.normal(0, 5, n)) + 20 * np.sin(np.arange(n) * np.pi / 6)
    out = collect(seasonal.decompose(frame(spark, x.tolist()), KEYS, models=(model,), prefixed=False))
    trend, seas, resid = numpy_decompose(x, model)
    assert out["trend"].to_numpy() == pytest.approx(trend, rel=1e-9)
    assert out["seasonal"].to_numpy() == pytest.approx(seas, rel=1e-9)
    assert out["resid"].to_numpy() == pytest.approx(resid, rel=1e-9, abs=1e-9)


def test_invalid_series_get_status(spark):
    good = [100 + S[i % 12] for i in range(30)]
    df = (frame(spark, good[:23], "short")
          .unionByName(frame(spark, [None] + good[1:], "gap"))
          .unionByName(frame(spark, [0] + good[1:], "zero")))
    out = collect(seasonal.decompose(df, KEYS))
    status = out.groupby("cat_code")["status"].unique().to_dict()
    assert list(status["short"]) == ["too_short"]
    assert list(status["gap"]) == ["has_null"]
    assert list(status["zero"]) == ["not_positive"]
    zero = out[out["cat_code"] == "zero"]
    assert zero["seasonal_mul"].isna().all() and zero["seasonal_add"].notna().all()
    assert out[out["cat_code"] != "zero"][["trend", "seasonal_add"]].isna().all().all()


def test_trend_of_zero_leaves_the_other_series_alone(spark):
    # The extended trend of the first series is exactly 0 at its start.
    odd = [i + 3 if i % 12 == 0 else i - 3 if i % 12 == 6 else i for i in range(36)]
    df = frame(spark, odd).union(frame(spark, [v + 10 for v in odd], "B"))
    df = df.withColumn("sales", F.greatest("sales", F.lit(0.5)))
    assert seasonal.decompose(df, KEYS).count() == 72
    assert len(seasonal.decompose(df, KEYS).collect()) == 72

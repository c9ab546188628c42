"""Downturns and co-movement on small made-up series."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from salestide.plans import cycles


def series_of(spark, name, averages):
    """A series whose mean over twelve months takes the given values."""
    sales = [float(averages[0])] * 12
    for before, after in zip(averages, averages[1:]):
        sales.append(sales[-12] + 12 * (after - before))
    rows = [(1, "store", name, dt.date(2000 + m // 12, m % 12 + 1, 1), float(s)) for m, s in enumerate(sales)]
    return spark.createDataFrame(rows, "book_id long, kind string, series string, sales_date date, sales double")


def test_downturns_have_peak_trough_and_recovery(spark):
    month = [dt.date(2000 + m // 12, m % 12 + 1, 1) for m in range(40)][11:]
    averages = [100, 90, 80, 95, 100, 120, 119.99999, 110, 110, 115]
    want = [(month[0], month[2], month[4], pytest.approx(-0.2)), (month[6], month[7], None, pytest.approx(110 / 120 - 1))]
    for factor in (1, 2):
        found = cycles.downturns(series_of(spark, "a", [factor * a for a in averages])).orderBy("peak_date")
        assert [tuple(r)[3:] for r in found.collect()] == want
    # From a peak of zero there is no depth, and a short series has no average.
    assert [r["depth"] for r in cycles.downturns(series_of(spark, "b", [0, -1, 0])).collect()] == [None]
    assert cycles.downturns(series_of(spark, "c", [5]).where("sales_date > '2000-01-01'")).count() == 0


def test_comovement_uses_common_dates_only(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=20), rng.normal(size=20)
    dates = [dt.date(2000, 1, 1) + dt.timedelta(days=31 * i) for i in range(20)]
    rows = [(1, "10", d, float(x)) for d, x in zip(dates, a)]
    rows += [(1, "9", d, float(x) if i % 4 else None) for i, (d, x) in enumerate(zip(dates, b))]
    rows += [(1, "flat", d, 0.5) for d in dates] + [(1, "once", dates[1], 1.0), (2, "10", dates[0], 1.0)]
    found = cycles.comovement(spark.createDataFrame(rows, "book_id long, cat_code string, sales_date date, change double"))
    both = np.arange(20) % 4 > 0
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "10", "9", 15, pytest.approx(np.corrcoef(a[both], b[both])[0, 1])), (1, "10", "flat", 20, None),
        (1, "10", "once", 1, None), (1, "9", "flat", 15, None), (1, "9", "once", 1, None), (1, "flat", "once", 1, None)]


def test_jobs_cover_stored_series(spark, small_dir):
    assert {r["kind"] for r in cycles.sales_downturns(spark, small_dir).select("kind").distinct().collect()} <= {"store", "combined"}
    odd = os.path.join(os.path.dirname(small_dir), "odd")
    for folder in (small_dir, odd):
        found = cycles.category_comovement(spark, folder).toPandas()
        assert not found.duplicated(["book_id", "code_a", "code_b"]).any() and (found["code_a"] < found["code_b"]).all()

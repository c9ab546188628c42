"""Roll-ups, growth levels, reconciled forecasts, crawls and report runs on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from salestide.plans import downloads, forecast, growth, reconciled, report_set, reports, unusual

STORE = "book_id long, cat_code string, sales_date date, sales long"
TREE = "cat_code string, parent_code string, depth int"


def month(i: int, start: int = 2000) -> dt.date:
    return dt.date(start + i // 12, i % 12 + 1, 1)


def test_rollup_counts_the_finest_sales_once(spark):
    tree = spark.createDataFrame(
        [("1", None, 1), ("11", "1", 2), ("12", "1", 2), ("121", "12", 3), ("x", "y", 1), ("y", "x", 2)], TREE)
    sales = {"1": 100, "11": 30, "12": 50, "121": 45, "x": 7, "unlisted": 9}
    rows = [(1, code, month(0), s) for code, s in sales.items()]
    # Of repeated months the largest counts, and null months do not.
    rows += [(1, "11", month(0), 20), (1, "11", month(1), None), (2, "121", month(0), 5), (3, "1", month(0), None)]
    found = {(r["book_id"], r["cat_code"]): tuple(r)[3:]
             for r in growth.rollup(spark.createDataFrame(rows, STORE), tree).collect()}
    assert found == {(1, "1"): (100, 75, 2), (1, "11"): (30, 30, 1), (1, "12"): (50, 45, 1), (1, "121"): (45, 45, 1),
                     (2, "1"): (None, 5, 1), (2, "12"): (None, 5, 1), (2, "121"): (5, 5, 1)}


def test_growth_parts_add_up(spark):
    tree = spark.createDataFrame([("1", None, 1), ("2", None, 1), ("21", "2", 2)], TREE)
    yearly = {(1, "1"): (100, 110), (1, "2"): (100, 130), (5, "1"): (10, 12), (5, "2"): (30, 36), (5, "21"): (1, 9)}
    rows = [(b, c, month(12 * y + m), s) for (b, c), years in yearly.items() for y, s in enumerate(years) for m in range(12)]
    # An eleventh month alone makes no year.
    rows += [(6, "1", month(m), 5) for m in range(23)]
    (row,) = growth.growth_parts(spark.createDataFrame(rows, STORE), tree).collect()
    assert tuple(row)[:5] == (5, 2001, 2, 480, 96)
    assert tuple(row)[5:] == pytest.approx((480 * 0.2, 120 * -0.1 + 360 * 0.1, 144 - 132 + 432 - 468))
    assert sum(tuple(row)[5:]) == pytest.approx(row["change"])


def test_outliers_do_not_depend_on_scale(spark):
    for factor in (1, 2):
        rows = [(1, "store", "a", month(i), factor * (1000 if i == 30 else 100)) for i in range(72)]
        rows += [(1, "store", "short", month(i), i) for i in range(36)]
        values = spark.createDataFrame(rows, "book_id long, kind string, series string, sales_date date, sales long")
        assert [tuple(r)[3:] for r in unusual.outliers(values).collect()] == [(month(30), 1000 * factor, 100 * factor, 9.0)]


def cheapest_cut(x):
    """All cuts into runs of twelve or more, compared one by one."""
    charge = 3 * np.median(np.abs(np.diff(x))) * np.log(len(x))

    def cuts(start):
        if start == len(x):
            yield []
        for end in range(start + 12, len(x) + 1):
            for rest in cuts(end):
                yield [start, *rest]

    def cost(cut):
        return sum(np.abs(x[s:e] - np.median(x[s:e])).sum() + charge for s, e in zip(cut, [*cut[1:], len(x)]))

    priced = [(cost(cut), cut) for cut in cuts(0)]
    low = min(priced)[0]
    return min((len(cut), cut) for c, cut in priced if c <= low + 1e-9)[1]


def test_level_starts_equal_the_cheapest_of_all_cuts():
    rng = np.random.default_rng(3)
    for n in (12, 23, 24, 31, 47, 55):
        for step in (0, 1, 4):
            x = np.round(rng.normal(size=n), 1) + step * (np.arange(n) >= n // 2)
            assert unusual.level_starts(x) == cheapest_cut(x)
    # Without noise a run costs nothing, so ties are broken by the number of runs.
    assert unusual.level_starts(np.repeat([0.5], 40)) == [0]


def test_level_shifts_of_a_series(spark):
    rows = [(1, "a", month(i), 0.1 if i < 24 else -0.1) for i in range(48)] + [(1, "a", month(48), None)]
    rows += [(1, "short", month(i), 0.1) for i in range(11)]
    changes = spark.createDataFrame(rows, "book_id long, cat_code string, sales_date date, change double")
    found = unusual.level_shifts(changes).orderBy("start_date").collect()
    assert [tuple(r) for r in found] == [(1, "a", month(0), month(23), 24, 0.1), (1, "a", month(24), month(47), 24, -0.1)]
    assert unusual.level_shifts(changes.limit(0)).count() == 0


def test_parents_equal_their_parts(spark):
    day = month(0)
    rows = [
        (1, "1", "whole", day, 100.0, None, None), (1, "1", "rest", day, 20.0, None, 3), (1, "11", "whole", day, 60.0, "1", None),
        (1, "12", "whole", day, 30.0, "1", None), (1, "13", "whole", day, 0.0, "1", None), (1, "2", "whole", day, 8.0, None, None),
        # A child without a forecast frees its parent.
        (2, "1", "whole", day, 9.0, None, None), (2, "1", "rest", day, 1.0, None, 2), (2, "11", "whole", day, 2.0, "1", None)]
    found = {tuple(r)[:3]: r["reconciled"] for r in reconciled.reconcile_forecasts(spark.createDataFrame(
        rows, "book_id long, cat_code string, part string, sales_date date, forecast double, parent_code string, "
              "n_children long")).collect()}
    up, down = 1 + 10 / 210, 1 - 10 / 210
    want = {(1, "1", "whole"): 100 * up, (1, "1", "rest"): 20 * down, (1, "11", "whole"): 60 * down,
            (1, "12", "whole"): 30 * down, (1, "13", "whole"): 0, (1, "2", "whole"): 8,
            (2, "1", "whole"): 9, (2, "1", "rest"): 1, (2, "11", "whole"): 2}
    assert found == pytest.approx(want)


def test_reconciled_categories_start_from_their_own_forecasts(spark, odd_dir):
    found = reconciled.reconciled_forecasts(spark, odd_dir).toPandas()
    alone = forecast.forecast_monthly(spark, odd_dir).where("status = 'ok'").toPandas()
    keys = ["book_id", "cat_code", "sales_date"]
    both = found[found["part"] == "whole"].merge(alone, on=keys, how="outer", suffixes=("", "_alone"))
    assert len(both) > 0 and np.allclose(both["forecast"], both["forecast_alone"])


def test_crawls_pass_midnight_and_forgive_retries(spark):
    at = dt.datetime(2020, 5, 1, 23, 50)
    minutes = [(0, "2019", 200), (5, "2020 ", 503), (25, "2020", 200), (85, "2018", 404), (146, "2018", 200), (146, "2018", 200)]
    fetches = spark.createDataFrame([(1, s, at + dt.timedelta(minutes=m), status) for m, s, status in minutes],
                                    "book_id long, sheet_name string, fetched_at timestamp_ntz, http_status int")
    found = downloads.crawls(fetches).orderBy("started_at").collect()
    assert [tuple(r)[3:] for r in found] == [(4, 3, 2, 1), (2, 1, 0, 0)]
    assert found[0]["ended_at"] == at + dt.timedelta(minutes=85)


def test_report_run_saves_each_report(spark, odd_dir, scratch):
    folder, codes = os.path.join(scratch, "saved"), ["4423", "4424"]
    found = report_set.analysis_reports(spark, odd_dir, from_year=2005, to_year=2012, codes=codes, save_to=folder).toPandas()
    assert sorted(os.listdir(folder)) == sorted(f.__name__ for f in (
        *report_set.TRENDS, *report_set.BY_CODE, *report_set.SHARES))
    assert {d.year for d in found["sales_date"]} <= set(range(2005, 2013))
    assert set(found["series"]) <= {*codes, reports.HEADLINE}
    years = report_set.stored_years(spark, odd_dir, os.path.join(scratch, "years"), 2005, 2012)
    alone = reports.compare_monthly(spark, years, codes).where(F.col("sales").isNotNull())
    same = found[(found["report"] == "compare_monthly") & found["value"].notna()]
    assert len(same) == alone.count() > 0
    assert same["value"].sum() == pytest.approx(alone.agg(F.sum("sales")).first()[0])

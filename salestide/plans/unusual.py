"""Unusual months of stored series, and lasting changes in how fast they grow."""

from __future__ import annotations

from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .reports import change_same_month_last_year

SERIES = ["book_id", "kind", "series"]
# So many neighbouring years say what is usual for a calendar month.
YEARS = 3
# A level of growth must last for a year at least.
SHORTEST = 12
# Costs that differ by less are equal.
EQUAL = 1e-9


def outliers(values: DataFrame, limit: float = 8.0) -> DataFrame:
    """Months far from the median of the same calendar month in the three nearest years.

    ``values`` has ``book_id``, ``kind``, ``series``, ``sales_date`` and
    ``sales``. A month is listed if its relative deviation is more than
    ``limit`` times the series' median deviation. Months with fewer than three
    other years, or usually 0, are not judged.
    """
    months = values.where(F.col("sales").isNotNull()).groupBy(*SERIES, "sales_date").agg(F.max("sales").alias("value"))
    years = Window.partitionBy(*SERIES, F.month("sales_date")).orderBy("sales_date")
    near = [F.struct(F.abs(F.year(step("sales_date", k).over(years)) - F.year("sales_date")).alias("distance"),
                     step("sales_date", k).over(years).alias("at"), step("value", k).over(years).alias("value"))
            for step in (F.lag, F.lead) for k in range(1, YEARS + 1)]
    nearest = F.slice(F.array_sort(F.filter(F.array(*near), lambda n: n["at"].isNotNull())), 1, YEARS)
    judged = months.withColumn("near", nearest).where(F.size("near") == YEARS).withColumn(
        "usual", F.sort_array(F.col("near.value"))[YEARS // 2]).where("usual <> 0").withColumn(
        "deviation", F.col("value") / F.col("usual") - 1)
    spread = F.median(F.abs("deviation")).over(Window.partitionBy(*SERIES))
    return judged.withColumn("spread", spread).where(F.abs("deviation") > limit * F.col("spread")).select(
        *SERIES, "sales_date", "value", "usual", "deviation")


def outlier_months(spark: SparkSession, data_dir: str, limit: float = 8.0) -> DataFrame:
    """Stored months far from what is usual for their series and calendar month."""
    store = read_table(spark, data_dir, "store_months").select(
        "book_id", F.lit("store").alias("kind"), F.col("cat_code").alias("series"), "sales_date", "sales")
    combined = read_table(spark, data_dir, "combined_months").select(
        "book_id", F.lit("combined").alias("kind"), F.col("cat_name").alias("series"), "sales_date", "sales")
    return outliers(store.union(combined), limit)


def run_costs(x: np.ndarray) -> np.ndarray:
    """For every start s and end e, the sum of distances of x[s:e] to their median, at [s, e]."""
    costs = np.full((len(x), len(x) + 1), np.inf)
    for s in range(len(x)):
        seen: list[float] = []
        cost = median = 0.0
        for e, value in enumerate(x[s:].tolist(), s + 1):
            insort(seen, value)
            # The middle value of an odd number stays a median when one more is added.
            if len(seen) % 2:
                median = seen[len(seen) // 2]
            cost += abs(value - median)
            costs[s, e] = cost
    return costs


def level_starts(x: np.ndarray) -> list[int]:
    """Where the runs of the cheapest cut of ``x`` start.

    Cuts are found from the end backwards. Of equally cheap ones the one with
    the fewest runs counts, then the one whose runs start earliest.
    """
    n = len(x)
    charge = 3 * np.median(np.abs(np.diff(x))) * np.log(n)
    costs = run_costs(x)
    best, runs, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[n] = 0
    for s in range(n - SHORTEST, -1, -1):
        total = costs[s, s + SHORTEST:] + charge + best[s + SHORTEST:]
        equal = np.flatnonzero(total <= total.min() + EQUAL) + s + SHORTEST
        following[s] = equal[np.argmin(runs[equal])]
        best[s], runs[s] = total.min(), runs[following[s]] + 1
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(following[starts[-1]])
    return starts


def _levels_of_series(changes: pd.DataFrame) -> pd.DataFrame:
    changes = changes.sort_values("sales_date", ignore_index=True)
    starts = level_starts(changes["change"].to_numpy()) if len(changes) >= SHORTEST else []
    found = [(part["book_id"].iloc[0], part["cat_code"].iloc[0], part["sales_date"].iloc[0], part["sales_date"].iloc[-1],
              len(part), part["change"].median()) for part in (
                  changes.iloc[s:e] for s, e in zip(starts, [*starts[1:], len(changes)]))]
    return pd.DataFrame(found, columns=["book_id", "cat_code", "start_date", "end_date", "n_months", "growth"])


def level_shifts(changes: DataFrame) -> DataFrame:
    """Runs of at least a year in which a series' yearly change keeps to one level.

    ``changes`` has ``book_id``, ``cat_code``, ``sales_date`` and ``change``, one
    row per date. The cut into runs depends on all months of a series at once,
    so each series, bounded by its months, is cut in one task.
    """
    return changes.where(F.col("change").isNotNull()).groupBy("book_id", "cat_code").applyInPandas(
        _levels_of_series, "book_id long, cat_code string, start_date date, end_date date, n_months long, growth double")


def sales_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the yearly growth of each stored series moved to a lasting new level."""
    return level_shifts(change_same_month_last_year(spark, data_dir))

"""Forecasts of all categories in which parents equal the sum of their parts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, tasks_for
from .forecast import seasonal_growth_forecast
from .growth import monthly_values
from .reports import prepared_store_series

RECONCILED = "book_id long, cat_code string, part string, sales_date date, forecast double, reconciled double"


def rests(store: DataFrame, tree: DataFrame) -> DataFrame:
    """What each parent sells beyond its children, on dates where all of them have a value.

    ``n_children`` is the number of its children with rows in the workbook.
    """
    values = monthly_values(store)
    parents = tree.where("parent_code IS NOT NULL").select("cat_code", "parent_code")
    held = store.select("book_id", "cat_code").distinct().join(parents, "cat_code").groupBy(
        "book_id", "parent_code").agg(F.count(F.lit(1)).alias("n_children"))
    below = values.join(parents, "cat_code").groupBy("book_id", "parent_code", "sales_date").agg(
        F.sum("sales").alias("below"), F.count(F.lit(1)).alias("n"))
    complete = below.join(held, ["book_id", "parent_code"]).where("n = n_children").withColumnRenamed(
        "parent_code", "cat_code")
    return complete.join(values, ["book_id", "cat_code", "sales_date"]).select(
        "book_id", "cat_code", "sales_date", (F.col("sales") - F.col("below")).alias("sales"), "n_children")


def _agreeing(day: pd.DataFrame) -> pd.DataFrame:
    """Adjust one workbook's forecasts of one date: least squares, weighted by 1 / |forecast|."""
    forecast, whole = day["forecast"].to_numpy(), (day["part"] == "whole").to_numpy()
    conditions = []
    for at in np.flatnonzero(~whole):
        parent = whole & (day["cat_code"] == day["cat_code"].iloc[at]).to_numpy()
        children = whole & (day["parent_code"] == day["cat_code"].iloc[at]).to_numpy()
        if parent.any() and children.sum() == day["n_children"].iloc[at]:
            conditions.append(parent.astype(float) - children - (np.arange(len(day)) == at))
    reconciled = forecast
    if conditions:
        sums, weight = np.array(conditions), np.abs(forecast)
        step = np.linalg.lstsq((sums * weight) @ sums.T, sums @ forecast, rcond=None)[0]
        reconciled = forecast - weight * (sums.T @ step)
    return day[["book_id", "cat_code", "part", "sales_date", "forecast"]].assign(reconciled=reconciled)


def reconcile_forecasts(forecasts: DataFrame) -> DataFrame:
    """Change forecasts as little as possible so that every parent equals its children plus its rest.

    ``forecasts`` has ``book_id``, ``cat_code``, ``part`` ('whole' or 'rest'),
    ``sales_date``, ``forecast``, ``parent_code`` and, for rests, the
    ``n_children`` of the parent. Parents of which a part has no forecast set no
    condition. One workbook's date has at most two rows per category of the tree,
    so each is solved in one task.
    """
    return forecasts.groupBy("book_id", "sales_date").applyInPandas(_agreeing, RECONCILED)


def reconciled_forecasts(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """The next months of every stored category and of what parents sell beyond their children."""
    store, tree = read_table(spark, data_dir, "store_months"), read_table(spark, data_dir, "category_tree")
    rest = rests(store, tree)

    def parts(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("book_id", F.struct("cat_code", F.lit(part).alias("part")).alias("cat_code"), "sales_date", "sales")

    # Rests are series like any other, on the calendar of their workbook.
    series = prepared_store_series(parts(store, "whole").union(parts(rest, "rest")), tasks=2 * tasks_for(store))
    forecasts = seasonal_growth_forecast(series, ["book_id", "cat_code"], horizon).where("status = 'ok'").select(
        "book_id", "cat_code.cat_code", "cat_code.part", "sales_date", "forecast")
    children = rest.groupBy("book_id", "cat_code").agg(F.max("n_children").alias("n_children"))
    return reconcile_forecasts(forecasts.join(tree.select("cat_code", "parent_code"), "cat_code", "left").join(
        children, ["book_id", "cat_code"], "left"))

"""Forecasts of monthly store sales: seasonal naive with year-over-year
growth.

For each filled store series with at least two years of history, the
forecast ``h`` months past the last month is the value of the same calendar
month in the last observed year, scaled by the growth of the last twelve
months over the twelve before them (applied once per year ahead). It keeps
each category's seasonal shape and its recent trend, needs no model fitting,
and runs as per-series windows: the last row of each series carries its last
twelve values (a bounded array) and emits the forecast rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .reports import prepared_store_series
from .reports import _store as store_table

SERIES = ["book_id", "cat_code"]


def seasonal_growth_forecast(filled: DataFrame, keys: Sequence[str], horizon: int = 12,
                             time: str = "sales_date", value: str = "sales") -> DataFrame:
    """Forecast rows ``(keys, sales_date, forecast, horizon)`` for months
    1..``horizon`` after each series' last month, with ``status`` 'ok'. A
    series that cannot be forecast has one row without a month, and its
    status says why: 'too_short' (under 24 months), 'has_null' or
    'zero_base' (its last two years have a NULL, or the first is all 0)."""
    w = Window.partitionBy(*keys).orderBy(time)
    last12 = w.rowsBetween(-11, 0)
    prev12 = w.rowsBetween(-23, -12)
    staged = filled.select(
        *keys, time,
        F.row_number().over(w.orderBy(F.col(time).desc())).alias("_from_end"),
        F.count("*").over(Window.partitionBy(*keys)).alias("_n"),
        F.collect_list(value).over(last12).alias("_base"),
        F.sum(value).over(last12).alias("_recent"),
        F.sum(value).over(prev12).alias("_before"),
        F.count(value).over(w.rowsBetween(-23, 0)).alias("_present"),
    )
    status = (F.when(F.col("_n") < 24, "too_short").when(F.col("_present") < 24, "has_null")
              .when(F.col("_before") == 0, "zero_base").otherwise("ok"))
    last = staged.where(F.col("_from_end") == 1).withColumn("status", status)
    growth = F.try_divide("_recent", "_before")
    steps = F.when(F.col("status") == "ok", F.sequence(F.lit(1), F.lit(horizon)))
    out = last.select(*keys, F.col(time).alias("_last"), "_base", growth.alias("_g"), "status",
                      F.explode_outer(steps).alias("horizon"))
    years_ahead = F.floor((F.col("horizon") - 1) / 12) + 1
    base = F.try_element_at("_base", ((F.col("horizon") - 1) % 12 + 1).cast("int"))
    return out.select(
        *keys,
        F.add_months("_last", F.col("horizon")).alias(time),
        (base * F.pow(F.col("_g"), years_ahead)).alias("forecast"),
        F.col("horizon").cast("int").alias("horizon"),
        "status",
    )


def forecast_monthly(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """The next ``horizon`` months of every stored store series, on the full
    calendar of its workbook."""
    return seasonal_growth_forecast(prepared_store_series(store_table(spark, data_dir)), SERIES, horizon)


def forecast_errors(store: DataFrame, cut: str = "2020-01-01") -> DataFrame:
    """How far forecasts made at ``cut`` miss the months that followed.

    One row per series with a value from ``cut`` on: ``n_months`` of them,
    the sum of absolute errors over the sum of absolute values (``error``),
    and the same when each month repeats the latest earlier value of its
    calendar month (``baseline_error``). An error is NULL when a month has no
    forecast or all values are 0.
    """
    values = store.where(F.col("sales").isNotNull()).groupBy(*SERIES, "sales_date").agg(F.max("sales").alias("sales"))
    actual = values.where(F.col("sales_date") >= F.lit(cut).cast("date"))
    history = store.where(F.col("sales_date") < F.lit(cut).cast("date"))
    # Forecasts must reach from the earliest end of a history to the last month.
    first = history.groupBy("book_id").agg(F.max("sales_date").alias("d")).agg(F.min("d")).first()[0]
    last = actual.agg(F.max("sales_date")).first()[0]
    months = max(1, (last.year - first.year) * 12 + last.month - first.month) if first and last else 1
    forecast = seasonal_growth_forecast(prepared_store_series(history), SERIES, months).select(
        *SERIES, "sales_date", "forecast")
    same_month = values.where(F.col("sales_date") < F.lit(cut).cast("date")).groupBy(
        *SERIES, F.month("sales_date").alias("month")).agg(F.max_by("sales", "sales_date").alias("baseline"))
    both = (actual.join(forecast, [*SERIES, "sales_date"], "left").withColumn("month", F.month("sales_date"))
            .join(same_month, [*SERIES, "month"], "left"))

    def error(column: str) -> Column:
        missed = F.sum(F.abs(F.col(column) - F.col("sales")))
        return F.when(F.count(column) == F.count("sales"), F.try_divide(missed, F.sum(F.abs("sales")))).cast("double")

    return both.groupBy(*SERIES).agg(F.count("sales").alias("n_months"), error("forecast").alias("error"),
                                     error("baseline").alias("baseline_error"))


def forecast_accuracy(spark: SparkSession, data_dir: str, cut: str = "2020-01-01") -> DataFrame:
    """The errors of forecasts of every stored store series made at ``cut``."""
    return forecast_errors(store_table(spark, data_dir), cut)

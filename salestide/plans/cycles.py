"""Downturns of stored series, and how far categories move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import series
from ..sources.tables import read_table
from .reports import change_same_month_last_year, rolling_unsmoothed

SERIES = ["book_id", "kind", "series"]
# A year of months smooths the seasons out.
MONTHS = 12
# Sales this much below their peak, as a share of it, are not down yet.
TOLERANCE = 1e-6
# Changes that stay within this span count as constant.
CONSTANT = 1e-9


def downturns(sales: DataFrame) -> DataFrame:
    """Unbroken runs of months in which a series' yearly average stays below its peak.

    ``sales`` has ``book_id``, ``kind``, ``series``, ``sales_date`` and
    ``sales``, one row per date. Months without a full year of values up to
    them are skipped. ``recovery_date`` is null while a downturn lasts.
    """
    in_order = Window.partitionBy(*SERIES).orderBy("sales_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    mean = series.trailing_mean(sales, SERIES, MONTHS).where(F.col("ma").isNotNull())
    peaks = mean.withColumn("peak", F.max("ma").over(so_far)).withColumn(
        "down", F.col("ma") < F.col("peak") - TOLERANCE * F.abs("peak"))
    # Months that are not down number the runs between them.
    runs = peaks.withColumns({
        "run": F.count_if(~F.col("down")).over(so_far), "before": F.lag("sales_date").over(in_order),
        "after": F.lead("sales_date").over(in_order)}).where("down")
    lowest = F.min(F.struct("ma", "sales_date"))
    return runs.groupBy(*SERIES, "run").agg(
        F.min("before").alias("peak_date"), lowest.alias("lowest"), F.max("peak").alias("peak"),
        F.max_by("after", "sales_date").alias("recovery_date")).select(
        *SERIES, "peak_date", F.col("lowest.sales_date").alias("trough_date"), "recovery_date",
        F.when(F.col("peak") != 0, F.col("lowest.ma") / F.col("peak") - 1).alias("depth"))


def sales_downturns(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each stored series left its peak, how deep it fell and when it recovered."""
    store = rolling_unsmoothed(spark, data_dir).select(
        "book_id", F.lit("store").alias("kind"), F.col("cat_code").alias("series"), "sales_date", "sales")
    keys = ["book_id", "cat_name"]
    combined = series.fill_linear(series.one_per_date(read_table(spark, data_dir, "combined_months"), keys), keys)
    return downturns(store.union(combined.select(
        "book_id", F.lit("combined").alias("kind"), F.col("cat_name").alias("series"), "sales_date", "sales")))


def comovement(changes: DataFrame) -> DataFrame:
    """Correlation of the changes of every two categories of a workbook, over the dates that both have.

    ``changes`` has ``book_id``, ``cat_code``, ``sales_date`` and ``change``.
    Each date of a workbook is one row with the changes of its categories, which
    are as many as the category tree has at most, so pairs are formed within
    rows and added up before anything is shuffled. Null where fewer than two
    dates are common, or one of the changes is constant on them.
    """
    at_date = changes.where(F.col("change").isNotNull()).groupBy("book_id", "sales_date").agg(
        F.sort_array(F.collect_list(F.struct(F.col("cat_code").alias("code"), "change"))).alias("all"))
    pairs = at_date.select("book_id", F.posexplode("all").alias("at", "a"), "all").select(
        "book_id", "a", F.explode(F.expr("slice(all, at + 2, size(all))")).alias("b"))
    flat = (F.max("a.change") - F.min("a.change") <= CONSTANT) | (F.max("b.change") - F.min("b.change") <= CONSTANT)
    found = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(
        F.covar_pop("a.change", "b.change"), F.stddev_pop("a.change") * F.stddev_pop("b.change"))))
    return pairs.groupBy("book_id", F.col("a.code").alias("code_a"), F.col("b.code").alias("code_b")).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.when((F.count(F.lit(1)) > 1) & ~flat, found).alias("correlation"))


def category_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the yearly changes of a workbook's store categories move together."""
    return comovement(change_same_month_last_year(spark, data_dir))

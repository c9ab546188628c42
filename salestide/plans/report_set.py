"""All analysis reports in one run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table, table_path
from . import reports

# Each report and the column that it is about.
TRENDS = {reports.trend_monthly: "sales", reports.trend_annual: "sales", reports.trend_deseasonalized: "trend"}
BY_CODE = {
    reports.compare_monthly: "sales", reports.compare_annual: "sales", reports.change_monthly: "change",
    reports.change_annual: "change", reports.rolling_unsmoothed: "sales", reports.rolling_5ma: "ma",
    reports.rolling_12ma: "ma"}
SHARES = {reports.share_monthly: "share", reports.share_annual: "share"}


def stored_years(spark: SparkSession, data_dir: str, folder: str, from_year: int | None, to_year: int | None) -> str:
    """Write the stored rows of the chosen years to ``folder``, once for all reports that read them."""
    for name in ("store_months", "combined_months"):
        rows = read_table(spark, data_dir, name)
        # Comparing dates, not their years, lets the scan skip what it can.
        if from_year is not None:
            rows = rows.where(F.col("sales_date") >= F.make_date(F.lit(from_year), F.lit(1), F.lit(1)))
        if to_year is not None:
            rows = rows.where(F.col("sales_date") <= F.make_date(F.lit(to_year), F.lit(12), F.lit(31)))
        rows.write.parquet(table_path(folder, name))
    read_table(spark, data_dir, "category_tree").write.parquet(table_path(folder, "category_tree"))
    return folder


def analysis_reports(spark: SparkSession, data_dir: str, from_year: int | None = None, to_year: int | None = None,
                     codes: Sequence[str] | None = None, save_to: str | None = None) -> DataFrame:
    """Run every analysis report for the chosen years and categories and save their tables.

    Each report's table goes to a folder of its own name under ``save_to``, or
    else under a new folder in the session's checkpoint folder. All rows come
    back as one table, read from what was saved. Share reports cover the chosen
    categories that have a parent, and trends the headline roll-up.
    """
    folder = save_to or f"{new_work_dir(spark, 'reports')}/saved"
    if from_year is not None or to_year is not None:
        data_dir = stored_years(spark, data_dir, f"{new_work_dir(spark, 'reports')}/input", from_year, to_year)
    tables = []
    for report, value in {**TRENDS, **BY_CODE, **SHARES}.items():
        name = report.__name__
        rows = report(spark, data_dir, codes) if report in BY_CODE else report(spark, data_dir)
        if report in SHARES and codes is not None:
            rows = rows.where(F.col("cat_code").isin(*codes))
        rows.write.parquet(f"{folder}/{name}")
        series = F.lit(reports.HEADLINE) if report in TRENDS else F.col("cat_code")
        tables.append(spark.read.schema(rows.schema).parquet(f"{folder}/{name}").select(
            F.lit(name).alias("report"), "book_id", series.alias("series"), "sales_date",
            F.col(value).cast("double").alias("value")))
    return reduce(DataFrame.union, tables)

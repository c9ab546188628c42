"""Cleaning jobs over the extracted store rows: triage, fill, drop, account.

Cleaning is selective: only category-years with a few missing months are
interpolated (and rounded, since stored sales are whole numbers), four-month
gaps stay as they are, and sparse years are dropped whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gaps
from ..session import new_work_dir
from ..sources.tables import Inputs
from .extract import Extraction, extraction

STORE_COLUMNS = ["book_id", "cat_code", "cat_name", "sales_date", "sales"]


def _extraction(spark: SparkSession, data_dir: str) -> Extraction:
    return extraction(Inputs(spark, data_dir))


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extraction(spark, data_dir).store.select(*STORE_COLUMNS)


def _with_actions(spark: SparkSession, data_dir: str, fill: bool = False) -> DataFrame:
    ex = _extraction(spark, data_dir)
    return gaps.with_actions(ex.store.select(*STORE_COLUMNS), fill=fill, tasks=ex.tasks)


def gap_triage(spark: SparkSession, data_dir: str, interpolate_max: int = 3,
               drop_min: int = 5) -> DataFrame:
    """Classify every store category-year by its number of missing months."""
    return gaps.triage(_store(spark, data_dir), interpolate_max, drop_min)


def clean_store_sales(spark: SparkSession, data_dir: str, interpolate_max: int = 3,
                      drop_min: int = 5, report_path: str | None = None) -> DataFrame:
    """Interpolate small gaps, keep four-month gaps, drop sparse years.

    The report of filled and dropped gaps is written to ``report_path``, or
    else to a new folder under the session's checkpoint folder."""
    ex = _extraction(spark, data_dir)
    cleaned, report = gaps.audited_clean(ex.store.select(*STORE_COLUMNS), interpolate_max, drop_min, ex.tasks)
    report.write.parquet(report_path or f"{new_work_dir(spark, 'clean')}/gap_report")
    return cleaned


def patch_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the NULLs of 'interpolate' category-years, change nothing else
    and remove nothing."""
    return (
        _with_actions(spark, data_dir, fill=True)
        .select("book_id", "cat_code", "cat_name", "sales_date", F.col("patched").alias("sales"))
    )


def drop_sparse_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every row of category-years triaged 'drop'."""
    return (
        _with_actions(spark, data_dir)
        .where(F.col("action") != "drop")
        .select(*STORE_COLUMNS)
    )


def select_flagged_groups(spark: SparkSession, data_dir: str,
                          action: str = "interpolate") -> DataFrame:
    """Every store row of the category-years carrying ``action``."""
    if action not in gaps.ACTIONS:
        raise ValueError(f"unknown action {action!r}")
    return (
        _with_actions(spark, data_dir)
        .where(F.col("action") == action)
        .select(*STORE_COLUMNS, "action")
    )


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate and drop category-years, flagging breaks in their runs."""
    return gaps.gap_runs(gap_triage(spark, data_dir))


def nulls_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing store values per workbook and year, where there are any."""
    return (
        _store(spark, data_dir)
        .groupBy("book_id", F.year("sales_date").alias("year"))
        .agg(F.count_if(F.col("sales").isNull()).alias("n_missing"))
        .where(F.col("n_missing") > 0)
    )


def nulls_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing store values per workbook and category code, where any."""
    return (
        _store(spark, data_dir)
        .groupBy("book_id", "cat_code")
        .agg(F.count_if(F.col("sales").isNull()).alias("n_missing"))
        .where(F.col("n_missing") > 0)
    )


def summary_frame(store: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per-workbook accounting of one cleaning pass, in one aggregation."""
    tagged = gaps.with_actions(store, fill=False, tasks=tasks)
    action = F.col("action")
    return tagged.groupBy("book_id").agg(
        F.count("*").alias("rows_in"),
        F.count_if(action == "drop").alias("rows_dropped"),
        F.count_if((action == "interpolate") & F.col("sales").isNull()).alias("n_interpolate"),
        F.count_if(action != "drop").alias("rows_out"),
    )


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, rows dropped, values slated for interpolation and rows out
    per workbook; rows in always equals rows out plus rows dropped."""
    ex = _extraction(spark, data_dir)
    return summary_frame(ex.store.select(*STORE_COLUMNS), ex.tasks)


def check_drop_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by cleaning must equal rows in groups marked 'drop'."""
    ex = _extraction(spark, data_dir)
    store = ex.store.select(*STORE_COLUMNS)
    return gaps.drop_accounting(store, gaps.clean(store, tasks=ex.tasks))

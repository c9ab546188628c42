"""Reconciliation of stored tables against the source extraction.

Row counts are compared within the workbook-years the extraction covers,
and annual totals published in the sheets are matched with totals
recomputed from the stored tables. Validation always re-reads the stored
tables, so it proves something about what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checks, gaps
from ..sources.tables import Inputs, read_table
from .extract import Extraction, extraction
from .stored import union_annual_totals_of

TOTALS_KEY = ["book_id", "year", "cat_name"]


def covered_years(ex: Extraction, block: str | None = None) -> DataFrame:
    """Every (book_id, year) of which the extraction has a row, of one ``block`` if given.

    A line's months all lie in its sheet's year, so lines are compared, not months."""
    rows = ex.rows if block is None else ex.rows.where(F.col("block") == block)
    return rows.select("book_id", F.col("sheet_year").alias("year")).distinct()


def _in_scope(stored: DataFrame, years: DataFrame) -> DataFrame:
    """Stored rows of the given workbook-years."""
    return stored.withColumn("year", F.year("sales_date")).join(years, ["book_id", "year"], "left_semi")


def joined_totals(ex: Extraction, store: DataFrame, combined: DataFrame) -> DataFrame:
    """Published totals matched with recomputed stored totals (inner join)."""
    published = ex.totals.where(F.col("annual_sales").isNotNull()).select(
        *TOTALS_KEY, F.col("annual_sales").alias("annual_sales_source"))
    stored = union_annual_totals_of(store, combined).withColumnRenamed("annual_sales", "annual_sales_db")
    return published.join(stored, TOTALS_KEY).select(
        *TOTALS_KEY, "annual_sales_source", "annual_sales_db")


def variance_rows(ex: Extraction, store: DataFrame, combined: DataFrame) -> DataFrame:
    return checks.variances(joined_totals(ex, store, combined))


def combined_count(ex: Extraction, combined: DataFrame, years: DataFrame | None = None) -> DataFrame:
    """Stored against extracted roll-up rows, in all covered years or ``years``."""
    return checks.count_check(
        "combined_count", expected=[(ex.combined, 1)],
        actual=[(_in_scope(combined, covered_years(ex) if years is None else years), 1)])


def store_count(ex: Extraction, store: DataFrame, years: DataFrame | None = None) -> DataFrame:
    """Stored against extracted and kept store rows, in all covered years or ``years``."""
    return checks.count_check(
        "store_count", expected=[(ex.store, 1), (gaps.rows_to_drop(ex.store), -1)],
        actual=[(_in_scope(store, covered_years(ex) if years is None else years), 1)])


def covered_variances(ex: Extraction, store: DataFrame, combined: DataFrame) -> DataFrame:
    """Annual totals that differ, within the workbook-years the extraction covers."""
    return variance_rows(ex, store, combined).join(covered_years(ex), ["book_id", "year"], "left_semi")


def validation_report(ex: Extraction, store: DataFrame, combined: DataFrame,
                      variances: DataFrame | None = None) -> DataFrame:
    """The three load checks: roll-up rows, store rows and total variances
    (found anew unless given), each within the workbook-years the extraction covers."""
    variances = covered_variances(ex, store, combined) if variances is None else variances
    return (
        combined_count(ex, combined)
        .unionByName(store_count(ex, store))
        .unionByName(checks.value_check("total_variances", 0, variances))
    )


def replaced_rows_report(ex: Extraction, store: DataFrame, combined: DataFrame) -> DataFrame:
    """The row counts of the workbook-years that a load replaces in each table.

    Unlike the full report it leaves out years of which the extraction has
    rows for the other table only: those keep their older rows.
    """
    return combined_count(ex, combined, covered_years(ex, "combined")).unionByName(
        store_count(ex, store, covered_years(ex, "store")))


# Jobs --------------------------------------------------------------------------

def _stored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "store_months"),
            read_table(spark, data_dir, "combined_months"))


def join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published totals matched with totals recomputed from both tables."""
    store, combined = _stored(spark, data_dir)
    return joined_totals(extraction(Inputs(spark, data_dir)), store, combined)


def total_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook-year-name totals whose published and stored values differ."""
    store, combined = _stored(spark, data_dir)
    return variance_rows(extraction(Inputs(spark, data_dir)), store, combined)


def check_combined_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored roll-up rows must equal extracted roll-up rows."""
    _, combined = _stored(spark, data_dir)
    return combined_count(extraction(Inputs(spark, data_dir)), combined)


def check_store_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored store rows must equal extracted store rows less dropped rows."""
    store, _ = _stored(spark, data_dir)
    return store_count(extraction(Inputs(spark, data_dir)), store)


def validate_source_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load checks against the stored tables as they are; nothing is
    written."""
    store, combined = _stored(spark, data_dir)
    return validation_report(extraction(Inputs(spark, data_dir)), store, combined)

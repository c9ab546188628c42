"""What the next load would change in the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gaps
from ..sources.tables import Inputs
from .extract import Extraction, extraction

CELL = ["table_name", "book_id", "series", "sales_date"]


def load_changes(ex: Extraction, store: DataFrame, combined: DataFrame, *,
                 interpolate_max: int = 3, drop_min: int = 5) -> DataFrame:
    """Compare the stored tables with what loading ``ex`` would leave, without writing anything.

    A cell is one month of a category or roll-up; it is the same if all its
    sales are, repeats and nulls included. Only workbook-years that the load
    would replace are listed. Both sides are dealt out by cell once and counted
    together, so nothing is joined.
    """
    cleaned = gaps.without_dropped(gaps.with_actions(ex.store, interpolate_max, drop_min, tasks=ex.tasks))

    def side(rows: DataFrame, table: str, name: str, new: bool) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), "book_id", F.col(name).alias("series"), "sales_date",
                           "sales", F.lit(new).alias("new"))

    rows = side(cleaned, "store", "cat_code", True).union(side(store, "store", "cat_code", False)).union(
        side(ex.combined, "combined", "cat_name", True)).union(side(combined, "combined", "cat_name", False))
    values = rows.repartition(*([ex.tasks] if ex.tasks else []), *CELL).groupBy(*CELL, "sales").agg(
        F.count_if("new").alias("after"), F.count_if(~F.col("new")).alias("before"))
    cells = values.groupBy(*CELL).agg(
        F.sum("after").alias("after"), F.sum("before").alias("before"),
        F.bool_or(F.col("after") != F.col("before")).alias("differs"))
    had, has = F.col("before") > 0, F.col("after") > 0
    return cells.groupBy("table_name", "book_id", F.year("sales_date").alias("year")).agg(
        F.count_if(has & ~had).alias("n_added"), F.count_if(had & ~has).alias("n_removed"),
        F.count_if(had & has & F.col("differs")).alias("n_changed"),
        F.count_if(~F.col("differs")).alias("n_same")).where("n_added + n_changed + n_same > 0")


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells that the next load would add, remove or change, by table, workbook and year."""
    i = Inputs(spark, data_dir)
    return load_changes(extraction(i), i.store_months, i.combined_months)

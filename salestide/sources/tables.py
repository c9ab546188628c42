"""Readers for the input tables, each under an explicit schema.

Reading under a fixed schema keeps the types stable whatever the files say
and lets the scan prune columns and push filters into Parquet.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.cells import CELL_COLUMNS

SCHEMAS: dict[str, T.StructType] = {
    "sheet_lines": T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("book_id", T.LongType()),
            T.StructField("sheet_name", T.StringType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("row_idx", T.IntegerType()),
        ]
        + [T.StructField(c, T.StringType()) for c in CELL_COLUMNS]
    ),
    "fetches": T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("book_id", T.LongType()),
            T.StructField("sheet_name", T.StringType()),
            T.StructField("vintage", T.DateType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("landed_at", T.TimestampNTZType()),
            T.StructField("http_status", T.IntegerType()),
        ]
    ),
    "books": T.StructType(
        [
            T.StructField("book_id", T.LongType()),
            T.StructField("area_code", T.StringType()),
            T.StructField("area_name", T.StringType()),
            T.StructField("first_year", T.IntegerType()),
            T.StructField("combined_first", T.IntegerType()),
            T.StructField("combined_last", T.IntegerType()),
            T.StructField("store_first", T.IntegerType()),
            T.StructField("store_last", T.IntegerType()),
            T.StructField("notes", T.StringType()),
        ]
    ),
    "store_months": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("book_id", T.LongType()),
            T.StructField("sales_date", T.DateType()),
            T.StructField("sales", T.LongType()),
            T.StructField("cat_name", T.StringType()),
            T.StructField("cat_code", T.StringType()),
        ]
    ),
    "combined_months": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("book_id", T.LongType()),
            T.StructField("sales_date", T.DateType()),
            T.StructField("sales", T.LongType()),
            T.StructField("cat_name", T.StringType()),
        ]
    ),
    "category_tree": T.StructType(
        [
            T.StructField("cat_code", T.StringType()),
            T.StructField("cat_name", T.StringType()),
            T.StructField("parent_code", T.StringType()),
            T.StructField("depth", T.IntegerType()),
            T.StructField("first_year", T.IntegerType()),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` under its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


# Rows of a table that one task gets, about, where all its rows are dealt out.
ROWS_PER_TASK = 250_000


def tasks_for(table: DataFrame) -> int:
    """Into how many tasks the rows of a table are dealt out.

    Adaptive execution merges small partitions into about one per core, so the
    memory that sorts and windows take in a task would grow with the table.
    Counting a stored table reads only the footers of its files.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))


class Inputs:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def tasks(self) -> int:
        """Into how many tasks rows made from sheet lines are dealt out."""
        return tasks_for(self.sheet_lines)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

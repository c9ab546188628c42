"""Jobs that read the stored store and roll-up tables: parameterised scans,
counts, annual totals, null profiles and series diagnostics.

Parameterised reads use Spark SQL with named parameter markers, so values
are always data and never query text; each code gets its own marker inside
an ``IN`` list, which keeps the predicate pushable into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import month_index
from ..operators import checks, series
from ..sources.tables import read_table

SERIES = ["book_id", "cat_code"]
STORE_COLUMNS = ["id", "book_id", "sales_date", "sales", "cat_name", "cat_code"]


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_months")


def _combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "combined_months")


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def scan_store(spark: SparkSession, store: DataFrame, codes: Sequence[str] | None = None,
               date_from: str | dt.date | None = None,
               date_to: str | dt.date | None = None) -> DataFrame:
    """Store rows for the given codes (exact text) and date range
    [date_from, date_to), with every value bound as a parameter."""
    where, args = ["TRUE"], {}
    if codes is not None:
        markers = []
        for k, code in enumerate(codes):
            args[f"code{k}"] = str(code)
            markers.append(f":code{k}")
        where.append(f"cat_code IN ({', '.join(markers)})" if markers else "FALSE")
    if date_from is not None:
        args["date_from"] = _as_date(date_from)
        where.append("sales_date >= :date_from")
    if date_to is not None:
        args["date_to"] = _as_date(date_to)
        where.append("sales_date < :date_to")
    query = f"SELECT * FROM {{store}} WHERE {' AND '.join(where)}"
    return spark.sql(query, args=args, store=store)


def table_scan(spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
               date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Stored store rows of chosen codes in a date range."""
    return scan_store(spark, _store(spark, data_dir), codes, date_from, date_to)


def select_series(spark: SparkSession, data_dir: str,
                  name: str = "All retail and food services") -> DataFrame:
    """Every stored roll-up row of one series, by exact name."""
    return spark.sql(
        "SELECT id, book_id, sales_date, sales FROM {combined} WHERE cat_name = :name",
        args={"name": name}, combined=_combined(spark, data_dir))


def date_cutoff(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01") -> DataFrame:
    """Stored store rows strictly before the cutoff, unchanged."""
    return spark.sql(
        "SELECT * FROM {store} WHERE sales_date < :cutoff",
        args={"cutoff": _as_date(cutoff)}, store=_store(spark, data_dir))


def row_counts_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named frame, one row per name (empty ones give 0)."""
    parts = [df.select(F.lit(name).alias("table_name"), F.lit(1).alias("n")) for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counted = union.groupBy("table_name").agg(F.count("n").alias("row_count"))
    names = F.array(*[F.lit(n) for n in tables])
    every = counted.sparkSession.range(1).select(F.explode(names).alias("table_name"))
    return every.join(counted, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each stored table, NULL sales and repeats included."""
    return row_counts_of({"store_months": _store(spark, data_dir),
                          "combined_months": _combined(spark, data_dir)})


def annual_totals_of(df: DataFrame) -> DataFrame:
    """Sum by workbook, calendar year and name; an all-NULL group is NULL."""
    return df.groupBy("book_id", F.year("sales_date").alias("year"), "cat_name").agg(
        F.sum("sales").alias("annual_sales"))


def annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored store sales summed by workbook, year and category name."""
    return annual_totals_of(_store(spark, data_dir))


def sort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual totals ordered by year, name (binary order), then workbook."""
    return annual_totals(spark, data_dir).orderBy("year", "cat_name", "book_id")


def union_annual_totals_of(store: DataFrame, combined: DataFrame) -> DataFrame:
    return annual_totals_of(store).unionByName(annual_totals_of(combined)).distinct()


def union_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct union of both stored tables' annual totals."""
    return union_annual_totals_of(_store(spark, data_dir), _combined(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every column of both stored tables."""
    return checks.null_counts(_store(spark, data_dir), "store_months").unionByName(
        checks.null_counts(_combined(spark, data_dir), "combined_months"))


def duplicate_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store series holding more than one row for the same month."""
    return (
        _store(spark, data_dir)
        .groupBy(*SERIES, "sales_date")
        .agg(F.count("*").alias("n_rows"), F.min("sales").alias("min_sales"),
             F.max("sales").alias("max_sales"),
             F.count_distinct("sales").alias("n_distinct_sales"))
        .where(F.col("n_rows") > 1)
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, rows, NULLs, missing months and repeated months per series."""
    agg = _store(spark, data_dir).groupBy(*SERIES).agg(
        F.min("sales_date").alias("first_date"),
        F.max("sales_date").alias("last_date"),
        F.count("*").alias("n_rows"),
        F.count_if(F.col("sales").isNull()).alias("n_null"),
        F.count_distinct(month_index("sales_date")).alias("_months"),
    )
    span = month_index("last_date") - month_index("first_date") + 1
    return agg.select(
        *SERIES, "first_date", "last_date", "n_rows", "n_null",
        (span - F.col("_months")).cast("bigint").alias("n_missing_months"),
        (F.col("n_rows") - F.col("_months")).alias("n_repeated"),
    )


def hierarchy_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parent's monthly value against the sum of its present children."""
    values = series.one_per_date(_store(spark, data_dir), SERIES)
    tree = read_table(spark, data_dir, "category_tree")
    # The category tree is a fixed-size dimension, safe to broadcast.
    pairs = F.broadcast(tree.where(F.col("parent_code").isNotNull()).select("cat_code", "parent_code"))
    kids = (
        values.join(pairs, "cat_code")
        .groupBy("book_id", "parent_code", "sales_date")
        .agg(F.sum("sales").alias("_sum"), F.count("*").cast("int").alias("n_children"),
             F.count_if(F.col("sales").isNull()).alias("_nulls"))
    )
    parents = values.select("book_id", F.col("cat_code").alias("parent_code"), "sales_date",
                            F.col("sales").alias("parent_sales"))
    children = F.when(F.col("_nulls") == 0, F.col("_sum"))
    return (
        parents.join(kids, ["book_id", "parent_code", "sales_date"])
        .select("book_id", "parent_code", "sales_date", "parent_sales",
                children.alias("children_sales"), "n_children",
                (F.col("parent_sales") - children).alias("diff"))
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the store table that break its constraints."""
    return checks.constraint_violations(_store(spark, data_dir))

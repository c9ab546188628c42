"""salestide: monthly retail-sales panels as Spark DataFrame jobs.

The library turns yearly spreadsheet downloads (one grid per workbook and
sheet year) into long monthly tables, repairs gaps, loads and reconciles the
stored tables, and computes the time-series reports built on them: annual
roll-ups, period-over-period change, shares of a parent category, moving
averages and classical seasonal decomposition.

Every operator is DataFrame-in, DataFrame-out and keyed by series, so one job
handles any number of workbooks and categories. Sub-packages:

- ``functions``: column expressions (cell parsing, name cleaning, dates).
- ``sources``: table readers, sheet selection and the stored-table store.
- ``operators``: reusable series, gap, aggregation and check operators.
- ``plans``: the named jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the ingest jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

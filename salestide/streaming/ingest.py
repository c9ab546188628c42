"""Structured Streaming versions of the ingest jobs.

Sheet lines and download records arrive as files in a landing folder, in any
order. Each job is a streaming query with a checkpoint folder, so a stopped
job restarts from its last committed micro-batch. Sinks only add rows, and the
readers of their tables count a row once however often it was written, so a
replayed batch loses and doubles nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.cells import CELL_COLUMNS, sheet_year
from ..session import new_work_dir
from ..sources import sheets
from ..sources.tables import SCHEMAS, read_table

LATEST_COLUMNS = ["book_id", "sheet_year", "row_idx", "fetch_id", "vintage"] + CELL_COLUMNS
_LINES_SCHEMA = T.StructType(
    [T.StructField("book_id", T.LongType()), T.StructField("sheet_year", T.IntegerType()),
     T.StructField("row_idx", T.IntegerType()), T.StructField("fetch_id", T.LongType()),
     T.StructField("fetched_at", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in CELL_COLUMNS]
)
_DOWNLOADS = "book_id bigint, sheet_year int, fetch_id bigint, fetched_at timestamp_ntz"


def landing_stream(spark: SparkSession, folder: str, table: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """One table in ``folder`` as a stream, read under its fixed schema: the
    files ``<table>*.parquet``, and the part files in folders of such names."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table}*.parquet")


@dataclass
class StreamPaths:
    """Where a streaming job keeps its result table and its checkpoint."""

    result: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> StreamPaths:
        root = new_work_dir(spark, purpose)
        return cls(f"{root}/result", f"{root}/checkpoint")


class LatestSheetUpsert:
    """foreachBatch sink keeping, per workbook and sheet year, the lines of
    the best download seen so far (newest vintage, then latest download,
    then largest id).

    Each batch adds its lines as they are, and beside them its downloads with
    their vintages. ``current`` picks the lines of the best downloads, so a
    late, older vintage never replaces a newer one, and the text of a line
    moves only once it is picked.

    ``fetches`` returns the download records as they are now. Downloads whose
    record has not arrived wait beside the result, in one folder per batch,
    and come back with the next batch.
    """

    def __init__(self, spark: SparkSession, fetches: Callable[[], DataFrame], result: str):
        self.spark = spark
        self.fetches = fetches
        self.result = result
        self.downloads = f"{result}-downloads"
        self.waiting = f"{result}-waiting"

    def current(self) -> DataFrame:
        lines = self.spark.read.schema(_LINES_SCHEMA).parquet(self.result)
        downloads = self.spark.read.schema(f"{_DOWNLOADS}, vintage date").parquet(self.downloads)
        best = sheets.newest_downloads(downloads).drop("fetched_at")
        return lines.join(F.broadcast(best), ["book_id", "sheet_year", "fetch_id"]).distinct()

    def ensure_table(self) -> None:
        self.spark.createDataFrame([], _LINES_SCHEMA).write.mode("append").parquet(self.result)
        self.spark.createDataFrame([], f"{_DOWNLOADS}, vintage date").write.mode("append").parquet(self.downloads)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("sheet_year", sheet_year("sheet_name")).select(*_LINES_SCHEMA.fieldNames())
        lines.write.mode("append").parquet(self.result)
        downloads = lines.select("book_id", "sheet_year", "fetch_id", "fetched_at").distinct()
        if batch_id > 0:
            downloads = downloads.unionByName(
                self.spark.read.schema(_DOWNLOADS).parquet(f"{self.waiting}/batch={batch_id - 1}"))
        fetches = self.fetches().select("fetch_id", "vintage", "http_status")
        # Taken once, so that a record that arrives meanwhile is not missed by both writes.
        found = downloads.join(fetches.withColumn("_known", F.lit(True)), "fetch_id", "left").checkpoint(eager=True)
        waiting = found.where(F.col("_known").isNull()).drop("_known", "vintage", "http_status")
        waiting.write.mode("append").parquet(f"{self.waiting}/batch={batch_id}")
        arrived = found.where(F.col("http_status") == 200).drop("_known", "http_status")
        arrived.write.mode("append").parquet(self.downloads)


def start_sheet_ingest(spark: SparkSession, landing: str, fetches: Callable[[], DataFrame], paths: StreamPaths,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Start the streaming ingest of sheet lines landing in ``landing``."""
    sink = LatestSheetUpsert(spark, fetches, paths.result)
    sink.ensure_table()
    lines = landing_stream(spark, landing, "sheet_lines", files_per_batch)
    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_sheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sheet lines of ``data_dir`` to the end and return the
    resulting newest-vintage lines."""
    paths = StreamPaths.fresh(spark, "sheet-ingest")
    fetches = lambda: read_table(spark, data_dir, "fetches")
    start_sheet_ingest(spark, data_dir, fetches, paths).awaitTermination()
    return LatestSheetUpsert(spark, fetches, paths.result).current().select(*LATEST_COLUMNS)


# Download monitor ------------------------------------------------------------------

MONITOR_SCHEMA = "book_id bigint, day date, n_downloads bigint, n_failed bigint, n_late bigint"


def counted_downloads(fetches: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Download records that landed at most ``lateness`` after their download."""
    return fetches.where(F.col("landed_at").isNotNull()
                         & (F.col("landed_at") <= F.col("fetched_at") + F.expr(f"INTERVAL {lateness}")))


def _day_counts() -> list[Column]:
    late = F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 24 HOURS")
    return [F.count("*").alias("n_downloads"), F.count_if(~F.col("http_status").eqNullSafe(200)).alias("n_failed"),
            F.count_if(late).alias("n_late")]


def closed_days(fetches: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Counts per workbook and day of a stream of records, each given out once, when the day closes.

    A day closes when a download ``lateness`` after its end has been seen.
    Records must arrive in order of landing; of an older day, closed by then,
    nothing is given out again.
    """
    # Watermarks need a zoned timestamp; download times are wall-clock times,
    # read in the session's time zone (UTC) so days do not move.
    timed = counted_downloads(fetches, lateness).withColumn("event_time", F.col("fetched_at").cast("timestamp"))
    return (timed.withWatermark("event_time", lateness)
            .groupBy("book_id", F.window("event_time", "1 day").alias("w")).agg(*_day_counts())
            .select("book_id", F.to_date("w.start").alias("day"), "n_downloads", "n_failed", "n_late"))


class DownloadMonitor:
    """Daily download counts from a stream of download records.

    ``current`` has every day so far, whatever the order of arrival. It adds
    up what each micro-batch counted, and a batch that is replayed counts once.
    ``closed`` has the days that can no longer change, each added once. Both
    resume from their checkpoints after a stop.
    """

    def __init__(self, spark: SparkSession, paths: StreamPaths):
        self.spark, self.paths = spark, paths

    def current(self) -> DataFrame:
        counts = self.spark.read.schema(f"{MONITOR_SCHEMA}, batch bigint").parquet(self.paths.result)
        return counts.distinct().groupBy("book_id", "day").agg(
            *[F.sum(c).alias(c) for c in ("n_downloads", "n_failed", "n_late")])

    def closed(self) -> DataFrame:
        return self.spark.read.schema(MONITOR_SCHEMA).parquet(f"{self.paths.result}-closed")

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        counts = counted_downloads(batch).groupBy("book_id", F.to_date("fetched_at").alias("day")).agg(*_day_counts())
        counts.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(self.paths.result)

    def run(self, folder: str, files_per_batch: int | None = None) -> None:
        """Take in every record that has arrived in ``folder`` since the last run."""
        self.spark.createDataFrame([], f"{MONITOR_SCHEMA}, batch bigint").write.mode("append").parquet(self.paths.result)
        counts = landing_stream(self.spark, folder, "fetches", files_per_batch).writeStream.foreachBatch(self._add)
        closed = closed_days(landing_stream(self.spark, folder, "fetches", files_per_batch)).writeStream.format(
            "parquet").outputMode("append").option("path", f"{self.paths.result}-closed")
        for name, writer in (("counts", counts), ("closed", closed)):
            checkpoint = f"{self.paths.checkpoint}/{name}"
            writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def stream_download_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the download records of ``data_dir`` and return daily counts."""
    monitor = DownloadMonitor(spark, StreamPaths.fresh(spark, "download-monitor"))
    monitor.run(data_dir)
    return monitor.current()


# Bad line counts -------------------------------------------------------------------

QUARANTINE_SCHEMA = ("fetch_id bigint, book_id bigint, row_idx int, n_bad int, "
                     "first_bad_month int, bad_value string, batch bigint")


class QuarantineWriter:
    """foreachBatch sink writing the batch's unreadable data lines to the
    quarantine table."""

    def __init__(self, spark: SparkSession, books: DataFrame, result: str):
        self.spark = spark
        self.books = books
        self.result = result

    def current(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.result)

    def ensure_table(self) -> None:
        self.spark.createDataFrame([], QUARANTINE_SCHEMA).write.mode("append").parquet(self.result)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = sheets.with_bad_cells(sheets.data_lines(batch, self.books))
        bad = lines.where(F.col("n_bad") > 0).select(
            "fetch_id", "book_id", "row_idx", "n_bad", "first_bad_month", "bad_value",
            F.lit(batch_id).cast("bigint").alias("batch"))
        bad.write.mode("append").parquet(self.result)


def bad_line_counts(quarantine: DataFrame) -> DataFrame:
    """Unreadable lines per download; a line repeated in a download (or seen
    in two batches) counts once."""
    return (quarantine.groupBy("fetch_id", "book_id")
            .agg(F.count_distinct("row_idx").alias("n_bad_lines")))


def stream_bad_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sheet lines, quarantine unreadable ones and count them."""
    paths = StreamPaths.fresh(spark, "bad-lines")
    sink = QuarantineWriter(spark, read_table(spark, data_dir, "books"), paths.result)
    sink.ensure_table()
    lines = landing_stream(spark, data_dir, "sheet_lines")
    query = (lines.writeStream.foreachBatch(sink).option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return bad_line_counts(sink.current())

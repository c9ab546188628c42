"""Streaming ingest: files landing in any order, in several micro-batches,
with a stop and restart in between, end with the batch job's result."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq

from compare import compare
from salestide.plans import extract
from salestide.sources.tables import SCHEMAS, read_table
from salestide.streaming import ingest


def land_in_pieces(src: str, table: str, dest: str, pieces: int, reverse: bool = True) -> list[str]:
    """Split a table into files named ``<table>-NN.parquet``, newest rows first."""
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    step = -(-data.num_rows // pieces)
    order = list(range(pieces))[::-1] if reverse else list(range(pieces))
    names = []
    for k, part in enumerate(order):
        name = os.path.join(dest, f"{table}-{k:02d}.parquet")
        pq.write_table(data.slice(part * step, step), name)
        names.append(name)
    return names


def test_sheet_ingest_survives_restart(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land_in_pieces(small_dir, "sheet_lines", landing, 4)
    paths = ingest.StreamPaths(os.path.join(scratch, "result"), os.path.join(scratch, "ck"))
    fetches = lambda: read_table(spark, small_dir, "fetches")
    # First run takes two files, then stops; the restart picks up the rest.
    q = ingest.start_sheet_ingest(spark, landing, fetches, paths, files_per_batch=1, available_now=False)
    while len(q.recentProgress) < 2:
        q.processAllAvailable()
    q.stop()
    q = ingest.start_sheet_ingest(spark, landing, fetches, paths, files_per_batch=1)
    q.awaitTermination()
    got = ingest.LatestSheetUpsert(spark, fetches, paths.result).current().select(*ingest.LATEST_COLUMNS)
    want = extract.latest_sheet_selection(spark, small_dir)
    assert compare(got.toPandas(), want.toPandas()) == []


def test_download_monitor_counts_in_any_order(spark, small_dir, scratch):
    records = read_table(spark, small_dir, "fetches").toPandas().sort_values("landed_at")
    counted = records[records["landed_at"] <= records["fetched_at"] + pd.Timedelta(days=30)]
    late = counted["landed_at"] > counted["fetched_at"] + pd.Timedelta(days=1)
    want = counted.assign(day=counted["fetched_at"].dt.date, n_failed=counted["http_status"] != 200, n_late=late).groupby(
        ["book_id", "day"]).agg(n_downloads=("fetch_id", "size"), n_failed=("n_failed", "sum"), n_late=("n_late", "sum"))
    want = sorted(want.reset_index().itertuples(index=False, name=None))

    def rows(table):
        return sorted((r["book_id"], r["day"], r["n_downloads"], r["n_failed"], r["n_late"]) for r in table.collect())

    def land(frame, folder, name):
        spark.createDataFrame(frame, SCHEMAS["fetches"]).coalesce(1).write.parquet(f"{folder}/fetches-{name}.parquet")

    step = -(-len(records) // 4)
    parts = [records.iloc[i:i + step].astype(object).where(lambda part: part.notna(), None) for i in range(0, len(records), step)]
    for order in ("oldest", "newest"):
        folder = f"{scratch}/{order}"
        monitor = ingest.DownloadMonitor(spark, ingest.StreamPaths(f"{folder}-result", f"{folder}-checkpoint"))
        for n, part in enumerate(parts if order == "oldest" else parts[::-1]):
            land(part, folder, n)
            monitor.run(folder)  # each run resumes where the last one stopped
        assert rows(monitor.current()) == want
        if order == "oldest":
            closed = rows(monitor.closed())
            last = records["fetched_at"].max() - pd.Timedelta(days=32)
            assert len({row[:2] for row in closed}) == len(closed) and set(closed) <= set(want)
            assert {row[:2] for row in want if pd.Timestamp(row[1]) < last} <= {row[:2] for row in closed}


def test_bad_line_counts_count_each_line_once(spark):
    # The same unreadable line quarantined by two micro-batches counts once.
    rows = [(1, 7, 5, 1, 1, "x", 0), (1, 7, 5, 1, 1, "x", 1), (1, 7, 6, 2, 3, "#VALUE!", 1)]
    counts = ingest.bad_line_counts(spark.createDataFrame(rows, ingest.QUARANTINE_SCHEMA)).collect()
    assert [(r["fetch_id"], r["book_id"], r["n_bad_lines"]) for r in counts] == [(1, 7, 2)]


def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch):
    for table in ("sheet_lines", "fetches", "books"):
        read_table(spark, small_dir, table).repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (ingest.stream_sheet_ingest, ingest.stream_download_monitor, ingest.stream_bad_line_counts):
        got, want = job(spark, scratch).toPandas(), job(spark, small_dir).toPandas()
        assert len(got) and compare(got, want) == []


def test_lines_wait_for_their_download_record(spark, small_dir, scratch):
    fetches = read_table(spark, small_dir, "fetches")
    lines = read_table(spark, small_dir, "sheet_lines")
    known = [fetches.where("fetch_id % 2 = 0")]
    sink = ingest.LatestSheetUpsert(spark, lambda: known[0], f"{scratch}/result")
    sink.ensure_table()
    sink(lines, 0)
    known[0] = fetches
    sink(lines.limit(0), 1)
    want = extract.latest_sheet_selection(spark, small_dir)
    assert compare(sink.current().select(*ingest.LATEST_COLUMNS).toPandas(), want.toPandas()) == []


def test_only_downloads_wait_for_their_record(spark, scratch):
    at = dt.datetime(2018, 1, 1)
    lines = spark.createDataFrame([(5, 1, "2017", at, row, *["1"] * 15) for row in (1, 2)], SCHEMAS["sheet_lines"])
    record = spark.createDataFrame([(5, 1, "2017", at.date(), at, at, 200)], SCHEMAS["fetches"])
    known = [record.limit(0)]
    sink = ingest.LatestSheetUpsert(spark, lambda: known[0], f"{scratch}/result")
    sink.ensure_table()
    sink(lines, 0)
    assert sink.current().count() == 0
    assert "c0" not in spark.read.parquet(f"{sink.waiting}/batch=0").columns
    known[0] = record
    sink(lines.limit(0), 1)
    assert sorted(r["row_idx"] for r in sink.current().collect()) == [1, 2]

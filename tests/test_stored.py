"""Stored-table reads and audits on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from salestide.plans import audit, stored
from salestide.sources.tables import SCHEMAS

D = dt.date(2017, 1, 1)


def write_tables(folder: str, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        schema = pa.schema([(f.name, _arrow(f.dataType.simpleString())) for f in SCHEMAS[name].fields])
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def _arrow(t: str):
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32(),
            "timestamp_ntz": pa.timestamp("us")}[t]


def store_row(i, code, sales, date=D, book=1, name="Kind"):
    return {"id": i, "book_id": book, "sales_date": date, "sales": sales, "cat_name": name, "cat_code": code}


def test_table_scan_binds_codes_as_exact_text(spark, scratch):
    # Codes that look alike, and one shaped like SQL, are matched as plain text.
    rows = [store_row(1, "4411", 1), store_row(2, "4411,4412", 2), store_row(3, " 4411", 3),
            store_row(4, "x' OR '1'='1", 4), store_row(5, "4411", 5, date=dt.date(2020, 1, 1))]
    folder = write_tables(scratch, {"store_months": rows})
    got = stored.table_scan(spark, folder, codes=["4411"], date_to="2020-01-01")
    assert [r["id"] for r in got.collect()] == [1]
    odd = stored.table_scan(spark, folder, codes=["x' OR '1'='1"])
    assert [r["id"] for r in odd.collect()] == [4]
    assert stored.table_scan(spark, folder, codes=[]).count() == 0


def test_hierarchy_sums_present_children(spark, scratch):
    tree = [{"cat_code": "44", "cat_name": "P", "parent_code": None, "depth": 1, "first_year": 1992},
            {"cat_code": "441", "cat_name": "A", "parent_code": "44", "depth": 2, "first_year": 1992},
            {"cat_code": "442", "cat_name": "B", "parent_code": "44", "depth": 2, "first_year": 1992}]
    d2 = dt.date(2017, 2, 1)
    rows = [store_row(1, "44", 100), store_row(2, "441", 60), store_row(3, "442", 30),
            store_row(4, "441", 61),                    # a repeated month: the maximum counts
            store_row(5, "44", 50, date=d2), store_row(6, "441", None, date=d2)]
    folder = write_tables(scratch, {"store_months": rows, "category_tree": tree})
    got = {r["sales_date"]: r for r in stored.hierarchy_consistency(spark, folder).collect()}
    jan, feb = got[D], got[d2]
    assert (jan["parent_sales"], jan["children_sales"], jan["n_children"], jan["diff"]) == (100, 91, 2, 9)
    assert (feb["parent_sales"], feb["children_sales"], feb["n_children"], feb["diff"]) == (50, None, 1, None)


def test_download_audit_counts(spark, scratch):
    t0 = dt.datetime(2020, 1, 1, 10)

    def fetch(i, sheet, vintage, status=200, landed=dt.timedelta(minutes=5), at=t0):
        return {"fetch_id": i, "book_id": 7, "sheet_name": sheet, "vintage": vintage,
                "fetched_at": at, "landed_at": None if landed is None else at + landed,
                "http_status": status}

    v1, v2 = dt.date(2019, 11, 1), dt.date(2019, 12, 1)
    fetches = [
        fetch(1, "2019", v1),
        fetch(2, "2019 ", v1, at=t0 + dt.timedelta(hours=1)),           # repeat (padded name)
        fetch(3, "2019", v2, landed=dt.timedelta(hours=25)),            # late
        fetch(4, "2019", v2, status=503, landed=None),                  # failed, never landed
        fetch(5, "2019", v2, at=t0 + dt.timedelta(days=1)),             # repeat of fetch 3
    ]
    lines = [{"fetch_id": 1, "book_id": 7, "sheet_name": "2019", "fetched_at": t0, "row_idx": k,
              **{f"c{c}": None for c in range(15)}} for k in (0, 0, 1)]
    folder = write_tables(scratch, {"fetches": fetches, "sheet_lines": lines})
    row = audit.download_audit(spark, folder).first()
    assert (row["n_downloads"], row["n_failed"], row["n_late"], row["n_unlanded"], row["n_repeat"],
            row["n_lines"], row["last_vintage"]) == (5, 1, 1, 1, 2, 3, v2)


def test_series_reads_and_totals(spark, scratch):
    later, next_year = dt.date(2017, 4, 1), dt.date(2018, 1, 1)
    rows = [store_row(1, "441", 10, name="Cars"), store_row(2, "441", 12, name="Cars"),  # one month twice
            store_row(3, "441", None, date=later, name="Cars"), store_row(4, "441", 5, date=next_year, name="Cars"),
            store_row(5, "442", None, name="Paint"), store_row(6, "442", 7, book=2, name="Books")]
    combined = [{"id": 1, "book_id": 1, "sales_date": D, "sales": 22, "cat_name": "Cars"},  # total as in the store table
                {"id": 2, "book_id": 1, "sales_date": D, "sales": 40, "cat_name": "All"},
                {"id": 3, "book_id": 1, "sales_date": D, "sales": 41, "cat_name": "All "}]
    folder = write_tables(scratch, {"store_months": rows, "combined_months": combined})

    def got(query, **parameters):
        return [tuple(r) for r in query(spark, folder, **parameters).collect()]

    totals = [(2, 2017, "Books", 7), (1, 2017, "Cars", 22), (1, 2017, "Paint", None), (1, 2018, "Cars", 5)]
    assert got(stored.sort_totals) == totals
    assert set(got(stored.annual_totals)) == set(totals) and len(got(stored.annual_totals)) == 4
    both = got(stored.union_annual_totals)
    assert len(both) == 6 and set(both) == {*totals, (1, 2017, "All", 40), (1, 2017, "All ", 41)}
    assert got(stored.select_series, name="All") == [(2, 1, D, 40)]
    assert sorted(r[0] for r in got(stored.date_cutoff, cutoff="2018-01-01")) == [1, 2, 3, 5, 6]
    repeated = stored.duplicate_months(spark, folder).collect()
    assert [(r["cat_code"], r["sales_date"], r["n_rows"], r["min_sales"], r["max_sales"], r["n_distinct_sales"])
            for r in repeated] == [("441", D, 2, 10, 12, 2)]
    cover = {(r["book_id"], r["cat_code"]): tuple(r)[-6:] for r in stored.series_coverage(spark, folder).collect()}
    assert cover == {(1, "441"): (D, next_year, 4, 1, 10, 1), (1, "442"): (D, D, 1, 1, 0, 0),
                     (2, "442"): (D, D, 1, 0, 0, 0)}

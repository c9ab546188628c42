"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each statement reads views named after the input tables (``sheet_lines``,
``fetches``, ``books``, ``store_months``, ``combined_months``,
``category_tree``) and returns the same rows and columns as the Spark job of
the same name. The statements are written independently of the Spark code,
as plain set-based SQL, and serve as its test: the two must agree.
"""

from __future__ import annotations

MONTH_CELLS = [f"c{m + 1}" for m in range(1, 13)]
CELLS = ", ".join(f"c{i}" for i in range(15))


def _ok(cell: str) -> str:
    t = f"trim({cell}, ' ')"
    return (f"({cell} IS NULL OR {t} = '' OR regexp_matches({t}, '^[0-9]+$') "
            f"OR {t} IN ('(S)', '(NA)'))")


def _num(cell: str) -> str:
    t = f"trim({cell}, ' ')"
    return f"(CASE WHEN regexp_matches({t}, '^[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END)"


def _name(cell: str) -> str:
    return f"regexp_replace(trim({cell}, ' '), ' +', ' ', 'g')"


ALL_OK = " AND ".join(_ok(c) for c in MONTH_CELLS)
MONTH_LIST = "[" + ", ".join(MONTH_CELLS) + "]"

# The newest download of every workbook and sheet year, among successful
# downloads that delivered lines; ``chosen_done`` skips the year in progress.
SHEET_CHOICE = """
candidates AS (
  SELECT book_id, TRY_CAST(trim(sheet_name, ' ') AS INTEGER) AS sheet_year,
         fetch_id, vintage, fetched_at
  FROM fetches
  WHERE http_status = 200 AND fetch_id IN (SELECT DISTINCT fetch_id FROM sheet_lines)
),
chosen_all AS (
  SELECT book_id, sheet_year, fetch_id, vintage, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id, sheet_year
                                 ORDER BY vintage DESC, fetched_at DESC, fetch_id DESC) AS rn
    FROM candidates) WHERE rn = 1
),
chosen_done AS (
  SELECT * FROM chosen_all
  WHERE NOT (year(vintage) = sheet_year AND month(vintage) <> 12)
)"""


def _lines_of(chosen: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT DISTINCT ON (l.fetch_id, l.row_idx)
         c.book_id, c.sheet_year, l.row_idx, l.fetch_id, c.vintage, {", ".join("l." + f"c{i}" for i in range(15))}
  FROM sheet_lines l JOIN {chosen} c USING (fetch_id)
)"""


def _blocks(lines: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT s.*, CASE WHEN s.row_idx BETWEEN b.combined_first AND b.combined_last THEN 'combined'
                   WHEN s.row_idx BETWEEN b.store_first AND b.store_last THEN 'store' END AS block
  FROM {lines} s JOIN books b USING (book_id)
  WHERE s.row_idx BETWEEN b.combined_first AND b.store_last
)"""


EXTRACT_BASE = (
    "WITH " + SHEET_CHOICE + "," + _lines_of("chosen_done", "done_lines") + ","
    + _blocks("done_lines", "done_data") + f""",
readable AS (SELECT * FROM done_data WHERE block IS NOT NULL AND {ALL_OK}),
months AS (SELECT unnest(range(1, 13)) AS m),
store_long AS (
  SELECT r.book_id, r.sheet_year, trim(r.c0, ' ') AS cat_code, {_name('r.c1')} AS cat_name,
         make_date(r.sheet_year, m.m, 1) AS sales_date,
         {_num(f'list_extract({MONTH_LIST.replace("c", "r.c")}, m.m)')} AS sales
  FROM readable r CROSS JOIN months m WHERE r.block = 'store'
),
combined_long AS (
  SELECT r.book_id, r.sheet_year, {_name('r.c1')} AS cat_name,
         make_date(r.sheet_year, m.m, 1) AS sales_date,
         {_num(f'list_extract({MONTH_LIST.replace("c", "r.c")}, m.m)')} AS sales
  FROM readable r CROSS JOIN months m WHERE r.block = 'combined'
),
totals AS (
  SELECT book_id, sheet_year AS year,
         CASE WHEN block = 'store' THEN trim(c0, ' ') END AS cat_code,
         {_name('c1')} AS cat_name, {_num('c14')} AS annual_sales
  FROM readable
),
tri AS (
  SELECT *, count(*) FILTER (WHERE sales IS NULL)
              OVER (PARTITION BY book_id, cat_code, year(sales_date)) AS n_missing
  FROM store_long
),
tagged AS (
  SELECT *, CASE WHEN n_missing = 0 THEN 'complete' WHEN n_missing <= 3 THEN 'interpolate'
                 WHEN n_missing >= 5 THEN 'drop' ELSE 'keep' END AS action
  FROM tri
)""")


def _fill(src: str, keys: str, value: str, name: str) -> str:
    """Linear fill by row position within each series of ``keys``."""
    part = f"PARTITION BY {keys} ORDER BY i"
    return f"""
{name}_pos AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY sales_date, {value} NULLS FIRST) - 1 AS i
  FROM {src}
),
{name}_nb AS (
  SELECT *,
    last_value(CASE WHEN {value} IS NOT NULL THEN i END IGNORE NULLS)
      OVER ({part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
    last_value({value} IGNORE NULLS)
      OVER ({part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vp,
    first_value(CASE WHEN {value} IS NOT NULL THEN i END IGNORE NULLS)
      OVER ({part} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n,
    first_value({value} IGNORE NULLS)
      OVER ({part} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS vn
  FROM {name}_pos
),
{name} AS (
  SELECT * EXCLUDE (p, vp, n, vn),
    CASE WHEN {value} IS NOT NULL THEN CAST({value} AS DOUBLE)
         WHEN p IS NULL THEN NULL
         WHEN n IS NULL THEN CAST(vp AS DOUBLE)
         ELSE vp + (vn - vp) * (i - p) / CAST(n - p AS DOUBLE) END AS filled
  FROM {name}_nb
)"""


CLEAN_BASE = EXTRACT_BASE + "," + _fill("tagged", "book_id, cat_code", "sales", "fill") + """,
patched AS (
  SELECT book_id, cat_code, cat_name, sales_date, action,
         CASE WHEN action = 'interpolate' AND sales IS NULL
              THEN CAST(round(filled) AS BIGINT) ELSE sales END AS sales
  FROM fill
)"""

LATEST_SHEET_SELECTION = "WITH " + SHEET_CHOICE + "," + _lines_of("chosen_all", "latest") + """
SELECT * FROM latest"""

SHEET_GRID_SCAN = f"""
SELECT DISTINCT ON (fetch_id, row_idx) fetch_id, book_id,
       TRY_CAST(trim(sheet_name, ' ') AS INTEGER) AS sheet_year, row_idx, {CELLS}
FROM sheet_lines"""

SHEET_YEAR_SELECT = "WITH " + SHEET_CHOICE + """
SELECT book_id, sheet_year, fetch_id, vintage FROM chosen_done"""

BLOCK_SLICE = "WITH " + SHEET_CHOICE + "," + _lines_of("chosen_done", "done_lines") + "," + _blocks(
    "done_lines", "done_data") + """
SELECT book_id, sheet_year, row_idx, block, c0 AS code, c1 AS name,
       c2 AS m01, c3 AS m02, c4 AS m03, c5 AS m04, c6 AS m05, c7 AS m06, c8 AS m07,
       c9 AS m08, c10 AS m09, c11 AS m10, c12 AS m11, c13 AS m12, c14 AS total
FROM done_data WHERE block IS NOT NULL"""

_BAD = [f"NOT {_ok(c)}" for c in MONTH_CELLS]
QUARANTINE_BAD_LINES = "WITH " + SHEET_CHOICE + "," + _lines_of("chosen_all", "latest") + "," + _blocks(
    "latest", "data") + f""",
flagged AS (
  SELECT *, {" + ".join(f"CAST({b} AS INTEGER)" for b in _BAD)} AS n_bad,
         CASE {" ".join(f"WHEN {b} THEN {i + 1}" for i, b in enumerate(_BAD))} END AS first_bad_month,
         CASE {" ".join(f"WHEN {b} THEN {c}" for b, c in zip(_BAD, MONTH_CELLS))} END AS bad_value
  FROM data
)
SELECT book_id, sheet_year, row_idx, fetch_id, CAST(n_bad AS INTEGER) AS n_bad,
       CAST(first_bad_month AS INTEGER) AS first_bad_month, bad_value
FROM flagged WHERE n_bad > 0"""

UNPIVOT_STORE = EXTRACT_BASE + """
SELECT book_id, cat_code, cat_name, sales_date, sales FROM store_long"""

UNPIVOT_COMBINED = EXTRACT_BASE + """
SELECT book_id, cat_name, sales_date, sales FROM combined_long"""

UNION_YEARS = EXTRACT_BASE + """
SELECT book_id, sheet_year, cat_code, cat_name, sales_date, sales FROM store_long"""

PUBLISHED_TOTALS = EXTRACT_BASE + """
SELECT book_id, year, cat_code, cat_name, annual_sales FROM totals"""

DROP_MISSING_TOTALS = EXTRACT_BASE + """
SELECT book_id, year, cat_code, cat_name, annual_sales FROM totals WHERE annual_sales IS NOT NULL"""

EXTRACT_SALES = EXTRACT_BASE + """
SELECT 'combined' AS kind, book_id, sheet_year AS year, CAST(NULL AS VARCHAR) AS cat_code, cat_name,
       sales_date, sales FROM combined_long
UNION ALL
SELECT 'store', book_id, sheet_year, cat_code, cat_name, sales_date, sales FROM store_long
UNION ALL
SELECT 'total', book_id, year, cat_code, cat_name, CAST(NULL AS DATE), annual_sales FROM totals"""

GAP_TRIAGE = EXTRACT_BASE + """
SELECT book_id, cat_code, year(sales_date) AS year, count(*) FILTER (WHERE sales IS NULL) AS n_missing,
       CASE WHEN count(*) FILTER (WHERE sales IS NULL) = 0 THEN 'complete'
            WHEN count(*) FILTER (WHERE sales IS NULL) <= 3 THEN 'interpolate'
            WHEN count(*) FILTER (WHERE sales IS NULL) >= 5 THEN 'drop' ELSE 'keep' END AS action
FROM store_long GROUP BY book_id, cat_code, year(sales_date)"""

GAP_REPORT = "WITH g AS (" + GAP_TRIAGE + """)
SELECT book_id, cat_code, year, n_missing, action,
       coalesce(lag(year) OVER (PARTITION BY book_id, cat_code ORDER BY year) <> year - 1, false) AS new_run
FROM g WHERE action IN ('interpolate', 'drop')"""

NULLS_BY_YEAR = EXTRACT_BASE + """
SELECT book_id, year(sales_date) AS year, count(*) AS n_missing
FROM store_long WHERE sales IS NULL GROUP BY ALL"""

NULLS_BY_CATEGORY = EXTRACT_BASE + """
SELECT book_id, cat_code, count(*) AS n_missing
FROM store_long WHERE sales IS NULL GROUP BY ALL"""

SELECT_FLAGGED_GROUPS = EXTRACT_BASE + """
SELECT book_id, cat_code, cat_name, sales_date, sales, action FROM tagged WHERE action = 'interpolate'"""

DROP_SPARSE_GROUPS = EXTRACT_BASE + """
SELECT book_id, cat_code, cat_name, sales_date, sales FROM tagged WHERE action <> 'drop'"""

PATCH_MISSING = CLEAN_BASE + """
SELECT book_id, cat_code, cat_name, sales_date, sales FROM patched"""

CLEAN_STORE_SALES = CLEAN_BASE + """
SELECT book_id, cat_code, cat_name, sales_date, sales FROM patched WHERE action <> 'drop'"""

CLEAN_SUMMARY = EXTRACT_BASE + """
SELECT book_id, count(*) AS rows_in, count(*) FILTER (WHERE action = 'drop') AS rows_dropped,
       count(*) FILTER (WHERE action = 'interpolate' AND sales IS NULL) AS n_interpolate,
       count(*) FILTER (WHERE action <> 'drop') AS rows_out
FROM tagged GROUP BY book_id"""

CHECK_DROP_ACCOUNTING = EXTRACT_BASE + """
SELECT 'drop_accounting' AS "check", count(*) FILTER (WHERE action = 'drop') AS expected,
       count(*) - count(*) FILTER (WHERE action <> 'drop') AS actual,
       count(*) FILTER (WHERE action = 'drop') = count(*) - count(*) FILTER (WHERE action <> 'drop') AS passed
FROM tagged"""

# Stored tables -----------------------------------------------------------------

ANNUAL_TOTALS = """
SELECT book_id, CAST(year(sales_date) AS INTEGER) AS year, cat_name, CAST(sum(sales) AS BIGINT) AS annual_sales
FROM store_months GROUP BY ALL"""

UNION_ANNUAL_TOTALS = """
SELECT book_id, CAST(year(sales_date) AS INTEGER) AS year, cat_name, CAST(sum(sales) AS BIGINT) AS annual_sales
FROM store_months GROUP BY 1, 2, 3
UNION
SELECT book_id, CAST(year(sales_date) AS INTEGER), cat_name, CAST(sum(sales) AS BIGINT)
FROM combined_months GROUP BY 1, 2, 3"""

ROW_COUNTS = """
SELECT 'store_months' AS table_name, count(*) AS row_count FROM store_months
UNION ALL SELECT 'combined_months', count(*) FROM combined_months"""

NULL_PROFILE = """
SELECT 'store_months' AS table_name, column_name, null_count FROM (
  UNPIVOT (SELECT count(*) - count(id) AS id, count(*) - count(book_id) AS book_id,
                  count(*) - count(sales_date) AS sales_date, count(*) - count(sales) AS sales,
                  count(*) - count(cat_name) AS cat_name, count(*) - count(cat_code) AS cat_code
           FROM store_months) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'combined_months', column_name, null_count FROM (
  UNPIVOT (SELECT count(*) - count(id) AS id, count(*) - count(book_id) AS book_id,
                  count(*) - count(sales_date) AS sales_date, count(*) - count(sales) AS sales,
                  count(*) - count(cat_name) AS cat_name
           FROM combined_months) ON COLUMNS(*) INTO NAME column_name VALUE null_count)"""

SELECT_SERIES = """
SELECT id, book_id, sales_date, sales FROM combined_months WHERE cat_name = 'All retail and food services'"""

DATE_CUTOFF = "SELECT * FROM store_months WHERE sales_date < DATE '2020-01-01'"

TABLE_SCAN = "SELECT * FROM store_months"

DUPLICATE_MONTHS = """
SELECT book_id, cat_code, sales_date, count(*) AS n_rows, min(sales) AS min_sales,
       max(sales) AS max_sales, count(DISTINCT sales) AS n_distinct_sales
FROM store_months GROUP BY ALL HAVING count(*) > 1"""

SERIES_COVERAGE = """
SELECT book_id, cat_code, min(sales_date) AS first_date, max(sales_date) AS last_date,
       count(*) AS n_rows, count(*) - count(sales) AS n_null,
       (year(max(sales_date)) * 12 + month(max(sales_date)) - year(min(sales_date)) * 12
        - month(min(sales_date)) + 1) - count(DISTINCT date_trunc('month', sales_date)) AS n_missing_months,
       count(*) - count(DISTINCT date_trunc('month', sales_date)) AS n_repeated
FROM store_months GROUP BY ALL"""

CONSTRAINT_VIOLATIONS = """
SELECT id, 'null_date' AS rule FROM store_months WHERE sales_date IS NULL
UNION ALL SELECT id, 'null_name' FROM store_months WHERE cat_name IS NULL
UNION ALL SELECT id, 'null_code' FROM store_months WHERE cat_code IS NULL
UNION ALL SELECT id, 'long_name' FROM store_months WHERE length(cat_name) > 500
UNION ALL SELECT id, 'long_code' FROM store_months WHERE length(cat_code) > 50
UNION ALL
SELECT s.id, 'duplicate_key' FROM store_months s JOIN (
  SELECT sales_date, sales, cat_name, cat_code, book_id FROM store_months
  WHERE sales_date IS NOT NULL AND sales IS NOT NULL AND cat_name IS NOT NULL
    AND cat_code IS NOT NULL AND book_id IS NOT NULL
  GROUP BY ALL HAVING count(*) > 1) d USING (sales_date, sales, cat_name, cat_code, book_id)"""

HIERARCHY_CONSISTENCY = """
WITH v AS (SELECT book_id, cat_code, sales_date, max(sales) AS sales FROM store_months GROUP BY ALL),
kids AS (
  SELECT v.book_id, t.parent_code, v.sales_date,
         CASE WHEN count(*) = count(v.sales) THEN sum(v.sales) END AS children_sales,
         count(*) AS n_children
  FROM v JOIN category_tree t ON t.cat_code = v.cat_code
  WHERE t.parent_code IS NOT NULL GROUP BY ALL
)
SELECT k.book_id, k.parent_code, k.sales_date, p.sales AS parent_sales,
       CAST(k.children_sales AS BIGINT) AS children_sales, CAST(k.n_children AS INTEGER) AS n_children,
       CAST(p.sales - k.children_sales AS BIGINT) AS diff
FROM kids k JOIN v p ON p.book_id = k.book_id AND p.cat_code = k.parent_code
                     AND p.sales_date = k.sales_date"""

# Store series reports -----------------------------------------------------------


def _spine(cutoff: str | None) -> str:
    where = f"WHERE sales_date < DATE '{cutoff}'" if cutoff else ""
    return f"""
src AS (SELECT book_id, cat_code, sales_date, sales FROM store_months {where}),
spine AS (SELECT DISTINCT book_id, sales_date FROM src),
codes AS (SELECT DISTINCT book_id, cat_code FROM src),
vals AS (SELECT book_id, cat_code, sales_date, max(sales) AS sales FROM src GROUP BY ALL),
laid AS (
  SELECT k.book_id, k.cat_code, s.sales_date, v.sales
  FROM codes k JOIN spine s USING (book_id)
  LEFT JOIN vals v USING (book_id, cat_code, sales_date)
)"""


def _annual(src: str, value: str, name: str) -> str:
    return f"""
{name}_span AS (
  SELECT book_id, cat_code, unnest(range(min(year(sales_date)), max(year(sales_date)) + 1)) AS yr
  FROM {src} GROUP BY book_id, cat_code
),
{name} AS (
  SELECT s.book_id, s.cat_code, make_date(CAST(s.yr AS INTEGER), 12, 31) AS sales_date,
         coalesce(sum(f.{value}), 0) AS sales
  FROM {name}_span s LEFT JOIN {src} f
    ON f.book_id = s.book_id AND f.cat_code = s.cat_code AND year(f.sales_date) = s.yr
  GROUP BY s.book_id, s.cat_code, s.yr
)"""


PIVOT_CATEGORIES = "WITH " + _spine(None) + """
SELECT book_id, cat_code, sales_date, sales FROM laid"""

DROP_INCOMPLETE_ROWS = "WITH " + _spine(None) + """
SELECT book_id, cat_code, sales_date, sales FROM laid l
WHERE NOT EXISTS (SELECT 1 FROM laid x WHERE x.book_id = l.book_id AND x.sales_date = l.sales_date
                  AND x.sales IS NULL)"""

COMPARE_MONTHLY = "WITH " + _spine(None) + "," + _fill("laid", "book_id, cat_code", "sales", "f") + """
SELECT book_id, cat_code, sales_date, filled AS sales FROM f"""

ROLLING_UNSMOOTHED = COMPARE_MONTHLY

COMPARE_ANNUAL = "WITH " + _spine(None) + "," + _fill("laid", "book_id, cat_code", "sales", "f") + "," + _annual(
    "f", "filled", "a") + """
SELECT book_id, cat_code, sales_date, sales FROM a"""


def _rolling(n: int) -> str:
    return "WITH " + _spine(None) + "," + _fill("laid", "book_id, cat_code", "sales", "f") + f""",
ma AS (
  SELECT book_id, cat_code, sales_date,
         CASE WHEN count(filled) OVER w = {n} THEN avg(filled) OVER w END AS ma
  FROM f WINDOW w AS (PARTITION BY book_id, cat_code ORDER BY sales_date
                      ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)
)
SELECT * FROM ma m
WHERE NOT EXISTS (SELECT 1 FROM ma x WHERE x.book_id = m.book_id AND x.sales_date = m.sales_date
                  AND x.ma IS NULL)"""


ROLLING_5MA = _rolling(5)
ROLLING_12MA = _rolling(12)

_CARRY_CHANGE = """
SELECT book_id, cat_code, sales_date,
       CASE WHEN prev <> 0 THEN cur / prev - 1 END AS change
FROM (
  SELECT *, lag(cur) OVER (PARTITION BY book_id, cat_code ORDER BY sales_date) AS prev
  FROM (SELECT *, last_value({v} IGNORE NULLS) OVER (PARTITION BY book_id, cat_code ORDER BY sales_date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur FROM {src}))"""

CHANGE_MONTHLY = "WITH " + _spine("2020-01-01") + "," + _fill(
    "laid", "book_id, cat_code", "sales", "f") + _CARRY_CHANGE.format(v="filled", src="f")

CHANGE_ANNUAL = "WITH " + _spine("2020-01-01") + "," + _fill(
    "laid", "book_id, cat_code", "sales", "f") + "," + _annual("f", "filled", "a") + _CARRY_CHANGE.format(
    v="sales", src="a")

_SHARE = """
SELECT c.book_id, c.cat_code, t.parent_code, c.sales_date,
       CASE WHEN p.{v} <> 0 THEN c.{v} / p.{v} END AS share
FROM {src} c JOIN category_tree t ON t.cat_code = c.cat_code AND t.parent_code IS NOT NULL
JOIN {src} p ON p.book_id = c.book_id AND p.cat_code = t.parent_code AND p.sales_date = c.sales_date"""

SHARE_MONTHLY = "WITH " + _spine("2020-01-01") + "," + _fill(
    "laid", "book_id, cat_code", "sales", "f") + _SHARE.format(v="filled", src="f")

SHARE_ANNUAL = "WITH " + _spine("2020-01-01") + "," + _fill(
    "laid", "book_id, cat_code", "sales", "f") + "," + _annual("f", "filled", "a") + _SHARE.format(
    v="sales", src="a")

_OWN = """
own AS (SELECT book_id, cat_code, sales_date, max(sales) AS sales FROM store_months GROUP BY ALL)"""

INTERPOLATE_LINEAR = "WITH " + _OWN + "," + _fill("own", "book_id, cat_code", "sales", "f") + """
SELECT book_id, cat_code, sales_date, filled AS sales FROM f"""

PERCENT_CHANGE = "WITH " + _OWN + _CARRY_CHANGE.format(v="sales", src="own")

ROLLING_MEAN = "WITH " + _OWN + "," + _fill("own", "book_id, cat_code", "sales", "f") + """
SELECT book_id, cat_code, sales_date, CASE WHEN count(filled) OVER w = 3 THEN avg(filled) OVER w END AS ma
FROM f WINDOW w AS (PARTITION BY book_id, cat_code ORDER BY sales_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

WEIGHTED_MOVING_AVERAGE = "WITH " + _OWN + "," + _fill("own", "book_id, cat_code", "sales", "f") + """
SELECT book_id, cat_code, sales_date,
       (3 * filled + 2 * lag(filled, 1) OVER w + lag(filled, 2) OVER w) / 6.0 AS wma
FROM f WINDOW w AS (PARTITION BY book_id, cat_code ORDER BY sales_date)"""

CENTERED_MOVING_AVERAGE = "WITH " + _OWN + "," + _fill("own", "book_id, cat_code", "sales", "f") + """
SELECT book_id, cat_code, sales_date, CASE WHEN count(filled) OVER w = 3 THEN avg(filled) OVER w END AS cma
FROM f WINDOW w AS (PARTITION BY book_id, cat_code ORDER BY sales_date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)"""

CHANGE_SAME_MONTH_LAST_YEAR = "WITH " + _OWN + "," + _fill("own", "book_id, cat_code", "sales", "f") + """
SELECT c.book_id, c.cat_code, c.sales_date,
       CASE WHEN p.filled <> 0 THEN c.filled / p.filled - 1 END AS change
FROM f c LEFT JOIN f p ON p.book_id = c.book_id AND p.cat_code = c.cat_code
                       AND p.sales_date = c.sales_date - INTERVAL 12 MONTH"""

ANNUAL_RESAMPLE = """
WITH span AS (
  SELECT book_id, cat_code, unnest(range(min(year(sales_date)), max(year(sales_date)) + 1)) AS yr
  FROM store_months GROUP BY book_id, cat_code
)
SELECT s.book_id, s.cat_code, make_date(CAST(s.yr AS INTEGER), 12, 31) AS sales_date,
       CAST(coalesce(sum(m.sales), 0) AS BIGINT) AS sales
FROM span s LEFT JOIN store_months m
  ON m.book_id = s.book_id AND m.cat_code = s.cat_code AND year(m.sales_date) = s.yr
GROUP BY s.book_id, s.cat_code, s.yr"""

_HEADLINE = """
own AS (SELECT book_id, sales_date, max(sales) AS sales FROM combined_months
        WHERE cat_name = 'All retail and food services' GROUP BY ALL)"""

TREND_MONTHLY = "WITH " + _HEADLINE + "," + _fill("own", "book_id", "sales", "f") + """
SELECT book_id, sales_date, filled AS sales FROM f"""

TREND_ANNUAL = "WITH " + _HEADLINE + "," + _fill("own", "book_id", "sales", "f") + """,
span AS (SELECT book_id, unnest(range(min(year(sales_date)), max(year(sales_date)) + 1)) AS yr
         FROM f GROUP BY book_id)
SELECT s.book_id, make_date(CAST(s.yr AS INTEGER), 12, 31) AS sales_date, coalesce(sum(f.filled), 0) AS sales
FROM span s LEFT JOIN f ON f.book_id = s.book_id AND year(f.sales_date) = s.yr
GROUP BY s.book_id, s.yr"""

DOWNLOAD_AUDIT = """
WITH per_book AS (
  SELECT book_id, count(*) AS n_downloads, count(*) FILTER (WHERE http_status <> 200) AS n_failed,
         count(*) FILTER (WHERE landed_at > fetched_at + INTERVAL 24 HOUR) AS n_late,
         count(*) FILTER (WHERE landed_at IS NULL) AS n_unlanded,
         max(vintage) FILTER (WHERE http_status = 200) AS last_vintage
  FROM fetches GROUP BY book_id
),
rep AS (
  SELECT book_id, sum(n - 1) AS n_repeat FROM (
    SELECT book_id, trim(sheet_name, ' ') AS s, vintage, count(*) AS n FROM fetches
    WHERE http_status = 200 GROUP BY ALL) GROUP BY book_id
),
lines AS (SELECT book_id, count(*) AS n_lines FROM sheet_lines GROUP BY book_id)
SELECT p.book_id, p.n_downloads, p.n_failed, p.n_late, p.n_unlanded,
       CAST(coalesce(r.n_repeat, 0) AS BIGINT) AS n_repeat, coalesce(l.n_lines, 0) AS n_lines, p.last_vintage
FROM per_book p LEFT JOIN rep r USING (book_id) LEFT JOIN lines l USING (book_id)"""

STREAM_SHEET_INGEST = LATEST_SHEET_SELECTION

STREAM_DOWNLOAD_MONITOR = """
SELECT book_id, CAST(fetched_at AS DATE) AS day, count(*) AS n_downloads,
       count(*) FILTER (WHERE http_status <> 200) AS n_failed,
       count(*) FILTER (WHERE landed_at > fetched_at + INTERVAL 24 HOUR) AS n_late
FROM fetches
WHERE landed_at IS NOT NULL AND landed_at <= fetched_at + INTERVAL 30 DAY
GROUP BY ALL"""

STREAM_BAD_LINE_COUNTS = f"""
SELECT l.fetch_id, l.book_id, count(DISTINCT l.row_idx) AS n_bad_lines
FROM sheet_lines l JOIN books b USING (book_id)
WHERE l.row_idx BETWEEN b.combined_first AND b.store_last AND NOT ({ALL_OK})
GROUP BY l.fetch_id, l.book_id"""

# Reconciliation -------------------------------------------------------------------

_STORED_TOTALS = """
stored_totals AS (
  SELECT book_id, CAST(year(sales_date) AS INTEGER) AS year, cat_name, CAST(sum(sales) AS BIGINT) AS annual_sales
  FROM store_months GROUP BY 1, 2, 3
  UNION
  SELECT book_id, CAST(year(sales_date) AS INTEGER), cat_name, CAST(sum(sales) AS BIGINT)
  FROM combined_months GROUP BY 1, 2, 3
),
joined AS (
  SELECT t.book_id, t.year, t.cat_name, t.annual_sales AS annual_sales_source,
         s.annual_sales AS annual_sales_db
  FROM totals t JOIN stored_totals s USING (book_id, year, cat_name)
  WHERE t.annual_sales IS NOT NULL
)"""

JOIN_TOTALS = EXTRACT_BASE + "," + _STORED_TOTALS + """
SELECT * FROM joined"""

TOTAL_VARIANCES = EXTRACT_BASE + "," + _STORED_TOTALS + """
SELECT *, true AS is_variance FROM joined
WHERE annual_sales_source IS DISTINCT FROM annual_sales_db"""

_COUNTS = """,
c_expected AS (SELECT count(*) AS n FROM combined_long),
c_actual AS (
  SELECT count(*) AS n FROM combined_months
  WHERE (book_id, year(sales_date)) IN (SELECT (book_id, year(sales_date)) FROM combined_long
                                        UNION SELECT (book_id, year(sales_date)) FROM store_long)
),
s_expected AS (SELECT count(*) FILTER (WHERE action <> 'drop') AS n FROM tagged),
s_actual AS (
  SELECT count(*) AS n FROM store_months
  WHERE (book_id, year(sales_date)) IN (SELECT (book_id, year(sales_date)) FROM combined_long
                                        UNION SELECT (book_id, year(sales_date)) FROM store_long)
),
v_actual AS (
  SELECT count(*) AS n FROM joined
  WHERE annual_sales_source IS DISTINCT FROM annual_sales_db
    AND (book_id, year) IN (SELECT (book_id, year(sales_date)) FROM store_long
                            UNION SELECT (book_id, year(sales_date)) FROM combined_long)
)"""

CHECK_COMBINED_COUNT = EXTRACT_BASE + "," + _STORED_TOTALS + _COUNTS + """
SELECT 'combined_count' AS "check", e.n AS expected, a.n AS actual, e.n = a.n AS passed
FROM c_expected e, c_actual a"""

CHECK_STORE_COUNT = EXTRACT_BASE + "," + _STORED_TOTALS + _COUNTS + """
SELECT 'store_count' AS "check", e.n AS expected, a.n AS actual, e.n = a.n AS passed
FROM s_expected e, s_actual a"""

VALIDATE_SOURCE_ONLY = EXTRACT_BASE + "," + _STORED_TOTALS + _COUNTS + """
SELECT 'combined_count' AS "check", e.n AS expected, a.n AS actual, e.n = a.n AS passed
FROM c_expected e, c_actual a
UNION ALL
SELECT 'store_count', e.n, a.n, e.n = a.n FROM s_expected e, s_actual a
UNION ALL
SELECT 'total_variances', 0, v.n, v.n = 0 FROM v_actual v"""

# Every published value of every vintage, for queries that follow.
VALUES_BY_VINTAGE = """
WITH candidates AS (
  SELECT book_id, TRY_CAST(trim(sheet_name, ' ') AS INTEGER) AS sheet_year, fetch_id, vintage, fetched_at
  FROM fetches
  WHERE http_status = 200 AND fetch_id IN (SELECT DISTINCT fetch_id FROM sheet_lines)
),
per_vintage AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id, sheet_year, vintage
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM candidates) WHERE rn = 1
),""" + _lines_of("per_vintage", "v_lines").lstrip("\n") + "," + _blocks("v_lines", "v_data") + f""",
v_values AS (
  SELECT book_id, kind, series, sales_date, vintage, max(sales) AS value FROM (
    SELECT r.book_id, r.block AS kind, r.vintage, make_date(r.sheet_year, m.m, 1) AS sales_date,
           CASE WHEN r.block = 'store' THEN trim(r.c0, ' ') ELSE {_name("r.c1")} END AS series,
           {_num(f'list_extract({MONTH_LIST.replace("c", "r.c")}, m.m)')} AS sales
    FROM v_data r CROSS JOIN (SELECT unnest(range(1, 13)) AS m) m
    WHERE r.block IS NOT NULL AND {" AND ".join(_ok(f"r.{c}") for c in MONTH_CELLS)})
  WHERE series <> '' GROUP BY ALL
),
"""

VINTAGE_REVISIONS = VALUES_BY_VINTAGE + """
paired AS (
  SELECT book_id, series AS cat_code, sales_date, vintage, value,
         lag(vintage) OVER w AS prev_vintage, lag(value) OVER w AS prev_value
  FROM v_values WHERE kind = 'store' AND value IS NOT NULL
  WINDOW w AS (PARTITION BY book_id, series, sales_date ORDER BY vintage)
)
SELECT book_id, cat_code, sales_date, vintage, prev_vintage, value, prev_value,
       value - prev_value AS revision
FROM paired WHERE prev_vintage IS NOT NULL"""

PUBLISHED_VALUE_HISTORY = VALUES_BY_VINTAGE + """
since_first AS (
  SELECT v.* FROM v_values v JOIN (
    SELECT book_id, kind, series, sales_date, min(vintage) AS first FROM v_values WHERE value IS NOT NULL GROUP BY ALL
  ) f USING (book_id, kind, series, sales_date) WHERE v.vintage >= f.first
),
changes AS (
  SELECT *, lag(vintage) OVER w IS NULL OR value IS DISTINCT FROM lag(value) OVER w AS starts FROM since_first
  WINDOW w AS (PARTITION BY book_id, kind, series, sales_date ORDER BY vintage)
)
SELECT book_id, kind, series, sales_date, vintage AS valid_from,
       lead(vintage) OVER (PARTITION BY book_id, kind, series, sales_date ORDER BY vintage) AS valid_to, value
FROM changes WHERE starts"""

CATEGORY_COMOVEMENT = "WITH c AS (" + CHANGE_SAME_MONTH_LAST_YEAR + """)
SELECT a.book_id, a.cat_code AS code_a, b.cat_code AS code_b, count(*) AS n_months,
       CASE WHEN count(*) > 1 AND max(a.change) - min(a.change) > 1e-9 AND max(b.change) - min(b.change) > 1e-9
            THEN corr(a.change, b.change) END AS correlation
FROM c a JOIN c b ON a.book_id = b.book_id AND a.sales_date = b.sales_date AND a.cat_code < b.cat_code
WHERE a.change IS NOT NULL AND b.change IS NOT NULL
GROUP BY a.book_id, a.cat_code, b.cat_code"""

SALES_DOWNTURNS = "WITH store AS (" + COMPARE_MONTHLY + """),
rollup AS (SELECT book_id, cat_name, sales_date, max(sales) AS sales FROM combined_months GROUP BY ALL),""" + _fill(
    "rollup", "book_id, cat_name", "sales", "c") + """,
sold AS (
  SELECT book_id, 'store' AS kind, cat_code AS series, sales_date, sales FROM store
  UNION ALL SELECT book_id, 'combined', cat_name, sales_date, filled FROM c
),
averages AS (
  SELECT *, CASE WHEN count(sales) OVER w = 12 THEN avg(sales) OVER w END AS ma FROM sold
  WINDOW w AS (PARTITION BY book_id, kind, series ORDER BY sales_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
),
peaks AS (
  SELECT *, max(ma) OVER w AS peak, row_number() OVER w AS i FROM averages WHERE ma IS NOT NULL
  WINDOW w AS (PARTITION BY book_id, kind, series ORDER BY sales_date)
),
down AS (
  SELECT *, i - row_number() OVER (PARTITION BY book_id, kind, series ORDER BY i) AS run
  FROM peaks WHERE ma < peak - 1e-6 * abs(peak)
),
runs AS (
  SELECT book_id, kind, series, min(i) AS first, max(i) AS last, max(peak) AS peak, min(ma) AS low,
         arg_min(sales_date, (ma, sales_date)) AS trough_date FROM down GROUP BY book_id, kind, series, run
)
SELECT r.book_id, r.kind, r.series, p.sales_date AS peak_date, r.trough_date, n.sales_date AS recovery_date,
       CASE WHEN r.peak <> 0 THEN r.low / r.peak - 1 END AS depth
FROM runs r
JOIN peaks p ON p.book_id = r.book_id AND p.kind = r.kind AND p.series = r.series AND p.i = r.first - 1
LEFT JOIN peaks n ON n.book_id = r.book_id AND n.kind = r.kind AND n.series = r.series AND n.i = r.last + 1"""

SHEET_LAYOUT_CHECK = f"""
WITH fetched AS (
  SELECT f.fetch_id, b.*, trim(f.sheet_name, ' ') AS year FROM fetches f JOIN books b USING (book_id) WHERE http_status = 200
),
lines AS (SELECT DISTINCT ON (fetch_id, row_idx) * FROM sheet_lines),
placed AS (
  SELECT f.fetch_id, row_idx BETWEEN combined_first AND store_last AS inside,
         (row_idx BETWEEN combined_first AND combined_last AND coalesce(trim(c0, ' '), '') <> '')
         OR (row_idx BETWEEN store_first AND store_last
             AND coalesce(trim(c0, ' '), '') NOT IN (SELECT cat_code FROM category_tree)) AS misplaced,
         CASE WHEN row_idx = 3 THEN len(list_filter({MONTH_LIST}, lambda c: NOT ends_with(trim(c, ' '), f.year))) ELSE 0 END AS wrong
  FROM fetched f JOIN lines l USING (fetch_id)
)
SELECT f.fetch_id, any_value(f.book_id) AS book_id,
       CAST(any_value(store_last - combined_first + 1) - count(*) FILTER (inside) AS BIGINT) AS n_missing,
       count(*) FILTER (misplaced) AS n_misplaced, CAST(coalesce(sum(wrong), 0) AS BIGINT) AS n_wrong_year
FROM fetched f LEFT JOIN placed p USING (fetch_id) GROUP BY f.fetch_id"""

SHEETS_TO_REFETCH = "WITH bad AS (" + QUARANTINE_BAD_LINES + """),
held AS (SELECT book_id, sheet_year, max(vintage) AS held_vintage FROM (""" + LATEST_SHEET_SELECTION + """) GROUP BY ALL),
newest AS (SELECT book_id, max(vintage) AS newest_vintage FROM fetches GROUP BY book_id),
due AS (
  SELECT b.book_id, newest_vintage, CAST(unnest(range(b.first_year, year(newest_vintage) + 1)) AS INTEGER) AS sheet_year
  FROM books b JOIN newest USING (book_id)
),
counted AS (SELECT book_id, sheet_year, count(*) AS n FROM bad GROUP BY ALL)
SELECT book_id, sheet_year, newest_vintage, held_vintage, coalesce(n, 0) AS n_bad_lines
FROM due LEFT JOIN held USING (book_id, sheet_year) LEFT JOIN counted USING (book_id, sheet_year)
WHERE held_vintage IS NULL OR held_vintage < newest_vintage OR n > 0"""

MONTHLY = """
monthly AS (
  SELECT 'store' AS kind, book_id, cat_code AS series, sales_date, max(sales) AS value
  FROM store_months WHERE sales IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'combined', book_id, cat_name, sales_date, max(sales) FROM combined_months WHERE sales IS NOT NULL GROUP BY ALL
)"""

CATEGORY_ROLLUP = "WITH RECURSIVE" + MONTHLY + """,
below AS (
  SELECT cat_code AS top, cat_code AS part FROM category_tree
  UNION SELECT b.top, t.cat_code FROM below b JOIN category_tree t ON t.parent_code = b.part
),
own AS (
  SELECT book_id, series AS part, year(sales_date) AS year, sum(value) AS sales
  FROM monthly WHERE kind = 'store' GROUP BY ALL
),
covered AS (
  SELECT DISTINCT o.book_id, o.year, b.top AS part FROM own o JOIN below b USING (part) WHERE b.top <> b.part
)
SELECT f.book_id, b.top AS cat_code, CAST(f.year AS INTEGER) AS year, CAST(max(o.sales) AS BIGINT) AS own_sales,
       CAST(sum(f.sales) AS BIGINT) AS total_sales, count(*) AS n_parts
FROM (SELECT * FROM own ANTI JOIN covered USING (book_id, year, part)) f JOIN below b USING (part)
LEFT JOIN own o ON o.book_id = f.book_id AND o.year = f.year AND o.part = b.top
GROUP BY ALL"""

AREA_GROWTH = "WITH" + MONTHLY + """,
years AS (
  SELECT book_id, series, year(sales_date) AS year, sum(value) AS total FROM monthly
  WHERE kind = 'store' AND series IN (SELECT cat_code FROM category_tree WHERE depth = 1)
  GROUP BY ALL HAVING count(*) = 12
),
pairs AS (
  SELECT b.book_id, b.series, b.year, a.total AS t0, b.total AS t1
  FROM years a JOIN years b ON b.book_id = a.book_id AND b.series = a.series AND b.year = a.year + 1
),
nation AS (
  SELECT series, year, t0 AS n0, t1 AS n1, sum(t1) OVER (PARTITION BY year) / sum(t0) OVER (PARTITION BY year) - 1 AS g
  FROM pairs WHERE book_id = 1 AND t0 <> 0
)
SELECT book_id, CAST(year AS INTEGER) AS year, count(*) AS n_categories, CAST(sum(t0) AS BIGINT) AS prev_sales,
       CAST(sum(t1 - t0) AS BIGINT) AS change, sum(t0 * g) AS nation_part, sum(t0 * (n1 / n0 - 1 - g)) AS mix_part,
       sum(t1 - t0 * (n1 / n0)) AS area_part
FROM pairs JOIN nation USING (series, year) WHERE book_id <> 1 GROUP BY ALL"""

YEAR_TO_DATE = EXTRACT_BASE.replace("JOIN chosen_done c", "JOIN chosen_all c") + """,
newest AS (SELECT book_id, max(sheet_year) AS newest FROM chosen_all GROUP BY book_id),
series AS (
  SELECT book_id, 'store' AS kind, cat_code AS series, sheet_year, sales_date, sales FROM store_long
  UNION ALL SELECT book_id, 'combined', cat_name, sheet_year, sales_date, sales FROM combined_long
),
both_years AS (
  SELECT book_id, kind, series, newest AS year, month(sales_date) AS m,
         max(sales) FILTER (WHERE sheet_year = newest) AS s1, max(sales) FILTER (WHERE sheet_year = newest - 1) AS s0
  FROM series JOIN newest USING (book_id) WHERE series <> '' GROUP BY ALL
)
SELECT book_id, kind, series, year, make_date(year, max(m), 1) AS last_month, count(*) AS n_months,
       CAST(sum(s1) AS BIGINT) AS sales, CAST(sum(s0) AS BIGINT) AS prev_sales,
       CASE WHEN sum(s0) <> 0 THEN sum(s1) / sum(s0) - 1 END AS change
FROM both_years WHERE s1 IS NOT NULL AND s0 IS NOT NULL GROUP BY book_id, kind, series, year"""

OUTLIER_MONTHS = "WITH" + MONTHLY + """,
others AS (
  SELECT m.*, o.value AS other, row_number() OVER (
           PARTITION BY m.kind, m.book_id, m.series, m.sales_date
           ORDER BY abs(year(o.sales_date) - year(m.sales_date)), o.sales_date) AS nearness
  FROM monthly m JOIN monthly o ON o.kind = m.kind AND o.book_id = m.book_id AND o.series = m.series
   AND month(o.sales_date) = month(m.sales_date) AND o.sales_date <> m.sales_date
),
judged AS (
  SELECT kind, book_id, series, sales_date, value, CAST(median(other) AS BIGINT) AS usual
  FROM others WHERE nearness <= 3 GROUP BY ALL HAVING count(*) = 3 AND median(other) <> 0
),
spread AS (
  SELECT kind, book_id, series, median(abs(value / usual - 1)) AS spread FROM judged GROUP BY ALL
)
SELECT book_id, kind, series, sales_date, value, usual, value / usual - 1 AS deviation
FROM judged JOIN spread USING (kind, book_id, series) WHERE abs(value / usual - 1) > 8 * spread"""

DOWNLOAD_BURSTS = """
WITH paused AS (
  SELECT *, coalesce(fetched_at - lag(fetched_at) OVER w > INTERVAL 60 MINUTE, false) AS pause
  FROM fetches WINDOW w AS (PARTITION BY book_id ORDER BY fetched_at, fetch_id)
),
numbered AS (
  SELECT *, sum(CAST(pause AS INTEGER)) OVER (PARTITION BY book_id ORDER BY fetched_at, fetch_id) AS crawl FROM paused
),
sheets AS (
  SELECT book_id, crawl, trim(sheet_name, ' ') AS sheet, min(fetched_at) AS first, max(fetched_at) AS last, count(*) AS n,
         count(*) FILTER (WHERE http_status = 200) AS n_ok
  FROM numbered GROUP BY ALL
)
SELECT book_id, min(first) AS started_at, max(last) AS ended_at, CAST(sum(n) AS BIGINT) AS n_downloads,
       count(*) AS n_sheets, CAST(sum(n - n_ok) AS BIGINT) AS n_failed, count(*) FILTER (WHERE n_ok = 0) AS n_lost
FROM sheets GROUP BY book_id, crawl"""

LOAD_PREVIEW = CLEAN_BASE + """,
after_load AS (
  SELECT 'store' AS table_name, book_id, cat_code AS series, sales_date, list_sort(list(sales)) AS content
  FROM patched WHERE action <> 'drop' GROUP BY ALL
  UNION ALL
  SELECT 'combined', book_id, cat_name, sales_date, list_sort(list(sales)) FROM combined_long GROUP BY ALL
),
before_load AS (
  SELECT 'store' AS table_name, book_id, cat_code AS series, sales_date, list_sort(list(sales)) AS content
  FROM store_months GROUP BY ALL
  UNION ALL
  SELECT 'combined', book_id, cat_name, sales_date, list_sort(list(sales)) FROM combined_months GROUP BY ALL
),
cells AS (
  SELECT table_name, book_id, CAST(year(sales_date) AS INTEGER) AS year, a.content AS a, b.content AS b
  FROM after_load a FULL JOIN before_load b USING (table_name, book_id, series, sales_date)
)
SELECT table_name, book_id, year, count(*) FILTER (WHERE b IS NULL) AS n_added,
       count(*) FILTER (WHERE a IS NULL) AS n_removed, count(*) FILTER (WHERE a <> b) AS n_changed,
       count(*) FILTER (WHERE a = b) AS n_same
FROM cells GROUP BY ALL HAVING count(a) > 0"""

QUERIES: dict[str, str] = {
    "latest_sheet_selection": LATEST_SHEET_SELECTION,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES,
    "extract_sales": EXTRACT_SALES,
    "clean_store_sales": CLEAN_STORE_SALES,
    "sheet_grid_scan": SHEET_GRID_SCAN,
    "sheet_year_select": SHEET_YEAR_SELECT,
    "block_slice": BLOCK_SLICE,
    "unpivot_combined": UNPIVOT_COMBINED,
    "unpivot_store": UNPIVOT_STORE,
    "union_years": UNION_YEARS,
    "published_totals": PUBLISHED_TOTALS,
    "drop_missing_totals": DROP_MISSING_TOTALS,
    "gap_triage": GAP_TRIAGE,
    "gap_report": GAP_REPORT,
    "nulls_by_year": NULLS_BY_YEAR,
    "nulls_by_category": NULLS_BY_CATEGORY,
    "select_flagged_groups": SELECT_FLAGGED_GROUPS,
    "drop_sparse_groups": DROP_SPARSE_GROUPS,
    "patch_missing": PATCH_MISSING,
    "clean_summary": CLEAN_SUMMARY,
    "check_drop_accounting": CHECK_DROP_ACCOUNTING,
    "annual_totals": ANNUAL_TOTALS,
    "sort_totals": ANNUAL_TOTALS + " ORDER BY year, cat_name, book_id",
    "union_annual_totals": UNION_ANNUAL_TOTALS,
    "row_counts": ROW_COUNTS,
    "null_profile": NULL_PROFILE,
    "select_series": SELECT_SERIES,
    "date_cutoff": DATE_CUTOFF,
    "table_scan": TABLE_SCAN,
    "duplicate_months": DUPLICATE_MONTHS,
    "series_coverage": SERIES_COVERAGE,
    "constraint_violations": CONSTRAINT_VIOLATIONS,
    "hierarchy_consistency": HIERARCHY_CONSISTENCY,
    "pivot_categories": PIVOT_CATEGORIES,
    "drop_incomplete_rows": DROP_INCOMPLETE_ROWS,
    "compare_monthly": COMPARE_MONTHLY,
    "rolling_unsmoothed": ROLLING_UNSMOOTHED,
    "compare_annual": COMPARE_ANNUAL,
    "rolling_5ma": ROLLING_5MA,
    "rolling_12ma": ROLLING_12MA,
    "change_monthly": CHANGE_MONTHLY,
    "change_annual": CHANGE_ANNUAL,
    "share_monthly": SHARE_MONTHLY,
    "share_annual": SHARE_ANNUAL,
    "interpolate_linear": INTERPOLATE_LINEAR,
    "percent_change": PERCENT_CHANGE,
    "rolling_mean": ROLLING_MEAN,
    "weighted_moving_average": WEIGHTED_MOVING_AVERAGE,
    "centered_moving_average": CENTERED_MOVING_AVERAGE,
    "change_same_month_last_year": CHANGE_SAME_MONTH_LAST_YEAR,
    "annual_resample": ANNUAL_RESAMPLE,
    "trend_monthly": TREND_MONTHLY,
    "trend_annual": TREND_ANNUAL,
    "download_audit": DOWNLOAD_AUDIT,
    "stream_sheet_ingest": STREAM_SHEET_INGEST,
    "stream_download_monitor": STREAM_DOWNLOAD_MONITOR,
    "stream_bad_line_counts": STREAM_BAD_LINE_COUNTS,
    "join_totals": JOIN_TOTALS,
    "total_variances": TOTAL_VARIANCES,
    "check_combined_count": CHECK_COMBINED_COUNT,
    "check_store_count": CHECK_STORE_COUNT,
    "validate_source_only": VALIDATE_SOURCE_ONLY,
    "vintage_revisions": VINTAGE_REVISIONS,
    "published_value_history": PUBLISHED_VALUE_HISTORY,
    "category_comovement": CATEGORY_COMOVEMENT,
    "sales_downturns": SALES_DOWNTURNS,
    "sheet_layout_check": SHEET_LAYOUT_CHECK,
    "sheets_to_refetch": SHEETS_TO_REFETCH,
    "category_rollup": CATEGORY_ROLLUP,
    "area_growth": AREA_GROWTH,
    "year_to_date": YEAR_TO_DATE,
    "outlier_months": OUTLIER_MONTHS,
    "download_bursts": DOWNLOAD_BURSTS,
    "load_preview": LOAD_PREVIEW,
}

"""Column expressions for spreadsheet cells, names, codes and dates.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers the source writes in a month cell instead of a number:
# "(S)" = withheld, "(NA)" = not available. Both mean "no value".
MISSING_TOKENS = ("(S)", "(NA)")

CELL_COLUMNS = [f"c{i}" for i in range(15)]  # c0 code, c1 name, c2..c13 months, c14 total
MONTH_CELLS = [f"c{m + 1}" for m in range(1, 13)]  # c2..c13 = January..December
TOTAL_CELL = "c14"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sheet_year(sheet_name: Column | str) -> Column:
    """Year of a sheet from its (possibly blank-padded) name; NULL if not a number."""
    return F.trim(_col(sheet_name)).try_cast("int")


def is_readable_month(c: Column | str) -> Column:
    """A month cell is readable when, trimmed, it is digits, a missing-value
    marker (case-sensitive), empty, or NULL."""
    c = _col(c)
    t = F.trim(c)
    return (
        c.isNull()
        | (t == F.lit(""))
        | t.rlike("^[0-9]+$")
        | t.isin(*MISSING_TOKENS)
    )


def cell_to_sales(c: Column | str) -> Column:
    """Parse a month or total cell: trimmed digits give the number, anything
    else (markers, blanks, NULL) gives NULL. Never NaN, never an error."""
    t = F.trim(_col(c))
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def clean_name(c: Column | str) -> Column:
    """Trim a name and collapse runs of blanks to a single blank."""
    return F.regexp_replace(F.trim(_col(c)), " +", " ")


def clean_code(c: Column | str) -> Column:
    """A category code as text, trimmed; compared as a string, never a number."""
    return F.trim(_col(c).cast("string"))


def month_start(year: Column | str, month: Column | str | int) -> Column:
    """First day of the given month."""
    m = F.lit(month) if isinstance(month, int) else _col(month)
    return F.make_date(_col(year), m, F.lit(1))


def year_end(year: Column | str) -> Column:
    """31 December of the given year, the label of an annual sum."""
    return F.make_date(_col(year), F.lit(12), F.lit(31))


def round_half_away(c: Column | str) -> Column:
    """Round to a whole number with halves away from zero, as BIGINT."""
    return F.round(_col(c), 0).cast("bigint")


def month_index(d: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE; NULL when either is NULL or den is zero."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))

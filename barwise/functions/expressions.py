"""Column expressions shared by every bar job.

Bars arrive with NaN, zero prices and text dates. These helpers give one
meaning to each of those cases so that all jobs agree:

* NaN is a missing value, the same as NULL.
* ``x / 0`` is +inf or -inf by the sign of ``x``; ``0 / 0`` and any missing
  operand give NULL.
* A rolling statistic needs ``w`` finite values in its ``w``-row frame.

All helpers build JVM-side expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

INF = float("inf")

# A valid bar date is written as YYYY-MM-DD at the start of the (trimmed) text.
DATE_PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2}"
DATE_FORMAT = "yyyy-MM-dd"
# White space trimmed from symbols and date texts: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_double() -> Column:
    return F.lit(None).cast("double")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; everything else, infinities included, is kept.

    Text that is not a number also becomes NULL rather than failing the job.
    """
    return F.nanvl(col(c).try_cast("double"), null_double())


def is_finite(c: str | Column) -> Column:
    """True for a real number; NULL for a missing value."""
    x = col(c)
    return ~F.isnan(x) & (F.abs(x) < F.lit(INF))


def finite_or_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(is_finite(x), x)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division with the bar-data conventions: x/0 is signed infinity, 0/0 is NULL.

    NaN operands count as missing (Spark would order NaN above every number).
    """
    n, d = col(num).try_cast("double"), col(den).try_cast("double")
    # NaN * inf and 0 * inf are NaN, so one check at the end finds every missing result.
    return F.nanvl(F.when(d == 0, n * F.lit(INF)).otherwise(F.try_divide(n, d)), null_double())


def trim_space(c: str | Column) -> Column:
    """Strip surrounding white space, tabs included (plain ``trim`` only strips blanks)."""
    return F.trim(col(c), F.lit(WHITE_SPACE))


def normalize_symbol(c: str | Column) -> Column:
    """Trimmed, upper-cased ticker; NULL when nothing is left."""
    s = F.upper(trim_space(c))
    return F.when(F.length(s) > 0, s)


def parse_bar_date(c: str | Column) -> Column:
    """The calendar date written at the start of the text, ignoring any time or zone.

    ``2024-01-02 23:30:00-05:00`` gives 2024-01-02 with no zone conversion.
    Text that does not start with a valid YYYY-MM-DD date gives NULL.
    """
    t = trim_space(col(c).cast("string"))
    return F.when(t.rlike(DATE_PREFIX_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / micros_per_day).cast("int"))


def series_window(key: str | list[str] = "symbol", order: str | list[str] = "date") -> WindowSpec:
    keys, orders = ([x] if isinstance(x, str) else list(x) for x in (key, order))
    return Window.partitionBy(*keys).orderBy(*orders)


def rolling(
    agg: Callable[[Column], Column], x: str | Column, w: int, window: WindowSpec
) -> Column:
    """``agg`` over the ``w`` rows ending at the current row, when all ``w`` are finite.

    Infinite values count as missing. A shorter or incomplete frame gives NULL.
    """
    y = finite_or_null(x)
    frame = window.rowsBetween(-(w - 1), 0)
    return F.when(F.count(y).over(frame) == w, agg(y).over(frame))


def within_tolerance(expected: Column, actual: Column, rtol: float = 1e-5, atol: float = 1e-8) -> Column:
    """``|e - a| <= atol + rtol * |a|``; infinities match only the same infinity.

    NULL on either side is not a match (the result is false, never NULL).
    """
    both_finite = is_finite(expected) & is_finite(actual)
    close = F.abs(expected - actual) <= F.lit(atol) + F.lit(rtol) * F.abs(actual)
    same_inf = ~is_finite(expected) & (expected == actual)
    return F.coalesce(F.when(both_finite, close).otherwise(same_inf), F.lit(False))

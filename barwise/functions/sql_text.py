"""Building blocks for the DuckDB statements that restate each job in SQL.

The statements serve as independent checks of the DataFrame jobs: they
follow the written rules literally (for example, fill first and then keep
the last delivery) where the jobs use a cheaper equivalent plan.
"""

from __future__ import annotations

EDGE_SPACE = r"'^\s+|\s+$'"


def sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, {EDGE_SPACE}, '', 'g')"


def sql_symbol(expr: str) -> str:
    s = f"upper({sql_trim(expr)})"
    return f"CASE WHEN length({s}) > 0 THEN {s} END"


def sql_bar_date(expr: str) -> str:
    t = sql_trim(expr)
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END"
    )


def sql_nan_null(expr: str) -> str:
    return f"CASE WHEN isnan(CAST({expr} AS DOUBLE)) THEN NULL ELSE CAST({expr} AS DOUBLE) END"


def sql_div(num: str, den: str) -> str:
    """x/0 is signed infinity; 0/0, NaN results and NULL operands are NULL."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN (CASE WHEN ({num}) > 0 THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN ({num}) < 0 THEN CAST('-Infinity' AS DOUBLE) END) "
        f"ELSE (CASE WHEN isnan(({num}) / ({den})) THEN NULL ELSE ({num}) / ({den}) END) END)"
    )


def sql_finite(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def sql_rolling(fn: str, expr: str, w: int, part: str = "symbol", order: str = "date") -> str:
    frame = f"(PARTITION BY {part} ORDER BY {order} ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"
    y = sql_finite(expr)
    return f"(CASE WHEN count({y}) OVER {frame} = {w} THEN {fn}({y}) OVER {frame} END)"


def sql_utc_date(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"

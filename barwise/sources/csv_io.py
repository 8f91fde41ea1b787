"""Headed CSV files of bars: writing, reading back by header name, inferring types.

CSV is the interchange format of bar tables. Reading binds every column by
its header name (never by position), treats an empty field as missing, and
accepts ``inf``/``-inf`` and integral values written like ``1200.0``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.expressions import DATE_FORMAT, nan_to_null, normalize_symbol, trim_space
from barwise.sources import storage
from barwise.sources.vendor import conform_schema, standard_name

# Column types of a labeled bar table.
LABELED_TYPES = {
    "symbol": "string",
    "date": "date",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
    "adj_close": "double",
    "daily_return": "double",
    "next_day_return": "double",
    "target": "int",
}

INT_PATTERN = r"^[+-]?\d+$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
INT_RANGE = (-(2**31), 2**31 - 1)
LONG_RANGE = (-(2**63), 2**63 - 1)


def write_bars_csv(df: DataFrame, path: str, sort_within: list[str] | None = None) -> None:
    """Write a headed CSV folder, replacing it; missing values are empty fields."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("overwrite").option("header", True).option("emptyValue", "").csv(path)


def read_by_header(spark: SparkSession, path: str) -> list[DataFrame]:
    """The headed CSV files under ``path``, one table of texts per different header.

    Spark takes one header for a whole read, so files are read together only where
    their headers agree. Only the first line of each file is read to find out.
    Columns are named by the files' own headers.
    """
    files = sorted(spark.read.option("recursiveFileLookup", True).text(path).inputFiles())
    by_head: dict[str, list[str]] = {}
    for file, head in storage.first_lines(spark, files).items():
        if head.strip():
            by_head.setdefault(head, []).append(file)
    reader = spark.read.option("header", True).option("inferSchema", False)
    if not by_head:
        return [reader.csv(path)]
    return [reader.csv(own) for _, own in sorted(by_head.items())]


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every field as text, columns bound by name over all files; a column that a file lacks is missing there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), read_by_header(spark, path))


def _typed(c: str, kind: str) -> Column:
    text = trim_space(F.col(c))
    if kind == "string":
        return F.col(c)
    if kind == "date":
        return F.try_to_date(text, DATE_FORMAT)
    as_double = nan_to_null(text.try_cast("double"))
    if kind == "double":
        return as_double
    return as_double.cast(kind)


def read_bars_csv(
    spark: SparkSession,
    path: str,
    types: dict[str, str] = LABELED_TYPES,
    symbol: str | None = None,
) -> DataFrame:
    """Bars from a headed CSV, bound by header name and typed as ``types``.

    A file without a ``symbol`` column gets ``symbol`` as a constant. Columns
    named in ``types`` but absent from the file are an error.
    """
    raw = read_raw_csv(spark, path)
    present = set(raw.columns)
    cols = []
    for name, kind in types.items():
        if name in present:
            cols.append(_typed(name, kind).alias(name))
        elif name == "symbol" and symbol is not None:
            cols.append(F.lit(symbol).alias("symbol"))
        else:
            raise ValueError(f"CSV at {path} has no column {name!r}")
    return raw.select(*cols)


def infer_column_types(spark: SparkSession, path: str) -> DataFrame:
    """Per column in header order: the narrowest of int, bigint, double, date, string.

    A type is chosen when it parses every non-empty field of the column; a
    column with no non-empty field is string. One distributed aggregate
    counts, per column, the fields each type parses.
    """
    raw = read_raw_csv(spark, path)
    aggs = []
    for c in raw.columns:
        t = trim_space(F.col(c))
        filled = t.isNotNull() & (F.length(t) > 0)
        as_dec = t.try_cast("decimal(38,0)")
        is_integral = filled & t.rlike(INT_PATTERN)
        aggs += [
            F.count_if(filled).alias(f"{c}__n"),
            F.count_if(is_integral & as_dec.between(*INT_RANGE)).alias(f"{c}__int"),
            F.count_if(is_integral & as_dec.between(*LONG_RANGE)).alias(f"{c}__bigint"),
            F.count_if(filled & t.try_cast("double").isNotNull()).alias(f"{c}__double"),
            F.count_if(filled & t.rlike(ISO_DATE_PATTERN) & F.try_to_date(t, DATE_FORMAT).isNotNull()).alias(
                f"{c}__date"
            ),
        ]
    counts = raw.agg(*aggs)

    def kind(c: str) -> Column:
        n = F.col(f"{c}__n")
        out = F.when(n == 0, F.lit("string"))
        for k in ("int", "bigint", "double", "date"):
            out = out.when(F.col(f"{c}__{k}") == n, F.lit(k))
        return out.otherwise(F.lit("string"))

    stacked = F.stack(
        F.lit(len(raw.columns)),
        *[x for i, c in enumerate(raw.columns, start=1) for x in (F.lit(i), F.lit(c), kind(c))],
    ).alias("position", "column_name", "inferred_type")
    return counts.select(stacked).select(F.col("position").cast("int"), "column_name", "inferred_type")


def with_file_order(tables: list[DataFrame]) -> list[DataFrame]:
    """Attach ``seq``: the row's 0-based position in file order (files by path, then offset) over all tables.

    The tables must come straight from file scans. Without a global sort: a row's
    position inside its file split follows from ``monotonically_increasing_id``
    (which counts up within a scan task), each split's first row and row
    count come from one aggregate with a row per split, and the splits'
    offsets are a running sum over that small table, joined back. It is part of the
    same plan, as files may be split otherwise the next time they are read.
    """
    split = ["_file", "_block"]
    tagged = [
        table.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
        )
        for table in tables
    ]
    splits = [t.groupBy(*split).agg(F.min("_mid").alias("_first"), F.count("*").alias("_rows")) for t in tagged]
    before = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    offsets = reduce(DataFrame.unionByName, splits).select(
        *split, "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    seq = (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint")
    # One row per file split is small, so the rows themselves need not move.
    return [t.join(F.broadcast(offsets), split).select(*table.columns, seq.alias("seq")) for t, table in zip(tagged, tables)]


def _raw_bars(table: DataFrame, path: str, symbol: str | None) -> DataFrame:
    names = {standard_name(c): c for c in table.columns}
    ticker = names.get("symbol") or names.get("ticker")
    if ticker is None and symbol is None:
        raise ValueError(f"a CSV file at {path} has no symbol column and no symbol was given")
    own = {
        "_raw_symbol": F.col(f"`{ticker}`") if ticker is not None else F.lit(symbol),
        "_raw_date": F.col(f"`{names['date']}`") if "date" in names else F.lit(None),
    }
    conformed = conform_schema(table.withColumns(own), carried=("seq", *own))
    adjusted = [] if "adj_close" in conformed.columns else [F.lit(None).cast("double").alias("adj_close")]
    return conformed.select(
        normalize_symbol("_raw_symbol").alias("symbol"),
        "seq",
        *[c for c in conformed.columns if c not in ("seq", *own)],
        *adjusted,
        F.col("_raw_symbol").alias("raw_symbol"),
        F.col("_raw_date").alias("raw_date"),
    )


def read_raw_bars_csv(spark: SparkSession, path: str, symbol: str | None = None) -> DataFrame:
    """Raw bars from headed vendor CSV files, in delivery (file) order, ready for cleaning.

    Files may differ in field order, in the case of their headers and in further
    fields, which are dropped. Names are standardized and the bar columns conformed
    file by file: a file that lacks a required column is an error, one without
    ``adj_close`` has none, one without a ticker takes ``symbol``. ``seq`` numbers rows
    in file order over all files, so equal lines stay separate deliveries. The
    result has the columns that ``sources.tables.normalize_feed`` produces, so all
    cleaning jobs apply.
    """
    tables = with_file_order(read_by_header(spark, path))
    return reduce(DataFrame.unionByName, [_raw_bars(table, path, symbol) for table in tables])

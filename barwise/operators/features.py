"""Backward-looking features over labeled bars, and their audits.

Every feature at a date reads only that row and earlier rows of the same
symbol, so features never change when later bars change. All windows are
row frames over ``partitionBy(symbol).orderBy(date)`` and share the single
exchange and sort that labeling already paid for.

Default settings: lags 1, 2, 3, 5, 10; moving averages, volatilities and
volume averages over 5, 10 and 20 rows; moving averages on ``close``; the
two price features on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from barwise.functions import sql_text as q
from barwise.functions.expressions import rolling, safe_div, series_window
from barwise.operators.cleaning import CLEAN_CTE, FEED_CTE
from barwise.operators.labels import HAS_NEXT, LABELED_CTE, add_labels, keep_labeled

PRICE_COLUMN_CHOICES = ("open", "high", "low", "close", "adj_close")
PRICE_FEATURES = ["high_low_spread", "close_position_in_range"]


@dataclass(frozen=True)
class FeatureSettings:
    """Which features to build. The defaults give the standard 22 features."""

    lags: tuple[int, ...] = (1, 2, 3, 5, 10)
    ma_windows: tuple[int, ...] = (5, 10, 20)
    volatility_windows: tuple[int, ...] = (5, 10, 20)
    volume_windows: tuple[int, ...] = (5, 10, 20)
    price_col: str = "close"
    price_features: bool = True
    config_id: int | None = field(default=None, compare=False)

    @classmethod
    def from_row(cls, row: Row) -> FeatureSettings:
        d = row.asDict()

        def tup(v):
            return None if v is None else tuple(int(x) if x is not None else None for x in v)

        return cls(
            lags=tup(d.get("lags")),
            ma_windows=tup(d.get("ma_windows")),
            volatility_windows=tup(d.get("volatility_windows")),
            volume_windows=tup(d.get("volume_windows")),
            price_col=d.get("price_col"),
            price_features=True if d.get("price_features") is None else bool(d["price_features"]),
            config_id=d.get("config_id"),
        )

    def problems(self) -> list[str]:
        """Reasons the settings cannot be used; empty when they are valid."""
        out = []
        lists = {
            "lags": self.lags,
            "ma_windows": self.ma_windows,
            "volatility_windows": self.volatility_windows,
            "volume_windows": self.volume_windows,
        }
        for name, values in lists.items():
            if values is None:
                out.append(f"{name} is missing")
                continue
            if any(v is None or v < 1 for v in values):
                out.append(f"{name} has a value below 1")
            if len(set(values)) != len(values):
                out.append(f"{name} repeats a value")
        if self.price_col not in PRICE_COLUMN_CHOICES:
            out.append(f"price_col {self.price_col!r} is not a price column")
        return out

    def validate(self) -> FeatureSettings:
        bad = self.problems()
        if bad:
            raise ValueError("invalid feature settings: " + "; ".join(bad))
        return self

    @property
    def max_window(self) -> int:
        """Longest frame among the windowed features (lags excluded)."""
        return max([*self.ma_windows, *self.volatility_windows, *self.volume_windows], default=1)

    @property
    def rows_needed(self) -> int:
        """How many last bars of a symbol decide the features of its latest one."""
        returns = [k + 1 for k in self.lags] + list(self.volatility_windows)
        return max([self.max_window, *(n + 1 for n in returns)])

    def feature_names(self) -> list[str]:
        """Model-input feature names in their fixed order."""
        names = [f"return_lag_{k}" for k in self.lags]
        for w in self.ma_windows:
            names += [f"ma_{w}", f"price_to_ma_{w}"]
        names += [f"volatility_{w}" for w in self.volatility_windows]
        for w in self.volume_windows:
            names += [f"volume_ma_{w}", f"volume_ratio_{w}"]
        if self.price_features:
            names += PRICE_FEATURES
        return names

    def expected_warmup(self) -> dict[str, int]:
        """Leading missing rows each feature has on gap-free labeled bars."""
        out = {f"return_lag_{k}": k + 1 for k in self.lags}
        for w in self.ma_windows:
            out[f"ma_{w}"] = w - 1
            out[f"price_to_ma_{w}"] = w - 1
        out.update({f"volatility_{w}": w for w in self.volatility_windows})
        for w in self.volume_windows:
            out[f"volume_ma_{w}"] = w - 1
            out[f"volume_ratio_{w}"] = w - 1
        if self.price_features:
            out.update({n: 0 for n in PRICE_FEATURES})
        return out


DEFAULT_SETTINGS = FeatureSettings()


def feature_columns(
    settings: FeatureSettings, key: str = "symbol", order: str = "date", prefix: str = ""
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Feature expressions in two layers: window results, then ratios built on them.

    Output names carry ``prefix``, so several settings can share one DataFrame.
    """
    w = series_window(key, order)
    price = F.col(settings.price_col)
    first: dict[str, Column] = {}
    second: dict[str, Column] = {}
    for k in settings.lags:
        first[f"{prefix}return_lag_{k}"] = F.lag("daily_return", k).over(w)
    for n in settings.ma_windows:
        first[f"{prefix}ma_{n}"] = rolling(F.avg, price, n, w)
        second[f"{prefix}price_to_ma_{n}"] = safe_div(price, F.col(f"{prefix}ma_{n}")) - F.lit(1.0)
    for n in settings.volatility_windows:
        first[f"{prefix}volatility_{n}"] = rolling(F.stddev_samp, "daily_return", n, w)
    for n in settings.volume_windows:
        first[f"{prefix}volume_ma_{n}"] = rolling(F.avg, "volume", n, w)
        second[f"{prefix}volume_ratio_{n}"] = safe_div(F.col("volume"), F.col(f"{prefix}volume_ma_{n}"))
    if settings.price_features:
        spread = F.col("high") - F.col("low")
        first[f"{prefix}high_low_spread"] = safe_div(spread, F.col("close"))
        first[f"{prefix}close_position_in_range"] = F.when(
            spread > 0, safe_div(F.col("close") - F.col("low"), spread)
        ).otherwise(F.lit(0.5))
    return first, second


def add_features(
    df: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    key: str = "symbol",
    order: str = "date",
) -> DataFrame:
    """``df`` (bars with ``daily_return``) plus the feature columns, in feature order."""
    settings.validate()
    first, second = feature_columns(settings, key, order)
    df = df.withColumns(first).withColumns(second)
    base = [c for c in df.columns if c not in set(settings.feature_names())]
    return df.select(*base, *settings.feature_names())


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no missing value in any column; infinities stay."""
    return df.na.drop(how="any")


def is_complete(df: DataFrame) -> Column:
    """Whether ``complete_rows`` keeps a row of ``df``."""
    out = F.lit(True)
    for name, kind in df.dtypes:
        out = out & F.col(name).isNotNull() & (~F.isnan(name) if kind == "double" else F.lit(True))
    return out


def feature_matrix_all(
    clean: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    key: str = "symbol",
    order: str = "date",
) -> DataFrame:
    """Every clean bar with labels, features and the ``_has_next`` flag, nothing dropped."""
    return add_features(add_labels(clean, key, order), settings, key, order)


def generate_features(
    clean: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    key: str = "symbol",
    order: str = "date",
) -> DataFrame:
    """The model-ready matrix: labeled bars with features, complete rows only.

    Features are computed over each symbol's whole history before any row
    is dropped, so a dropped row never restarts a warm-up.
    """
    return complete_rows(keep_labeled(feature_matrix_all(clean, settings, key, order)))


def select_features(
    matrix: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS, key: str = "symbol", order: str = "date"
) -> DataFrame:
    """The model inputs of a feature matrix: keys and features, in feature order, no labels."""
    return matrix.select(key, order, *settings.feature_names())


def features_of_labeled(
    labeled: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Features over an already labeled table (for example one read back from storage)."""
    return complete_rows(add_features(labeled, settings))


def bars_since(
    clean: DataFrame,
    start: dt.date,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    key: str = "symbol",
    order: str = "date",
) -> DataFrame:
    """The bars that decide all features and labels from ``start`` on: those bars and as many before as features look back on.

    Earlier bars that are left lack part of their past, so only rows from ``start`` on may be used.
    """
    # Of the bar and those that look back on it, the last one; a symbol's newest bars have fewer after them.
    reader = F.lead(order, settings.validate().rows_needed - 1).over(series_window(key, order))
    return clean.withColumn("_reader", reader).where(F.coalesce(F.col("_reader") >= F.lit(start), F.lit(True))).drop("_reader")


def bars_until(clean: DataFrame, end: dt.date, key: str = "symbol", order: str = "date") -> DataFrame:
    """The bars that decide all features and labels up to ``end``: those bars and each symbol's next one.

    The next bar lacks its own label, so only rows up to ``end`` may be used.
    """
    before = F.lag(order).over(series_window(key, order))
    return clean.withColumn("_before", before).where(F.coalesce(F.col("_before"), F.col(order)) <= F.lit(end)).drop("_before")


def latest_feature_snapshot(
    clean: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    key: str = "symbol",
    order: str = "date",
) -> DataFrame:
    """Each symbol's most recent bar with its features, when all of them are present.

    The last bar has no label yet, which is exactly the bar a model scores. Only
    as many last bars per symbol as its features look back on reach their windows.
    """
    names = settings.validate().feature_names()
    bars, whole = series_window(key, order), Window.partitionBy(key).orderBy(order)
    after = F.count("*").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - F.row_number().over(bars)
    tail = clean.withColumn("_after", after).where(F.col("_after") < settings.rows_needed).drop("_after")
    all_rows = feature_matrix_all(tail, settings, key, order)
    complete = F.lit(True)
    for n in names:
        complete = complete & F.col(n).isNotNull()
    return all_rows.where(~F.col(HAS_NEXT) & complete).select(key, order, *names)


POSITION = "position"


def with_position(df: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Adds the 1-based row number per symbol in date order (shares the feature windows' sort)."""
    return df.withColumn(POSITION, F.row_number().over(series_window(key, order)))


def warmup_audit(
    clean: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    key: str = "symbol",
    order: str = "date",
) -> DataFrame:
    """Per symbol and feature: leading missing rows versus the expected warm-up.

    ``all_null_in_head`` is true when the first ``max_window - 1`` labeled rows
    are all missing, the check a model pipeline runs against look-ahead
    leakage. ``adj_close`` is audited as well, as that check treats it as a
    feature.
    """
    labeled = keep_labeled(feature_matrix_all(clean, settings, key, order))
    return warmup_audit_of(labeled, settings, key, order)


def warmup_audit_of(
    labeled: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    key: str = "symbol",
    order: str = "date",
) -> DataFrame:
    """The warm-up audit over labeled bars that already carry their features.

    When ``labeled`` has a ``position`` column (1-based row number per symbol
    in date order, as ``with_position`` adds), the audit is a single
    aggregate; otherwise the position is computed with a window first.
    """
    names = settings.feature_names()
    audited = [*names, "adj_close"] if "adj_close" in labeled.columns else names
    expected = {**settings.expected_warmup(), "adj_close": 0}
    head = settings.max_window - 1
    pos = F.col(POSITION) if POSITION in labeled.columns else F.row_number().over(series_window(key, order))
    ranked = labeled.select(key, *audited, pos.alias("_pos"))
    aggs = [F.count("*").alias("_rows")]
    for n in audited:
        aggs.append(F.min(F.when(F.col(n).isNotNull(), F.col("_pos"))).alias(f"{n}__first"))
        aggs.append(F.count_if((F.col("_pos") <= head) & F.col(n).isNotNull()).alias(f"{n}__head"))
    per_symbol = ranked.groupBy(key).agg(*aggs)
    stacked = F.stack(
        F.lit(len(audited)),
        *[
            x
            for n in audited
            for x in (
                F.lit(n),
                F.coalesce(F.col(f"{n}__first") - 1, F.col("_rows")).cast("bigint"),
                F.lit(expected[n]).cast("bigint"),
                F.col(f"{n}__head") == 0,
            )
        ],
    ).alias("feature", "leading_nulls", "expected_nulls", "all_null_in_head")
    return per_symbol.select(key, stacked)


def row_accounting(
    clean: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    key: str = "symbol",
    order: str = "date",
) -> DataFrame:
    """Per symbol, and in total (symbol NULL): labeled input rows, complete rows kept, rows dropped."""
    return row_accounting_of(keep_labeled(feature_matrix_all(clean, settings, key, order)), settings, key)


def row_accounting_of(
    labeled: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS, key: str = "symbol"
) -> DataFrame:
    """Row accounting over labeled bars that already carry their features."""
    complete = F.lit(True)
    for c in labeled.columns:
        if c != POSITION:
            complete = complete & F.col(c).isNotNull()
    n_features = len(settings.feature_names())
    return (
        labeled.select(key, complete.alias("_complete"))
        .rollup(key)
        .agg(F.count("*").alias("input_rows"), F.count_if("_complete").alias("output_rows"))
        .select(
            key,
            "input_rows",
            "output_rows",
            (F.col("input_rows") - F.col("output_rows")).alias("dropped_rows"),
            F.lit(n_features).cast("int").alias("features"),
        )
    )


# --- Settings rows -----------------------------------------------------------


def settings_problems_column() -> Column:
    """For a feature_configs row: an array of reasons it is invalid (empty when valid)."""
    checks = []
    for name in ("lags", "ma_windows", "volatility_windows", "volume_windows"):
        c = F.col(name)
        checks += [
            F.when(c.isNull(), F.lit(f"{name} is missing")),
            F.when(F.exists(c, lambda x: x.isNull() | (x < 1)), F.lit(f"{name} has a value below 1")),
            F.when(F.size(F.array_distinct(c)) != F.size(c), F.lit(f"{name} repeats a value")),
        ]
    checks.append(
        F.when(
            F.col("price_col").isNull() | ~F.col("price_col").isin(*PRICE_COLUMN_CHOICES),
            F.lit("price_col is not a price column"),
        )
    )
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def invalid_settings(configs: DataFrame) -> DataFrame:
    """Settings rows that cannot be used, with their reasons."""
    return configs.select(
        "config_id", "name", settings_problems_column().alias("problems")
    ).where(F.size("problems") > 0)


def feature_names_table(configs: DataFrame) -> DataFrame:
    """Per valid settings row: its ordered feature names (computed in Spark, row by row)."""

    def names_for(col_name: str, prefixes: list[str]) -> Column:
        return F.flatten(
            F.transform(
                F.col(col_name),
                lambda x: F.array(*[F.concat(F.lit(p), x.cast("string")) for p in prefixes]),
            )
        )

    price = F.when(
        F.coalesce(F.col("price_features"), F.lit(True)),
        F.array(*[F.lit(n) for n in PRICE_FEATURES]),
    ).otherwise(F.array().cast("array<string>"))
    names = F.concat(
        names_for("lags", ["return_lag_"]),
        names_for("ma_windows", ["ma_", "price_to_ma_"]),
        names_for("volatility_windows", ["volatility_"]),
        names_for("volume_windows", ["volume_ma_", "volume_ratio_"]),
        price,
    )
    valid = configs.where(F.size(settings_problems_column()) == 0)
    return valid.select("config_id", F.posexplode(names).alias("pos", "feature")).select(
        "config_id", (F.col("pos") + 1).cast("int").alias("position"), "feature"
    )


# --- SQL restatements (DuckDB) ---------------------------------------------


def features_cte(settings: FeatureSettings = DEFAULT_SETTINGS, source: str = "labeled") -> str:
    """A ``feat_all`` CTE: ``source`` plus the feature columns, nothing dropped."""
    p = settings.price_col
    exprs = []
    for k in settings.lags:
        exprs.append(f"lag(daily_return, {k}) OVER (PARTITION BY symbol ORDER BY date) AS return_lag_{k}")
    for w in settings.ma_windows:
        ma = q.sql_rolling("avg", p, w)
        exprs.append(f"{ma} AS ma_{w}")
        exprs.append(f"{q.sql_div(p, ma)} - 1 AS price_to_ma_{w}")
    for w in settings.volatility_windows:
        exprs.append(f"{q.sql_rolling('stddev_samp', 'daily_return', w)} AS volatility_{w}")
    for w in settings.volume_windows:
        vma = q.sql_rolling("avg", "volume", w)
        exprs.append(f"{vma} AS volume_ma_{w}")
        exprs.append(f"{q.sql_div('volume', vma)} AS volume_ratio_{w}")
    if settings.price_features:
        exprs.append(f"{q.sql_div('high - low', 'close')} AS high_low_spread")
        exprs.append(
            f"CASE WHEN high - low > 0 THEN {q.sql_div('close - low', 'high - low')} ELSE 0.5 END "
            "AS close_position_in_range"
        )
    return f"feat_all AS (SELECT *, {', '.join(exprs)} FROM {source})"


def _complete_sql(columns: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in columns)


_LABELED_NAMES = [
    "symbol", "date", "open", "high", "low", "close", "volume", "adj_close",
    "daily_return", "next_day_return", "target",
]
_DEFAULT_NAMES = DEFAULT_SETTINGS.feature_names()

GENERATE_FEATURES_SQL = (
    f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE}, {features_cte()} "
    f"SELECT {', '.join(_LABELED_NAMES + _DEFAULT_NAMES)} FROM feat_all "
    f"WHERE {_complete_sql(_LABELED_NAMES + _DEFAULT_NAMES)}"
)

_NO_PRICE = FeatureSettings(price_features=False)
FEATURES_WITHOUT_PRICE_GROUP_SQL = (
    f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE}, {features_cte(_NO_PRICE)} "
    f"SELECT {', '.join(_LABELED_NAMES + _NO_PRICE.feature_names())} FROM feat_all "
    f"WHERE {_complete_sql(_LABELED_NAMES + _NO_PRICE.feature_names())}"
)

LATEST_FEATURE_SNAPSHOT_SQL = (
    f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE}, {features_cte(source='labeled_all')} "
    f"SELECT symbol, date, {', '.join(_DEFAULT_NAMES)} FROM feat_all "
    f"WHERE NOT _has_next AND {_complete_sql(_DEFAULT_NAMES)}"
)

_AUDITED = [*_DEFAULT_NAMES, "adj_close"]
_EXPECTED = {**DEFAULT_SETTINGS.expected_warmup(), "adj_close": 0}
WARMUP_AUDIT_SQL = (
    f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE}, {features_cte()}, "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS _pos FROM feat_all) "
    + " UNION ALL ".join(
        f"SELECT symbol, '{n}' AS feature, "
        f"CAST(coalesce(min(CASE WHEN {n} IS NOT NULL THEN _pos END) - 1, count(*)) AS BIGINT) AS leading_nulls, "
        f"CAST({_EXPECTED[n]} AS BIGINT) AS expected_nulls, "
        f"count(*) FILTER (WHERE _pos <= {DEFAULT_SETTINGS.max_window - 1} AND {n} IS NOT NULL) = 0 AS all_null_in_head "
        "FROM ranked GROUP BY symbol"
        for n in _AUDITED
    )
)

ROW_ACCOUNTING_SQL = (
    f"WITH {FEED_CTE}, {CLEAN_CTE}, {LABELED_CTE}, {features_cte()}, "
    f"flags AS (SELECT symbol, ({_complete_sql(_LABELED_NAMES + _DEFAULT_NAMES)}) AS ok FROM feat_all), "
    "per AS (SELECT symbol, CAST(count(*) AS BIGINT) AS input_rows, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS output_rows "
    "FROM flags GROUP BY symbol) "
    "SELECT symbol, input_rows, output_rows, input_rows - output_rows AS dropped_rows, "
    f"CAST({len(_DEFAULT_NAMES)} AS INTEGER) AS features FROM per UNION ALL "
    "SELECT NULL, CAST(sum(input_rows) AS BIGINT), CAST(sum(output_rows) AS BIGINT), "
    f"CAST(sum(input_rows - output_rows) AS BIGINT), CAST({len(_DEFAULT_NAMES)} AS INTEGER) FROM per"
)


# --- Several settings at once -----------------------------------------------


def shared_column(settings: FeatureSettings, feature: str) -> str:
    """Where ``features_of_all`` holds a feature: averages of prices differ by price column, the rest by name."""
    return f"{settings.price_col}__{feature}" if feature.startswith(("ma_", "price_to_ma_")) else feature


def features_of_all(
    clean: DataFrame, settings_list: list[FeatureSettings], key: str = "symbol", order: str = "date"
) -> DataFrame:
    """Labeled bars without a missing value, with every feature that any of the settings asks for.

    Each distinct lag and window is computed once, whatever number of settings
    shares it (see ``shared_column``). Features may be missing.
    """

    def every(name: str, among: list[FeatureSettings]) -> tuple[int, ...]:
        return tuple(sorted({x for s in among for x in getattr(s.validate(), name)}))

    rest = {name: every(name, settings_list) for name in ("lags", "volatility_windows", "volume_windows")}
    first, second = feature_columns(FeatureSettings(ma_windows=(), **rest), key, order)
    for price in sorted({s.price_col for s in settings_list}):
        windows = every("ma_windows", [s for s in settings_list if s.price_col == price])
        averages = FeatureSettings((), windows, (), (), price, False)
        for columns, more in zip((first, second), feature_columns(averages, key, order, f"{price}__")):
            columns |= more
    labeled = add_labels(clean, key, order)
    wide = keep_labeled(labeled.withColumns(first).withColumns(second))
    return wide.na.drop(how="any", subset=[c for c in labeled.columns if c != HAS_NEXT])


def matrix_of(features: DataFrame, settings: FeatureSettings, key: str = "symbol", order: str = "date") -> DataFrame:
    """The feature matrix of one of the settings, complete rows only, from ``features_of_all``."""
    names = settings.feature_names()
    return features.select(key, order, *[F.col(shared_column(settings, n)).alias(n) for n in names]).na.drop(how="any")


def long_features(matrices: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    """Matrices with different features, absent ones missing, as rows ``(*keys, feature, value)``."""
    cells = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("value")) for n in names])
    return matrices.select(*keys, F.inline(F.filter(cells, lambda c: c["value"].isNotNull())))

"""Feature diagnostics: how each feature relates to what it should predict.

Per feature, over rows of the feature matrix where both the feature and the
next-bar return are finite: the Pearson correlation with the next-bar
return, and the feature's mean on bars whose next bar rose and on bars
whose next bar did not. The features are stacked long once and summarized
in a single aggregate; correlation and means combine map-side, so the
work per feature is split across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.expressions import is_finite, nan_to_null


def feature_target_correlation(matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per feature: n, correlation with next_day_return, mean when the next bar rose or not."""
    stacked = F.stack(F.lit(len(names)), *[x for n in names for x in (F.lit(n), F.col(n))]).alias(
        "feature", "value"
    )
    long = matrix.select("next_day_return", "target", stacked).where(
        is_finite(F.col("value")) & is_finite(F.col("next_day_return"))
    )
    out = long.groupBy("feature").agg(
        F.count("*").alias("n"),
        F.corr("value", "next_day_return").alias("_corr"),
        F.avg(F.when(F.col("target") == 1, F.col("value"))).alias("mean_when_up"),
        F.avg(F.when(F.col("target") == 0, F.col("value"))).alias("mean_when_down"),
    )
    return out.select(
        "feature",
        "n",
        F.when(F.col("n") >= 2, nan_to_null("_corr")).alias("correlation"),
        "mean_when_up",
        "mean_when_down",
    )


def feature_target_correlation_sql(names: Sequence[str], source: str = "matrix") -> str:
    """DuckDB statement for the same summary over a ``source`` feature matrix relation."""
    parts = []
    for n in names:
        parts.append(
            f"SELECT '{n}' AS feature, CAST(count(*) AS BIGINT) AS n, "
            f"CASE WHEN count(*) >= 2 AND NOT isnan(corr({n}, next_day_return)) THEN corr({n}, next_day_return) END "
            "AS correlation, "
            f"avg({n}) FILTER (WHERE target = 1) AS mean_when_up, avg({n}) FILTER (WHERE target = 0) AS mean_when_down "
            f"FROM {source} WHERE isfinite({n}) AND isfinite(next_day_return) HAVING count(*) > 0"
        )
    return " UNION ALL ".join(parts)

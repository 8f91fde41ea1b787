"""Exact order statistics without sorting a whole group in one task.

``exact_quantile_edges`` returns, per group, the value at 0-based rank
``floor(f * n)`` of the group's sorted values for each fraction ``f``. A
window sorted by value would put each group into a single task; instead:

1. One aggregate computes ``n`` and approximate quantiles with a known rank
   error (``percentile_approx`` with ``accuracy`` A errs by at most n / A),
   which bracket each exact edge between a low and a high value.
2. A second aggregate counts, per group, the values below each low bracket
   and, for values inside a bracket, their count per distinct value.
3. A window over those distinct in-bracket values (about 4 n / A per
   bracket, fewer with ties) finds the exact rank.

All steps are aggregates or windows over small tables, so no task ever sees
more than a bracket's distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def exact_quantile_edges(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
    few_groups: bool = False,
) -> DataFrame:
    """Per group: ``(keys..., k, edge)`` with ``edge`` the value at rank floor(f_k * n), k from 1.

    Groups with no values yield no rows. ``value`` must hold no NULLs. With
    ``few_groups`` (a bounded number of groups, such as one per feature) the
    per-group brackets are broadcast, so rows are never shuffled by group.
    """
    keys = list(keys)
    slack = 2.0 / accuracy
    lo_q = [max(0.0, f - slack) for f in fractions]
    hi_q = [min(1.0, f + slack) for f in fractions]
    # In whole numbers: as doubles, 0.7 * 90 falls short of 63.
    exact = [Fraction(f).limit_denominator(1_000_000) for f in fractions]
    m = len(fractions)
    stats = df.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        # One sketch gives both ends of the brackets.
        F.percentile_approx(value, lo_q + hi_q, accuracy).alias("_ends"),
    )
    brackets = stats.select(
        *keys,
        "_n",
        F.slice("_ends", 1, m).alias("_lo"),
        F.slice("_ends", m + 1, m).alias("_hi"),
        F.array(*[F.expr(f"({x.numerator}L * _n) div {x.denominator}L") for x in exact]).alias("_rank"),
    )
    v = F.col(value)
    bounds = brackets.select(*keys, "_lo", "_hi")
    tagged = df.join(F.broadcast(bounds) if few_groups else bounds, keys)
    # Values below each low bracket, per k: count rows by how many low brackets lie above them.
    below_index = sum(((F.col("_lo")[i] > v).cast("int") for i in range(m)), F.lit(0))
    below = (
        tagged.groupBy(*keys, below_index.alias("_above"))
        .agg(F.count("*").alias("_c"))
    )
    ks = F.sequence(F.lit(1), F.lit(m))
    below_k = (
        below.select(*keys, "_above", "_c", F.explode(ks).alias("k"))
        # A value lies below lo_k exactly when lo_k is among the brackets above it,
        # i.e. when k > m - _above (low brackets are non-decreasing in k).
        .where(F.col("k") > F.lit(m) - F.col("_above"))
        .groupBy(*keys, "k")
        .agg(F.sum("_c").alias("_below"))
    )
    # Most values lie in no bracket; plain comparisons leave them out before the lists are built.
    in_any = reduce(or_, (v.between(F.col("_lo")[i], F.col("_hi")[i]) for i in range(m)))
    inside = tagged.where(in_any).select(
        *keys,
        v.alias("_v"),
        F.explode(
            F.filter(ks, lambda k: (F.col("_lo")[k - 1] <= v) & (v <= F.col("_hi")[k - 1]))
        ).alias("k"),
    )
    distinct_inside = inside.groupBy(*keys, "k", "_v").agg(F.count("*").alias("_c"))
    upto = Window.partitionBy(*keys, "k").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = distinct_inside.withColumn("_cum", F.sum("_c").over(upto))
    target = brackets.select(*keys, F.posexplode("_rank").alias("_pos", "_r")).select(
        *keys, (F.col("_pos") + 1).alias("k"), "_r"
    )
    located = (
        cum.join(target, [*keys, "k"])
        .join(below_k, [*keys, "k"], "left")
        .withColumn("_local", F.col("_r") - F.coalesce(F.col("_below"), F.lit(0)))
        .where(F.col("_cum") > F.col("_local"))
    )
    return located.groupBy(*keys, "k").agg(F.min("_v").alias("edge"))

"""Mixing sources to target weights, to the word where the documents allow it.

Every source gets a target number of words. Whole repeats of the source cover
most of a target above its size; what is left is a subset-sum problem. It is
solved on counts of documents by exact length: most of the budget is taken in
proportion from every length, and bounded-knapsack dynamic programming fills
the rest. Documents of one length are interchangeable, so a seeded hash picks
them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.steps import read_corpus, stored

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
# Words that dynamic programming fills; its work is bounded by this, whatever the source holds.
FINE_BUDGET = 1 << 16
RANKED_TOGETHER = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def fill_budget(sizes: np.ndarray, free: np.ndarray, budget: int) -> np.ndarray:
    """How many of each size to take so that their sum comes as near below ``budget`` as it can."""
    came = np.zeros(budget + 1, np.int64)
    reached = np.zeros(budget + 1, bool)
    reached[0] = True
    for i in np.argsort(-sizes, kind="stable"):
        size, ends = int(sizes[i]), np.flatnonzero(reached)
        for _ in range(min(int(free[i]), budget // size)):
            ends = ends[ends <= budget - size] + size
            ends = ends[~reached[ends]]
            if not len(ends):
                break
            reached[ends], came[ends] = True, i
        if reached[budget]:
            break
    take, at = np.zeros(len(sizes), np.int64), int(np.flatnonzero(reached)[-1])
    while at:
        take[came[at]] += 1
        at -= int(sizes[came[at]])
    return take


def choose_counts(
    sizes: np.ndarray, have: np.ndarray, budget: int, spare: int = 1, fine: int = FINE_BUDGET
) -> np.ndarray:
    """How many documents of each size (all above 0) make up ``budget`` words, each taken ``spare`` times at most."""
    total = int((sizes * have).sum())
    if budget <= 0 or not total:
        return np.zeros(len(sizes), np.int64)
    take = np.minimum(have, np.floor(have * (max(0, budget - fine // 2) / total)).astype(np.int64))
    left = budget - int((sizes * take).sum())
    for i in np.argsort(-sizes, kind="stable"):
        if left <= fine:
            break
        more = min(int(have[i] * spare - take[i]), left // int(sizes[i]), -(-(left - fine) // int(sizes[i])))
        take[i] += more
        left -= more * int(sizes[i])
    return take + fill_budget(sizes, have * spare - take, left)


def _choose(most: int) -> Callable:
    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ignore_index=True)
        budget, spare = int(rows["budget"].iloc[0]), max(1, most - int(rows["rounds"].iloc[0]))
        have = rows["have"].to_numpy()
        take = choose_counts(rows["size"].to_numpy(), have, budget, spare)
        return rows[["origin", "size", "have"]].assign(every=take // have, take=take % have)

    return choose


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (``source, source_size``) plus ``target``: words by weight, at most ``most`` times the size.

    Weights repeat over the sources in code point order, a null source last.
    What a source can't take goes to the others by weight, until none is above
    its limit.
    """
    spark = sources.sparkSession
    ordered = sources.orderBy(F.asc_nulls_last("source")).rdd.zipWithIndex()
    rows = ordered.map(lambda x: (*x[0], float(weights[x[1] % len(weights)])))
    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sources.schema)
    weighed = stored(spark.createDataFrame(rows, f"{names}, weight double"), "sources")
    limit = F.lit(most) * F.col("source_size").cast("double")
    total, weight = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    rate, before = (total or 0) / (weight or 1), -1.0
    while rate > before:
        full = limit <= F.col("weight") * rate
        given, weight = weighed.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            break
        before, rate = rate, max(rate, (total - (given or 0.0)) / weight)
    return weighed.withColumn("target", F.least(limit, F.col("weight") * rate)).drop("weight")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 0
) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, taken, repeats``.

    ``size`` is the document's number of words (null text: 0), ``repeats`` how
    often the mix takes it (0 to ``most``), ``taken`` the words that makes. The choice depends on ids, lengths and ``seed`` alone. A null source
    is a source of its own. Rows without an id and rows that share one count one by
    one. Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), words.alias("size"))
    # A join key that a null source has as well, and a number that tells rows with one id apart.
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()).withColumn("origin", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "sizes")
    lengths = stored(rows.groupBy("origin", "source", "size").agg(F.count("*").alias("have")), "lengths")
    totals = lengths.groupBy("origin", "source").agg(F.sum(F.col("size") * F.col("have")).alias("source_size"))
    rounds = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("long")
    sources = stored(
        source_targets(totals, weights, most)
        .drop("source")
        .withColumn("rounds", rounds)
        .withColumn("budget", F.round(F.col("target") - F.col("rounds") * F.col("source_size")).cast("long")),
        "targets",
    )
    chosen = stored(
        lengths.where("size > 0")
        .join(sources, "origin")
        .select("origin", "size", "have", "rounds", "budget")
        .groupBy("origin")
        .applyInPandas(_choose(most), "origin string, size long, have long, every long, take long"),
        "chosen",
    )

    # Where a length is taken in part, the documents with the smallest hashes go in.
    # Hash ranges of bounded size are ranked apart, so one common length fills many tasks.
    ticket = F.xxhash64(F.lit(seed), F.coalesce("doc_id", "row"))
    parts = F.ceil(F.col("have") / RANKED_TOGETHER)
    drawn = rows.select("row", "doc_id", "origin", "size").join(chosen.where("take > 0").drop("every"), ["origin", "size"])
    drawn = drawn.withColumn("ticket", ticket).withColumn("range", F.pmod(F.xxhash64("ticket"), parts))
    by_range = Window.partitionBy("origin", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (
        drawn.groupBy("origin", "size", "range")
        .agg(F.count("*").alias("n"))
        .withColumn("ahead", F.coalesce(F.sum("n").over(by_range), F.lit(0)))
        .drop("n")
    )
    place = F.row_number().over(Window.partitionBy("origin", "size", "range").orderBy("ticket", "doc_id", "row"))
    winners = (
        drawn.withColumn("place", place)
        .join(ahead, ["origin", "size", "range"])
        .where("ahead + place <= take")
        .select("row", F.lit(1).alias("won"))
    )
    every = chosen.where("every > 0").select("origin", "size", "every")
    repeats = F.col("rounds") + F.coalesce("every", F.lit(0)) + F.coalesce("won", F.lit(0))
    return (
        rows.join(sources, "origin")
        .join(every, ["origin", "size"], "left")
        .join(winners, "row", "left")
        .withColumn("repeats", repeats)
        .withColumn("taken", F.col("size") * F.col("repeats"))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "repeats")
    )


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    return mix_sources(read_corpus(spark, tables_dir))

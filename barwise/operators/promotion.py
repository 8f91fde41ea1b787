"""Replaying the promotion gate: which model would have led, with only what was known at the time.

The gate runs at each month start. It sees the predictions made and the bars
received before that day, and judges predictions for bars of the three months
before it.

Months are whole numbers (``month_number``), so "received before the month"
compares two of them. A bar is judged at three gates only, so the feed is not
copied once for each month: its deliveries are combined per bar and month of
arrival, and meet just the gates at which they count. From the time before
those three months, a gate needs no more than each symbol's last known close.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.expressions import utc_date
from barwise.operators.evaluation import UP_THRESHOLD, latest_predictions
from barwise.operators.labels import label_bars
from barwise.sources.tables import usable_rows

JUDGED_MONTHS = 3
REPLAY_SCHEMA = (
    "month date, incumbent string, challenger string, common bigint, "
    "incumbent_accuracy double, challenger_accuracy double, promoted boolean"
)


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def month_start(number: int) -> dt.date:
    return dt.date(number // 12, number % 12 + 1, 1)


def _gates(first: Column, last: Column) -> Column:
    """One row for each gate from ``first`` to ``last``, none if ``first`` is later."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def gate_range(predictions: DataFrame) -> tuple[int, int] | None:
    """The first and last gate: after the month of the earliest prediction, up to that of the latest."""
    made = month_number(utc_date("predicted_at"))
    low, high = predictions.agg(F.min(made), F.max(made)).first()
    return None if low is None or low == high else (low + 1, high)


def known_targets(norm: DataFrame, first: int, last: int) -> DataFrame:
    """Per gate and bar of the months it judges: the bar's ``target`` by the deliveries known then."""
    day, arrived = month_number(F.col("date")), month_number(utc_date("received_at"))
    has_close = F.when(F.col("close").isNotNull(), F.col("seq"))
    parts = (
        usable_rows(norm)
        .groupBy("symbol", "date", day.alias("day"), arrived.alias("arrived"))
        .agg(F.max_by("close", has_close).alias("close"), F.max(has_close).alias("seq"))
    )
    known = F.greatest(F.col("arrived") + 1, F.lit(first))
    judged = parts.select(
        "symbol", "date", "close", "seq", _gates(known, F.least(F.col("day") + JUDGED_MONTHS, F.lit(last))).alias("gate")
    )
    # Older closes: each counts from the gate at which it is both known and too old to be judged.
    since = F.greatest(known, F.col("day") + JUDGED_MONTHS + 1)
    by_gate = Window.partitionBy("symbol").orderBy("since")
    older = (
        parts.where(F.col("close").isNotNull() & (since <= last))
        .groupBy("symbol", since.alias("since"))
        .agg(F.max(F.struct("date", "seq", "close")).alias("bar"))
        .select(
            "symbol",
            "since",
            F.max("bar").over(by_gate).alias("bar"),
            F.coalesce(F.lead("since").over(by_gate) - 1, F.lit(last)).alias("until"),
        )
        .select("symbol", "bar.date", "bar.close", "bar.seq", _gates(F.col("since"), F.col("until")).alias("gate"))
    )
    series = ["symbol", "gate"]
    upto = Window.partitionBy(*series).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    bars = (
        judged.unionByName(older)
        .groupBy(*series, "date")
        .agg(F.max_by("close", "seq").alias("close"))
        .withColumn("close", F.last("close", ignorenulls=True).over(upto))
    )
    return label_bars(bars, key=series).select(*series, F.col("date").alias("bar_date"), "target")


def judged_bars(predictions: DataFrame, norm: DataFrame, models: DataFrame, first: int, last: int) -> DataFrame:
    """Per gate, how many bars had the same models right and wrong.

    ``verdicts`` lists the models evaluated on these bars: ``model_id``, whether
    it was ``right`` (0 or 1), and whether it could be promoted (``rival``).
    """
    day, made = month_number(F.col("bar_date")), month_number(utc_date("predicted_at"))
    start = F.greatest(made + 1, day + 1, F.lit(first))
    seen = predictions.select("*", _gates(start, F.least(day + JUDGED_MONTHS, F.lit(last))).alias("gate"))
    registry = models.select(
        "model_id",
        month_number(utc_date("registered_at")).alias("registered"),
        F.coalesce(F.col("role") != "retired", F.lit(True)).alias("in_service"),
    )
    verdict = F.struct(
        "model_id",
        ((F.col("prob_up") >= UP_THRESHOLD).cast("int") == F.col("target")).cast("int").alias("right"),
        (F.col("in_service") & (F.col("registered") < F.col("gate"))).alias("rival"),
    )
    return (
        latest_predictions(seen, "gate")
        .join(known_targets(norm, first, last), ["symbol", "gate", "bar_date"])
        .join(registry, "model_id")
        .groupBy("gate", "symbol", "bar_date")
        .agg(F.sort_array(F.collect_list(verdict)).alias("verdicts"))
        .groupBy("gate", "verdicts")
        .agg(F.count("*").alias("bars"))
    )


def best_rivals(judged: DataFrame, incumbent: str) -> DataFrame:
    """Per gate: the rival with the greatest lead over ``incumbent`` on the bars evaluated for both."""
    own = F.filter("verdicts", lambda v: v["model_id"] == F.lit(incumbent))
    others = F.filter("verdicts", lambda v: v["rival"] & (v["model_id"] != F.lit(incumbent)))
    pairs = judged.where(F.size(own) > 0).select(
        "gate", "bars", own[0]["right"].alias("own"), F.explode(others).alias("other")
    )
    totals = pairs.groupBy("gate", F.col("other.model_id").alias("challenger")).agg(
        F.sum("bars").alias("common"),
        F.sum(F.col("bars") * F.col("own")).alias("own"),
        F.sum(F.col("bars") * F.col("other.right")).alias("other"),
    )
    behind = ((F.col("own") - F.col("other")) / F.col("common")).alias("behind")
    best = F.min(F.struct(behind, "challenger", "common", "own", "other")).alias("best")
    return totals.groupBy("gate").agg(best).select("gate", "best.*")


def promotion_replay(judged: DataFrame, incumbent: str | None, first: int, last: int, margin: float = 0.0) -> list[tuple]:
    """One row of ``REPLAY_SCHEMA`` per gate, starting with ``incumbent``.

    ``judged`` (see ``judged_bars``) is read once for each model that leads, not
    once for each month: a model's rivals are ranked for all gates left, and the
    first promotion among them ends its lead. It should be a stored table.
    """
    rows, gate = [], first
    while gate <= last:
        ahead = judged.where(F.col("gate") >= gate)
        best = {r.gate: r for r in best_rivals(ahead, incumbent).collect()} if incumbent is not None else {}
        leader = incumbent
        while gate <= last and leader == incumbent:
            r = best.get(gate)
            if r is None:
                rows.append((month_start(gate), incumbent, None, 0, None, None, False))
            else:
                promoted = -r.behind > margin
                rows.append((month_start(gate), incumbent, r.challenger, r.common, r.own / r.common, r.other / r.common, promoted))
                leader = r.challenger if promoted else incumbent
            gate += 1
        incumbent = leader
    return rows

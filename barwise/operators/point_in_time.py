"""Features as the feed stood at an earlier moment, different for each prediction.

Bars arrive late and are revised, so features built today show a model more than
it could see when it scored. Here only deliveries received up to the time of a
prediction exist for its features.

A feature looks back on few bars, so each prediction meets a short stretch of its
symbol's days. Where deliveries were so late or empty that the stretch does not
decide all features, the prediction is done again with a longer one, up to the
symbol's whole history; the result never depends on the length.

Predictions of one bar between two deliveries of its symbol see the same feed and
are worked out once. What was known of a day is read off a running state of its
deliveries in the order they came, so predictions never meet each of them, however
often a day was sent again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.expressions import normalize_symbol, series_window, utc_date
from barwise.operators.cleaning import fill_forward
from barwise.operators.features import DEFAULT_SETTINGS, FeatureSettings, feature_matrix_all
from barwise.sources import storage
from barwise.sources.tables import usable_rows

SPARE_DAYS = 11
LONGER = 4


def feed_views(predictions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``predictions`` with ``seen_at``: the same for all of a symbol and day with no delivery between them.

    It is the time of the symbol's last delivery on the (UTC) day of the prediction, up to
    the prediction, or else the start of that day.
    """
    first = predictions.agg(F.min("predicted_at")).first()[0]
    came = deliveries.select("symbol", F.col("received_at").alias("_at"), "received_at")
    came = came.where(F.col("_at") >= F.lit(first).cast("timestamp") - F.expr("INTERVAL 2 DAYS"))
    both = predictions.withColumn("_at", F.col("predicted_at")).unionByName(came, allowMissingColumns=True)
    # By time alone: rows of one moment are peers, so a delivery counts for a prediction made as it came.
    so_far = Window.partitionBy("symbol", utc_date("_at")).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    day_start = F.timestamp_seconds(F.unix_date(utc_date("_at")).cast("long") * 86_400)
    seen = both.withColumn("seen_at", F.coalesce(F.max("received_at").over(so_far), day_start))
    return seen.where("pred_id IS NOT NULL").select(*predictions.columns, "seen_at")


def days_known_then(asked: DataFrame, deliveries: DataFrame, values: list[str]) -> DataFrame:
    """``asked`` with the values of its day as known at ``seen_at``; days not delivered by then are left out.

    ``asked`` has ``view, symbol, date, seen_at``. Per column the value of the highest
    ``seq`` counts, among the deliveries received by then.
    """
    told = deliveries.select("symbol", "date", F.col("received_at").alias("seen_at"), "seq", *values)
    so_far = Window.partitionBy("symbol", "date").orderBy("seen_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).over(so_far).alias(c) for c in values]
    states = asked.unionByName(told, allowMissingColumns=True).select(*asked.columns, F.max("seq").over(so_far).alias("_seq"), *known)
    return states.where("view IS NOT NULL AND _seq IS NOT NULL").drop("_seq")


def features_known_then(
    predictions: DataFrame, norm: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS, spare_days: int = SPARE_DAYS
) -> DataFrame:
    """``pred_id`` and its features, for predictions whose bar had been delivered when they were made.

    ``predictions`` has ``pred_id`` (unique), ``symbol``, ``bar_date`` and
    ``predicted_at``; ``norm`` holds the normalized deliveries. Features are NULL
    where too few bars were known.
    """
    names = settings.validate().feature_names()
    inputs = sorted({"high", "low", "close", "volume", settings.price_col})
    deliveries = usable_rows(norm).select("symbol", "date", "seq", "received_at", *inputs)
    days = deliveries.select("symbol", "date").distinct()
    days = storage.cut_lineage(days.withColumn("place", F.row_number().over(series_window())))
    asked = predictions.select("pred_id", normalize_symbol("symbol").alias("symbol"), F.col("bar_date").alias("date"), "predicted_at")
    alike = Window.partitionBy("symbol", "date", "seen_at")
    asked = feed_views(asked, deliveries).join(days, ["symbol", "date"]).withColumn("view", F.min("pred_id").over(alike))
    asked = storage.cut_lineage(asked.select("pred_id", "view", "symbol", "seen_at", "place"))
    left = asked.where("pred_id = view").drop("pred_id").distinct()
    # A view's days are counted back from the bar it is about, which is day 0.
    series, order = ["view", "place"], "day"
    filled = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in inputs])
    decided = F.lag(filled, settings.rows_needed - 1, False).over(series_window(series, order))
    reach, parts = settings.rows_needed + spare_days, []
    while True:
        earliest = left.select("symbol", F.greatest(F.col("place") - reach + 1, F.lit(1)).alias("place")).join(days, ["symbol", "place"])
        earliest = earliest.agg(F.min("date")).first()[0]
        back = F.sequence(F.greatest(1 - F.col("place"), F.lit(1 - reach)), F.lit(0))
        stretch = left.select("*", F.explode(back).alias(order)).withColumn("_place", F.col("place") + F.col(order))
        stretch = stretch.join(days.withColumnRenamed("place", "_place"), ["symbol", "_place"]).drop("_place")
        known = days_known_then(stretch, deliveries.where(F.col("date") >= F.lit(earliest)), inputs)
        rows = feature_matrix_all(fill_forward(known, series, order), settings, series, order).withColumn("_decided", decided)
        last = rows.where(F.col(order) == 0).select("view", *names, (F.col("_decided") | (F.col("place") <= reach)).alias("_decided"))
        last = storage.cut_lineage(last)
        parts.append(last.where("_decided").select("view", *names))
        open_views = last.where("NOT _decided").select("view")
        if open_views.isEmpty():
            return asked.select("pred_id", "view").join(reduce(DataFrame.unionByName, parts), "view").drop("view")
        left, reach = left.join(open_views, "view", "left_semi"), reach * LONGER

"""Streaming jobs over landed deliveries and vendor frames.

Each job reads the landing folder as a stream, processes everything landed
so far (``availableNow``), and returns its result table. Progress lives in a
checkpoint and results in committed tables, both under ``out_dir`` (a new
folder in the shared folder by default); calling a job again with the same
``out_dir`` resumes after the last committed micro-batch, so results do not
depend on how the deliveries were split into batches or where a run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.scans import prior_max
from barwise.operators.cleaning import FEED_CTE
from barwise.sources import bar_store, storage, vendor
from barwise.sources.bar_store import bucket_of
from barwise.sources.tables import BAR_VALUE_COLUMNS
from barwise.streaming.feed_stream import (
    BatchFolderSink,
    KeyedTableSink,
    read_feed_stream,
    read_landing_stream,
    run_available,
    usable,
)

LATE_DAYS = 3
UPSERT_COLUMNS = ["symbol", "date", *BAR_VALUE_COLUMNS, "seq"]


def _root(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or storage.job_dir(spark, job)


# --- Latest bar per symbol (streaming aggregation, state per symbol) ----------


def stream_latest_bars(
    spark: SparkSession, landing_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per symbol, the delivered bar with the latest date, then the highest seq, as delivered."""
    root = _root(spark, out_dir, "stream_latest_bars")
    stream = usable(read_feed_stream(spark, landing_dir, max_files_per_trigger))
    latest = stream.groupBy("symbol").agg(
        F.max_by(F.struct("date", *BAR_VALUE_COLUMNS, "seq"), F.struct("date", "seq")).alias("_b")
    )
    sink = KeyedTableSink(f"{root}/table", ["symbol"])
    run_available(latest.select("symbol", "_b.*"), f"{root}/checkpoint", sink)
    return sink.read(spark).select(*UPSERT_COLUMNS)


# --- Counters per run and per date (dedupe state + aggregation state) ---------


def stream_quality_counters(
    spark: SparkSession, landing_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per fetch run: landed rows, distinct rows, and distinct rows cleaning rejects or repairs.

    Two streaming queries share the source: one counts every landed row; the
    other first drops replays (state of seen ``seq`` values) and counts
    distinct rows by reason.
    """
    root = _root(spark, out_dir, "stream_quality_counters")
    stream = read_feed_stream(spark, landing_dir, max_files_per_trigger)
    landed = stream.groupBy("run_id").agg(F.count("*").alias("rows"))
    landed_sink = KeyedTableSink(f"{root}/landed", ["run_id"])
    run_available(landed, f"{root}/checkpoint_landed", landed_sink)
    sym, date = F.col("symbol"), F.col("date")
    distinct = (
        stream.dropDuplicates(["seq"])
        .groupBy("run_id")
        .agg(
            F.count("*").alias("distinct_rows"),
            F.count_if(sym.isNull()).alias("bad_symbol"),
            F.count_if(sym.isNotNull() & date.isNull()).alias("bad_date"),
            F.count_if(F.col("close").isNull()).alias("null_close"),
            F.count_if(F.col("volume") < 0).alias("negative_volume"),
        )
    )
    distinct_sink = KeyedTableSink(f"{root}/distinct", ["run_id"])
    run_available(distinct, f"{root}/checkpoint_distinct", distinct_sink)
    a, b = landed_sink.read(spark), distinct_sink.read(spark)
    return a.join(b, a["run_id"].eqNullSafe(b["run_id"]), "full_outer").select(
        F.coalesce(a["run_id"], b["run_id"]).alias("run_id"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
            "distinct_rows", "bad_symbol", "bad_date", "null_close", "negative_volume")],
    )


def stream_daily_symbol_counts(
    spark: SparkSession, landing_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per bar date: distinct symbols and distinct deliveries seen so far; late rows count too."""
    root = _root(spark, out_dir, "stream_daily_symbol_counts")
    stream = usable(read_feed_stream(spark, landing_dir, max_files_per_trigger))
    symbols = stream.dropDuplicates(["date", "symbol"]).groupBy("date").agg(F.count("*").alias("symbols"))
    symbols_sink = KeyedTableSink(f"{root}/symbols", ["date"])
    run_available(symbols, f"{root}/checkpoint_symbols", symbols_sink)
    deliveries = stream.dropDuplicates(["seq"]).groupBy("date").agg(F.count("*").alias("deliveries"))
    deliveries_sink = KeyedTableSink(f"{root}/deliveries", ["date"])
    run_available(deliveries, f"{root}/checkpoint_deliveries", deliveries_sink)
    return symbols_sink.read(spark).join(deliveries_sink.read(spark), "date").select(
        "date", F.col("symbols").cast("bigint"), F.col("deliveries").cast("bigint")
    )


# --- Late arrivals against a running watermark --------------------------------


class LateArrivalSink:
    """Flags late rows of each micro-batch against the latest bar date delivered before them.

    The latest date of all earlier batches is carried in a one-row committed
    table; inside a batch a parallel prefix scan over ``seq`` supplies the
    latest earlier date. Late rows go to their own folder per batch.
    """

    def __init__(self, root: str, late_days: int = LATE_DAYS):
        self.root = root
        self.late_days = late_days
        self.late = BatchFolderSink(f"{root}/late")
        # The watermark version this sink committed last in this run; replaced ones are dropped.
        self._own_state: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state_dir = f"{self.root}/state"
        current = storage.current_version(spark, state_dir)
        carried, last = None, -1
        if current is not None:
            row = spark.read.parquet(f"{current}/watermark").first()
            carried, last = row["max_day"], row["batch_id"]
        if batch_id <= last:
            return
        batch.persist()
        try:
            days = batch.select("seq", "symbol", "date", F.unix_date("date").alias("_day"))
            scanned = prior_max(days, "seq", "_day", "_prior")
            earlier = F.greatest(F.col("_prior").cast("int"), F.lit(carried).cast("int"))
            late = scanned.where(F.col("_day") < earlier - self.late_days).select(
                "seq", "symbol", "date", (earlier - F.col("_day")).cast("int").alias("lag_days")
            )
            self.late(late, batch_id)
            batch_max = batch.agg(F.max(F.unix_date("date"))).first()[0]
            known = [v for v in (carried, batch_max) if v is not None]
            new_max = max(known) if known else None
            state = spark.createDataFrame([(batch_id, new_max)], "batch_id long, max_day int")
            written = storage.replace_table(spark, {"watermark": state}, state_dir)
        finally:
            batch.unpersist()
        if self._own_state is not None:
            storage.drop_version(spark, state_dir, self._own_state)
        self._own_state = written


def stream_late_arrivals(
    spark: SparkSession, landing_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Deliveries whose bar date is over three days behind the latest date delivered before them.

    Replays are dropped first (state of seen ``seq``); deliveries arrive in
    landing order, which is ``seq`` order.
    """
    root = _root(spark, out_dir, "stream_late_arrivals")
    stream = read_feed_stream(spark, landing_dir, max_files_per_trigger)
    distinct = stream.where(F.col("date").isNotNull()).select("seq", "symbol", "date").dropDuplicates(["seq"])
    sink = LateArrivalSink(root)
    run_available(distinct, f"{root}/checkpoint", sink, output_mode="append")
    return sink.late.read(spark, "seq bigint, symbol string, date date, lag_days int")


# --- Upsert into a clean bar table ---------------------------------------------


class BarUpsertSink:
    """Upserts each micro-batch into a bucketed bar table keyed by (symbol, date).

    The stored row of a key is the delivery with the highest ``seq``; a lower
    or repeated ``seq`` changes nothing. Rows without a symbol or a valid date
    go to a quarantine folder. The batch id is committed with the table, so a
    replayed batch is skipped.
    """

    def __init__(self, root: str, buckets: int = bar_store.DEFAULT_BUCKETS):
        self.store_dir = f"{root}/store"
        self.buckets = buckets
        self.quarantine = BatchFolderSink(f"{root}/quarantine")
        # Store state after this run's last commit, so superseded buckets can be removed.
        self._store = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = self._store or bar_store.open_store(spark, self.store_dir, self.buckets)
        done = bar_store.processed_keys(spark, store)
        if done is not None and not done.where(F.col("key") == batch_id).isEmpty():
            return
        batch.persist()
        try:
            bad = batch.where(F.col("symbol").isNull() | F.col("date").isNull())
            self.quarantine(
                bad.select(
                    "seq",
                    "raw_symbol",
                    "raw_date",
                    F.when(F.col("symbol").isNull(), F.lit("missing_symbol")).otherwise(F.lit("bad_date")).alias("reason"),
                ),
                batch_id,
            )
            best = self._best(usable(batch).select(*UPSERT_COLUMNS))
            n = store.buckets
            touched, whole, previous = bar_store.rows_to_merge(spark, store, "bars", best)
            merged = best if previous is None else self._best(best.unionByName(previous.select(*UPSERT_COLUMNS)))
            key = spark.createDataFrame([(batch_id,)], "key bigint")
            processed = key if done is None else done.unionByName(key)
            self._store = bar_store.commit_update(
                spark,
                store,
                {"bars": lambda _f: merged.withColumn("bucket", bucket_of("symbol", n))} if touched else {},
                touched,
                processed,
                whole,
            )
        finally:
            batch.unpersist()

    @staticmethod
    def _best(rows: DataFrame) -> DataFrame:
        others = [c for c in UPSERT_COLUMNS if c not in ("symbol", "date")]
        return (
            rows.groupBy("symbol", "date")
            .agg(F.max_by(F.struct(*others), F.col("seq")).alias("_b"))
            .select("symbol", "date", "_b.*")
        )


def bar_feed_stream_upsert(
    spark: SparkSession, landing_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert streamed deliveries into a bar table keyed by symbol and date; return the table."""
    root = _root(spark, out_dir, "bar_feed_stream_upsert")
    sink = BarUpsertSink(root)
    run_available(read_feed_stream(spark, landing_dir, max_files_per_trigger), f"{root}/checkpoint", sink, "append")
    table = bar_store.read_store_table(spark, bar_store.open_store(spark, sink.store_dir), "bars")
    if table is None:
        return spark.createDataFrame([], "symbol string, date date, open double, high double, low double, "
                                     "close double, volume double, adj_close double, seq bigint")
    return table.select(*UPSERT_COLUMNS)


# --- Vendor frames (stateless, exactly-once file sink) ---------------------------


def stream_vendor_frames_ingest(
    spark: SparkSession, landing_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Flatten streamed vendor frames into long raw bars in an exactly-once file sink."""
    root = _root(spark, out_dir, "stream_vendor_frames_ingest")
    frames = read_landing_stream(spark, landing_dir, "vendor_frames*.parquet", max_files_per_trigger)
    bars = vendor.flatten_frames(frames, require_rows=False)
    query = (
        bars.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .option("path", f"{root}/raw_bars")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return spark.read.parquet(f"{root}/raw_bars")


# --- SQL restatements (DuckDB) ---------------------------------------------

_USABLE = "symbol IS NOT NULL AND date IS NOT NULL"

BAR_FEED_STREAM_UPSERT_SQL = (
    f"WITH {FEED_CTE} SELECT {', '.join(UPSERT_COLUMNS)} FROM feed WHERE {_USABLE} "
    "QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq DESC) = 1"
)

STREAM_LATEST_BARS_SQL = (
    f"WITH {FEED_CTE} SELECT {', '.join(UPSERT_COLUMNS)} FROM feed WHERE {_USABLE} "
    "QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, seq DESC) = 1"
)

STREAM_QUALITY_COUNTERS_SQL = (
    f"WITH {FEED_CTE}, landed AS (SELECT run_id, count(*) AS n FROM feed GROUP BY run_id), "
    "d AS (SELECT DISTINCT seq, run_id, symbol, date, close, volume FROM feed), "
    "c AS (SELECT run_id, count(*) AS distinct_rows, count(*) FILTER (WHERE symbol IS NULL) AS bad_symbol, "
    "count(*) FILTER (WHERE symbol IS NOT NULL AND date IS NULL) AS bad_date, "
    "count(*) FILTER (WHERE close IS NULL) AS null_close, count(*) FILTER (WHERE volume < 0) AS negative_volume "
    "FROM d GROUP BY run_id) "
    "SELECT l.run_id, CAST(l.n AS BIGINT) AS rows, CAST(c.distinct_rows AS BIGINT) AS distinct_rows, "
    "CAST(c.bad_symbol AS BIGINT) AS bad_symbol, CAST(c.bad_date AS BIGINT) AS bad_date, "
    "CAST(c.null_close AS BIGINT) AS null_close, CAST(c.negative_volume AS BIGINT) AS negative_volume "
    "FROM landed l JOIN c ON l.run_id IS NOT DISTINCT FROM c.run_id"
)

STREAM_DAILY_SYMBOL_COUNTS_SQL = (
    f"WITH {FEED_CTE} SELECT date, CAST(count(DISTINCT symbol) AS BIGINT) AS symbols, "
    f"CAST(count(DISTINCT seq) AS BIGINT) AS deliveries FROM feed WHERE {_USABLE} GROUP BY date"
)

STREAM_LATE_ARRIVALS_SQL = (
    f"WITH {FEED_CTE}, d AS (SELECT DISTINCT seq, symbol, date FROM feed WHERE date IS NOT NULL), "
    "w AS (SELECT *, max(date) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM d) "
    f"SELECT seq, symbol, date, CAST(earlier - date AS INTEGER) AS lag_days FROM w WHERE date < earlier - {LATE_DAYS}"
)

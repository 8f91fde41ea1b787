"""Streaming sources and sinks for landed deliveries.

Source. Deliveries land as Parquet files in a folder; ``read_landing_stream``
reads them as an append-only stream (``maxFilesPerTrigger`` splits a backlog
into micro-batches) and applies the same normalization as the batch jobs.

Sinks. Streaming jobs keep their progress in a checkpoint under the shared
folder and write through ``foreachBatch``. Every sink here is idempotent per
micro-batch: a batch replayed after a restart rewrites exactly what it wrote
before, so results never count a batch twice.

* ``KeyedTableSink`` keeps a small table keyed by some columns (one row per
  run, symbol or date) and replaces the rows of the keys a batch updates.
* ``BatchFolderSink`` writes each batch's rows to their own folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwise.sources import storage
from barwise.sources.tables import normalize_feed


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    pattern: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files or folders in ``landing_dir`` whose names match ``pattern``, as a stream.

    The schema is taken from the files already landed, so a stream always
    starts from a known layout.
    """
    path = f"{landing_dir.rstrip('/')}/{pattern}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_feed_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The bar feed as a normalized stream."""
    return normalize_feed(read_landing_stream(spark, landing_dir, "bar_feed*.parquet", max_files_per_trigger))


def _null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class KeyedTableSink:
    """Upsert each micro-batch into a small committed table, by key (NULL keys allowed).

    The table is rewritten as a new committed version per batch, so it suits
    result tables with one row per run, symbol or date, not bar tables. The
    version a batch replaces is removed when this sink wrote it earlier in the
    same run.
    """

    def __init__(self, table_dir: str, keys: Sequence[str]):
        self.table_dir = table_dir
        self.keys = list(keys)
        # The version this sink committed last in this run; replaced versions are dropped.
        self._own_version: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            current = storage.current_version(spark, self.table_dir)
            rows = batch
            if current is not None:
                old = spark.read.parquet(f"{current}/rows")
                keys = batch.select(*self.keys)
                kept = old.join(keys, _null_safe_match(old, keys, self.keys), "left_anti")
                rows = kept.unionByName(batch)
            written = storage.replace_table(spark, {"rows": rows}, self.table_dir)
        finally:
            batch.unpersist()
        if self._own_version is not None and self._own_version != written:
            storage.drop_version(spark, self.table_dir, self._own_version)
        self._own_version = written

    def read(self, spark: SparkSession) -> DataFrame:
        return storage.read_current(spark, self.table_dir, "rows")


class BatchFolderSink:
    """Write each micro-batch to ``<dir>/batch=<id>``, replacing a replayed batch's output."""

    def __init__(self, out_dir: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
        self.out_dir = out_dir
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch, batch_id) if self.transform else batch
        out.write.mode("overwrite").parquet(f"{self.out_dir}/batch={batch_id}")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        if not storage.path_exists(spark, self.out_dir):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.out_dir).drop("batch")


def run_available(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Process everything landed so far, then stop; progress is kept in ``checkpoint``.

    Running again with the same checkpoint resumes after the last committed
    micro-batch.
    """
    query: StreamingQuery = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def usable(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())

"""A Spark session with the settings the bar jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app: str = "barwise",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Session with adaptive execution on and the UTC session time zone.

    Adaptive execution coalesces small shuffle partitions, switches joins to
    broadcast only after measuring the small side at run time, and splits
    skewed join partitions. Streaming state is kept in RocksDB, so dedupe
    state larger than executor memory spills to local disk and is
    checkpointed with the query. ``checkpoint_dir`` must be shared storage
    on a cluster; jobs write their outputs and lineage cuts under it.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()

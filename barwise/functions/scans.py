"""A global running maximum in one order, computed in parallel.

``prior_max`` gives each row the largest value among rows that come before
it in a global order (for example, the latest bar date delivered before each
delivery). A window without ``partitionBy`` would send every row to one
task. Instead this is a parallel prefix scan:

1. Range-partition by the order column (Spark samples the boundaries), so
   partition p holds an ordered slice that precedes partition p + 1.
2. In each partition, one vectorized pass (numpy ``fmax.accumulate`` over
   Arrow batches) gives each row the maximum of the rows before it there.
3. The per-partition maxima (one row per partition) are scanned in order and
   joined back, so each row also sees every earlier partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.sources.storage import cut_lineage


def _local_prior_max(value: str, out: str):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = np.nan
        for pdf in batches:
            v = pdf[value].to_numpy(dtype="float64", na_value=np.nan)
            running = np.fmax.accumulate(np.concatenate(([carried], v)))
            pdf[out] = running[:-1]
            if len(v):
                carried = running[-1]
            yield pdf

    return scan


def prior_max(df: DataFrame, order: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out``: max of numeric ``value`` over rows earlier in ``order`` (NULL if none).

    ``order`` must be unique per row.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.withColumn("_v", F.col(value).cast("double"))
        .repartitionByRange(n, order)
        .sortWithinPartitions(order)
        .withColumn("_pid", F.spark_partition_id())
    )
    schema = T.StructType([*ranged.schema.fields, T.StructField("_local", T.DoubleType())])
    # Spark draws new boundaries each time it partitions by range, so the offsets
    # and the rows that they are added to must come from one and the same pass.
    local = cut_lineage(ranged.mapInPandas(_local_prior_max("_v", "_local"), schema))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = (
        local.groupBy("_pid")
        .agg(F.max("_v").alias("_pmax"))
        .select("_pid", F.max("_pmax").over(before).alias("_offset"))
    )
    joined = local.join(F.broadcast(offsets), "_pid", "left")
    local_prior = F.nanvl(F.col("_local"), F.lit(None).cast("double"))
    best = F.greatest(F.col("_offset"), local_prior)
    return joined.withColumn(out, best).drop("_v", "_pid", "_local", "_offset")

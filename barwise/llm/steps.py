"""Steps between the jobs' stages: written tables and row types of Python tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.sources.storage import job_dir, new_token


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps then start from files that outlive any executor, and a table
    that several steps read is made once.
    """
    path = f"{job_dir(df.sparkSession, 'llm')}/{name}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, name: str, *keys: str) -> DataFrame:
    """``df`` written once to the shared folder in buckets by ``keys``.

    Joins on exactly these keys then move only their other side. The name that Spark
    needs to write buckets leaves the catalog at once; the files stay.
    """
    spark, table = df.sparkSession, f"{name}_{new_token().replace('-', '_')}"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{job_dir(spark, 'llm')}/{name}"
    df.repartition(n, *keys).write.bucketBy(n, *keys).option("path", path).saveAsTable(table)
    out = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return out


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

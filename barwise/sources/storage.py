"""Where jobs write, and how a write becomes visible all at once.

Shared folder. Jobs that write without an explicit destination, and jobs
that cut lineage, use the folder the cluster names in ``spark.checkpoint.dir``
(shared storage on a cluster). Only a local session with no such setting
gets a fresh temporary folder.

Committed tables. A table folder holds versions ``v-<token>/`` and an empty
marker ``_commits/<token>`` per finished version. A version becomes visible
only when its marker exists, and the marker is written after all of its
data, so a job stopped midway leaves the previous version as the current
one; a rerun simply writes a new version. Several tables (and a job's state)
can share one version folder and one marker, which commits them together.
Old versions are kept; removing them is left to the storage's retention.

Fixed folders. A table that others read by path is finished in a folder of its
own and then put in place (``replace_folder``). What was there moves aside.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"
REPLACED = "_replaced"
# Rolling features hardly repeat a value; this codec stores them in less room than the default.
COMPRESSION = "zstd"
# The JVM interprets methods with more bytes of code than this instead of compiling them.
COMPILED_BYTES = 8000
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    A local session without the setting gets its own temporary folder, kept
    as the session's checkpoint folder. A cluster session without it is an
    error: a machine-local folder would not survive losing an executor.
    """
    context = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if not found and context.getCheckpointDir() is None:
        if not (context.master == "local" or context.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        found = tempfile.mkdtemp(prefix="barwise-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(found)
    return (found or context.getCheckpointDir()).rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it from there.

    Used where one intermediate result feeds several branches of a plan, so
    the branches do not each recompute it from the raw tables. Parquet files are
    written in the same pass that computes the rows, compressed, and branches
    read only the columns they need; a checkpoint computes its last stage twice.
    """
    path = f"{job_dir(df.sparkSession, 'steps')}/rows"
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_token() -> str:
    """A version token that sorts by creation time and never repeats."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/barwise/{job}/{new_token()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def committed_tokens(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version tokens of a table folder, oldest first."""
    p, fs = _fs(spark, f"{table_dir}/{COMMITS}")
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the latest committed version, or None when nothing is committed."""
    tokens = committed_tokens(spark, table_dir)
    return f"{table_dir}/v-{tokens[-1]}" if tokens else None


def begin_version(table_dir: str) -> tuple[str, str]:
    token = new_token()
    return token, f"{table_dir}/v-{token}"


def commit_version(spark: SparkSession, table_dir: str, token: str) -> None:
    """Make version ``token`` the current one by writing its marker."""
    p, fs = _fs(spark, f"{table_dir}/{COMMITS}/{token}")
    fs.create(p, False).close()


def drop_version(spark: SparkSession, table_dir: str, version: str) -> None:
    """Remove a superseded version that this process wrote: its marker first, then its folder.

    Only for versions created earlier in the same run (for example by a
    streaming sink's previous micro-batch); never for a version found on
    storage.
    """
    drop_marker(spark, table_dir, version)
    remove_path(spark, version)


def drop_marker(spark: SparkSession, table_dir: str, version: str) -> None:
    """Remove the commit marker of a version this process wrote and has since superseded."""
    token = version.rsplit("/v-", 1)[-1]
    marker, fs = _fs(spark, f"{table_dir}/{COMMITS}/{token}")
    fs.delete(marker, False)


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a file or folder this process wrote earlier in the same run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def replace_folder(spark: SparkSession, finished: str, target: str) -> None:
    """Put the ``finished`` folder in place of ``target``, so that reading it gives the new content only.

    Earlier content is not deleted: it moves to ``_replaced/`` beside the target, which
    readers of the parent folder skip, until its owner removes it. A stop between the
    two moves leaves it there, and a rerun puts the new folder in place.
    """
    parent, name = target.rstrip("/").rsplit("/", 1)
    new, fs = _fs(spark, finished)
    old, _ = _fs(spark, target)
    if fs.exists(old):
        aside, _ = _fs(spark, f"{parent}/{REPLACED}/{name}-{new_token()}")
        fs.mkdirs(aside.getParent())
        if not fs.rename(old, aside):
            raise OSError(f"could not move {target} aside")
    if not fs.rename(new, old):
        raise OSError(f"could not move {finished} to {target}")


def first_lines(spark: SparkSession, paths: Iterable[str]) -> dict[str, str]:
    """The first line of every text file, reading no further; compressed files too."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first(path: str) -> str:
        p, fs = _fs(spark, path)
        stream, codec = fs.open(p), codecs.getCodec(p)
        try:
            text = stream if codec is None else codec.createInputStream(stream)
            return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine() or ""
        finally:
            stream.close()

    with ThreadPoolExecutor(16) as pool:
        return dict(zip(paths, pool.map(first, paths)))


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark splits generated code that the JVM would not compile.

    Rows with many features make such code, which then takes about twice as long.
    The session's own setting is put back afterwards.
    """
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, str(min(int(before), COMPILED_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT, before)


def write_parquet(
    df: DataFrame, path: str, sort_within: list[str] | None = None, partition_by: list[str] | None = None
) -> None:
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    with compiled_methods(df.sparkSession):
        out.write.mode("overwrite").option("compression", COMPRESSION).parquet(path, partitionBy=partition_by)


def replace_table(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    table_dir: str,
    sort_within: list[str] | None = None,
) -> str:
    """Write each DataFrame as ``<version>/<name>`` and commit them together.

    Returns the committed version folder.
    """
    token, version = begin_version(table_dir)
    for name, df in tables.items():
        write_parquet(df, f"{version}/{name}", sort_within)
    commit_version(spark, table_dir, token)
    return version


def read_current(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no committed version in {table_dir}")
    return spark.read.parquet(f"{version}/{name}")

"""From raw documents to packed training sequences.

Five steps, each working on all that the one before it kept: reject documents
of low quality, keep one row of every exact duplicate, keep one of every group
of near-duplicates, mix the sources to their target weights, and pack the
result into sequences. ``run`` writes every step's result to the shared folder
and reads it again, so a lost executor costs one step's tasks, not the run.

Steps choose rows by ``row_key``, which the first of them adds. It is the row's
``doc_id``, or a new number where the id is missing or an earlier row has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.exact_duplicates import exact_duplicates
from barwise.llm.mixing import mix_sources
from barwise.llm.near_duplicates import near_duplicates
from barwise.llm.packing import pack_pieces, token_pieces
from barwise.llm.quality import score_quality
from barwise.llm.steps import read_corpus, stored


KEY = "row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that no two of its rows share, unless they have one already."""
    if KEY in docs.columns:
        return docs
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    if not docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").limit(1).count():
        return docs.withColumn(KEY, F.col("doc_id"))
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "documents")
    ids = rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    top = rows.agg(F.greatest(F.max("doc_id"), F.lit(0))).first()[0]
    own = F.col("doc_id").isNotNull() & (F.coalesce("first", "row") == F.col("row"))
    key = F.when(own, F.col("doc_id")).otherwise(F.col("row") + F.lit(top + 1).cast("long"))
    return rows.join(ids.where("n > 1").drop("n"), "doc_id", "left").select(*docs.columns, key.alias(KEY))


def _by_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.col(KEY))


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    return docs.join(chosen.select(F.col("doc_id").alias(KEY)), KEY, "left_semi").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    docs = keyed(docs)
    # Labels of other documents could have an id that is a new row's key here.
    labels = read_corpus(spark, tables_dir, "labels").join(docs.select("doc_id"), "doc_id", "left_semi")
    return _only(docs, score_quality(_by_key(docs), labels).where("predicted = 1"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every text, white space aside."""
    docs = keyed(docs)
    return _only(docs, exact_duplicates(_by_key(docs)).where("kept"))


def keep_one_version(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    docs = keyed(docs)
    return _only(docs, near_duplicates(_by_key(docs)).where("kept"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or several times."""
    docs = keyed(docs)
    repeats = mix_sources(_by_key(docs)).where("repeats > 0").select(F.col("doc_id").alias(KEY), "repeats")
    again = F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))
    return docs.join(repeats, KEY).withColumn("repeat", again).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece lies in the packed sequences, with the ``doc_id`` and ``row_key`` of its document."""
    docs = keyed(docs)
    pieces = token_pieces(_by_key(docs)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = pack_pieces(stored(pieces, "pieces"))
    renamed = docs.where(f"NOT doc_id <=> {KEY}").select(KEY, F.col("doc_id").alias("own_id"), F.lit(True).alias("new")).distinct()
    own = F.when(F.col("new"), F.col("own_id")).otherwise(F.col(KEY)).alias("doc_id")
    rest = [c for c in placed.columns if c != "doc_id"]
    return placed.withColumnRenamed("doc_id", KEY).join(renamed, KEY, "left").select(own, *rest, KEY)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All steps over the documents of ``tables_dir``."""
    docs = read_corpus(spark, tables_dir)
    for name, step in STAGES[:-1]:
        docs = stored(step(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)

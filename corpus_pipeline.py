"""From raw documents to training shards, one stored stage at a time.

Every stage takes ``(spark, docs, folder)``, where ``folder`` holds the other
tables, and returns a DataFrame.  ``run`` stores each result as Parquet in the
cluster's shared checkpoint folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import table
from marquee.llm.decontamination import without_contaminated
from marquee.llm.jobs import SHARDS, TOXIC_FROM, toxicity_examples
from marquee.llm.mixing import mixed
from marquee.llm.near_dedup import near_duplicates
from marquee.llm.sharding import text_key, tie_key, with_shards
from marquee.llm.toxicity import score_toxicity
from marquee.session import fresh_path


def set_apart(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with other names for columns that are called like one a stage adds."""
    return docs.toDF(*[f"__own_{c}" if c in names else c for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold; null and empty texts stay."""
    examples = toxicity_examples(table(spark, folder, "documents"), table(spark, folder, "labels"))
    own = set_apart(docs, "score")
    return score_toxicity(own, examples, own.columns).where(
        F.col("score") < TOXIC_FROM).select(*own.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest id.

    Rows without an id stay; of rows that repeat an id, all stay or none does.
    """
    gone = near_duplicates(docs).where("NOT kept AND doc_id IS NOT NULL").select(
        F.col("doc_id").alias("__gone"))
    return docs.join(gone, docs["doc_id"] == F.col("__gone"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return without_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents, stored in an order that keeps sources at their target shares."""
    order = ["mix_slot", "mix_seq"]
    own = set_apart(docs, *order, "on_target")
    return mixed(own).repartitionByRange(*order).sortWithinPartitions(*order).select(
        *own.columns).toDF(*docs.columns)


def stored_order(docs: DataFrame) -> Column:
    """A row's place in the files it was read from, as a whole number.

    Files are numbered by Spark's writer in the order of its partitions.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    return F.shiftleft(F.coalesce(part, F.lit(0)), 40) + F.col("_metadata.row_index")


def shard_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard; shards are near equal in bytes and follow the mixture.

    Documents that do not come straight from Parquet files have no stored order and
    are sharded by a hash of their text.
    """
    try:
        keyed = docs.withColumn("__key", stored_order(docs))
        keyed.schema  # raises if the rows have no file metadata
    except AnalysisException:
        keyed = docs.withColumn("__key", text_key(F.col("text")))
    placed = with_shards(keyed, SHARDS, F.col("__key"), tie_key(F.col("doc_id")))
    return placed.repartitionByRange("shard", "__key").sortWithinPartitions(
        "shard", "__key").drop("__key")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the stored result of the last one."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The operators applied to the stored tables of a data folder, with production settings.

Each job takes a session and the folder that holds the tables as
``<folder>/<table>.parquet`` and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.chat_views import participant_views
from marquee.llm.common import fold, table, text_bytes
from marquee.llm.decontamination import find_contamination
from marquee.llm.exact_dedup import exact_duplicates
from marquee.llm.language_model import score_texts
from marquee.llm.lexical_search import rank_documents
from marquee.llm.main_text import extract_main_text
from marquee.llm.mixing import mixed
from marquee.llm.near_dedup import near_duplicates
from marquee.llm.sharding import shard_slots
from marquee.llm.token_alignment import align_tokens
from marquee.llm.toxicity import TRAINING_ROWS, score_toxicity
from marquee.llm.url_filter import Rule, judge_urls
from marquee.llm.vector_search import nearest_vectors

#: Score from which a document counts as toxic.
TOXIC_FROM = 0.3
SHARDS = 24
# Hosts and path beginnings with a fixed verdict; the longest that fits decides.
URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def toxicity_examples(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """At most ``most`` different labelled texts outside the held-out quarter of the documents.

    They are drawn by hash from ids alone, so only the chosen texts are moved.
    """
    texts = documents.where("text IS NOT NULL").where(fold(F.col("doc_id"), 4) != 2).select("doc_id", "text")
    known = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").alias("label"))
    drawn = texts.select("doc_id", F.xxhash64("text").alias("draw")).join(known, "doc_id").groupBy("draw").agg(
        F.min(F.struct("doc_id", "label")).alias("row")).orderBy("draw").limit(most).select("row.*")
    return texts.join(F.broadcast(drawn), "doc_id").select("text", "label")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    documents = table(spark, folder, "documents")
    scored = score_toxicity(
        documents, toxicity_examples(documents, table(spark, folder, "labels")), ["doc_id"])
    return scored.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def chat_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each participant."""
    return participant_views(table(spark, folder, "conversations"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the one that stays."""
    return exact_duplicates(table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in the mixture of sources."""
    return mixed(table(spark, folder, "documents")).select(
        "doc_id", "source", text_bytes(F.col("text")).alias("text_bytes"), "mix_slot", "mix_seq",
        "on_target")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, shards near equal in bytes."""
    return shard_slots(table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and the items they are from."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page's URL."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    scored = score_texts(table(spark, folder, "documents"), fold(F.col("doc_id"), 5) != 1)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_duplicates(table(spark, folder, "documents"), width=2)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share most words with each benchmark item."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece model line up in every document.

    ``tokenizers`` is the folder with both files; the environment's TOKENIZER_DIR by default.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                        os.path.join(files, "piece_bpe_32k.model"))

"""Benchmark passages inside documents, found by winnowing.

Both sides are hashed as overlapping ``gram`` word sequences, and of every
window of consecutive hashes only the smallest is kept.  With windows as long as
the shortest span that counts, any such span leaves a common fingerprint on both
sides.  Documents that share a fingerprint with the benchmark have their hits
extended: every span of the full length is compared word by word, and
overlapping hits grow together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.common import ascii_lower, bound, materialized

#: Everything but ASCII letters, ASCII digits and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 5
#: Rows of benchmark spans that are sent to every executor; more are joined by shuffle.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """Words of ``text`` with A-Z lower-cased; none for a null."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS),
                    lambda word: word != "")


def _spans(items: Column, length: Column | int) -> Column:
    """1-based starts of all spans of ``length`` elements in the array ``items``."""
    last = F.size(items) - length + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _fingerprints(window: int) -> Column:
    """Winnowed hashes of the array ``words``, for shared spans of ``window`` words."""
    gram = min(GRAM, window)
    wide = window - gram + 1

    def grams(hashes: Column) -> Column:
        return F.transform(_spans(hashes, gram), lambda i: F.xxhash64(F.slice(hashes, i, gram)))

    def least(found: Column) -> Column:
        return F.transform(_spans(found, wide), lambda i: F.array_min(F.slice(found, i, wide)))

    hashes = F.transform("words", lambda word: F.xxhash64(word))
    return F.array_distinct(bound(bound(hashes, grams), least))


def _with_fingerprints(df: DataFrame, window: int) -> DataFrame:
    """One row per fingerprint of every row of ``df``, without the words."""
    rest = [c for c in df.columns if c != "words"]
    return df.select(*rest, F.explode(_fingerprints(window)).alias("print"))


def _bounded(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _key(text: Column) -> list[Column]:
    """Two independent 64-bit hashes that stand for a text."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2")]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                   item_id: str = "item_id", item_text: str = "text",
                   window: int = 10) -> DataFrame:
    """Distinct document texts that hold benchmark passages, with the spans.

    Returns ``k1``, ``k2`` (hashes of the text), ``n_hit`` (words inside a shared
    span), ``items`` (sorted ids, as strings) and ``spans`` (word offset and length
    of each merged hit, in order).
    """
    items = materialized(benchmark.select(F.col(item_id).cast("string").alias("item"),
                                          words(F.col(item_text)).alias("words"))
                         .where(F.size("words") > 0)
                         .withColumn("n", F.least(F.size("words"), F.lit(window))))
    starts = items.withColumn("at", F.explode(_spans(F.col("words"), F.col("n"))))
    passages = materialized(starts.select(
        "item", "n", F.array_join(F.slice("words", F.col("at"), F.col("n")), " ").alias("span"))
        .distinct())
    size = passages.count()
    lengths = [r.n for r in passages.select("n").distinct().collect()]  # at most `window`

    texts = docs.select(*_key(F.col(text_col)), words(F.col(text_col)).alias("words"))
    touched = None
    for n in lengths:
        prints = _with_fingerprints(items.where(F.col("n") == n).select("words"), n).distinct()
        some = _with_fingerprints(texts, n).join(_bounded(prints, size), "print", "left_semi")
        touched = some if touched is None else touched.union(some)
    if touched is None:
        touched = texts.where("false")
    touched = materialized(touched.select("k1", "k2").distinct())

    again = docs.select(*_key(F.col(text_col)), F.col(text_col).alias("body")).join(
        touched, ["k1", "k2"], "left_semi").dropDuplicates(["k1", "k2"])
    again = again.select("k1", "k2", words(F.col("body")).alias("words"))
    found = None
    for n in lengths:
        here = again.select("k1", "k2", "words", F.explode(_spans(F.col("words"), n)).alias("at")).select(
            "k1", "k2", "at", F.lit(n).alias("n"),
            F.array_join(F.slice("words", F.col("at"), n), " ").alias("span"))
        found = here if found is None else found.union(here)
    if found is None:
        found = again.selectExpr("k1", "k2", "1 AS at", "1 AS n", "'' AS span").where("false")
    hits = materialized(found.join(_bounded(passages, size), ["n", "span"]).select(
        "k1", "k2", "at", (F.col("at") + F.col("n")).alias("past"), "item"))

    text = Window.partitionBy("k1", "k2").orderBy("at")
    reached = F.max("past").over(text.rowsBetween(Window.unboundedPreceding, -1))
    merged = hits.groupBy("k1", "k2", "at").agg(F.max("past").alias("past")).withColumn(
        "new", F.when(F.col("at") <= reached, 0).otherwise(1)).withColumn(
        "run", F.sum("new").over(text)).groupBy("k1", "k2", "run").agg(
        F.min("at").alias("at"), (F.max("past") - F.min("at")).alias("n"))
    spans = merged.groupBy("k1", "k2").agg(
        F.sum("n").cast("long").alias("n_hit"),
        F.sort_array(F.collect_list(F.struct((F.col("at") - 1).alias("start"), "n"))).alias("spans"))
    named = hits.groupBy("k1", "k2").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return spans.join(named, ["k1", "k2"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", window: int = 10) -> DataFrame:
    """How much of every document repeats a benchmark item.

    A shared span is ``window`` consecutive words of an item, or a whole item that
    is shorter.  Returns one row per document: ``doc_id``, ``n_words``, ``n_hit``,
    ``items``, ``spans`` and ``contaminated``.  Null texts have no words, items
    without words match nothing, items without an id count as hits but are not
    listed, and repeated rows are reported each time.
    """
    hits = benchmark_hits(docs, benchmark, text_col, window=window)
    counted = docs.select(F.col(id_col).alias("doc_id"), *_key(F.col(text_col)),
                          F.size(words(F.col(text_col))).cast("long").alias("n_words"))
    return counted.join(hits, ["k1", "k2"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans",
        F.col("n_hit").isNotNull().alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                         window: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no span with the benchmark, all columns kept."""
    hits = benchmark_hits(docs, benchmark, text_col, window=window)
    k1, k2 = _key(docs[text_col])
    return docs.join(hits.select("k1", "k2").toDF("__k1", "__k2"),
                     (k1 == F.col("__k1")) & (k2 == F.col("__k2")), "left_anti")

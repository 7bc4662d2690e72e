"""Running aggregates over the insert feed, kept in streaming state.

The aggregation state lives in the query's checkpoint, so a restart continues
from the last committed micro-batch.  Each micro-batch publishes the complete
current result as a committed snapshot.  Sums are exact decimals, so the
means do not depend on how the feed was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.dedupe import valid_insert
from marquee.streaming.snapshots import latest, publish
from marquee.streaming.sources import run_available

# Decimal used to sum feed ratings exactly (ratings carry at most 10 decimals).
FEED_SUM_TYPE = "decimal(38,10)"

GENRE_MEANS_SCHEMA = T.StructType([T.StructField("name", T.StringType()),
                                   T.StructField("rating", T.DoubleType())])
TITLE_COUNTS_SCHEMA = T.StructType([T.StructField("title", T.StringType()),
                                    T.StructField("countofratings", T.LongType())])


def genre_means(feed: DataFrame, hasagenre: DataFrame, genres: DataFrame) -> DataFrame:
    """Streaming (name, rating): mean of valid feed ratings per genre name."""
    pairs = hasagenre.select("movieid", "genreid").distinct().join(genres, "genreid").select(
        "movieid", "name")
    return (feed.where(valid_insert()).join(pairs, "movieid")
            .groupBy("name")
            .agg(F.sum(F.col("rating").cast(FEED_SUM_TYPE)).alias("s"),
                 F.count(F.lit(1)).alias("n")))


def title_counts(feed: DataFrame, movies: DataFrame) -> DataFrame:
    """Streaming (title, countofratings): non-null feed ratings per title."""
    return (feed.join(movies.select("movieid", "title"), "movieid")
            .groupBy("title").agg(F.count("rating").alias("countofratings")))


def run_genre_means(spark: SparkSession, feed: DataFrame, hasagenre: DataFrame,
                    genres: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Maintain per-genre means from ``feed``; returns the latest published result."""
    running = genre_means(feed, hasagenre, genres)

    def emit(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select("name", (F.col("s").cast("double") / F.col("n")).alias("rating")),
                out_root, batch_id, checkpoint)

    run_available(running.writeStream.outputMode("complete").foreachBatch(emit), checkpoint)
    return latest(spark, out_root, GENRE_MEANS_SCHEMA)


def run_title_counts(spark: SparkSession, feed: DataFrame, movies: DataFrame, out_root: str,
                     checkpoint: str) -> DataFrame:
    """Maintain per-title counts from ``feed``; returns the latest published result."""
    running = title_counts(feed, movies)

    def emit(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select("title", "countofratings"), out_root, batch_id, checkpoint)

    run_available(running.writeStream.outputMode("complete").foreachBatch(emit), checkpoint)
    return latest(spark, out_root, TITLE_COUNTS_SCHEMA)

"""Movies that gain raters: seven-day windows over the stream of new ratings.

A window starts every day and counts a movie's different raters.  Whether a late row
still counts depends on its own arrival time only, not on the batch that brings it, so
the result is the same for any batch sizes and row order.  Each micro-batch commits the
windows its raters belong to as one delta; reading counts different raters over all
deltas, so a redelivered row or a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.layouts import in_bounds, read_batches
from marquee.streaming.snapshots import publish
from marquee.streaming.sources import run_available

#: Days in a window, and days after its end at which it is closed.
DAYS = 7
GRACE = 1
SCHEMA = "movieid bigint, userid bigint, first_window bigint, last_window bigint"


def _day(moment: str) -> Column:
    """Days from 1970-01-01 in UTC to the day of a timestamp."""
    return F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("long")


def with_windows(rows: DataFrame) -> DataFrame:
    """Valid ratings with the first and last window (by day of start) they count in, and how many they missed."""
    opened = F.col("last_window") - (DAYS - 1)
    return rows.where(in_bounds(F.col("rating"), 0, 5)).withColumn("last_window", _day("rated_at")).withColumn(
        "first_window", F.greatest(opened, _day("arrived_at") - (DAYS + GRACE - 1))).withColumn(
        "missed", F.least(F.col("first_window") - opened, F.lit(DAYS)))


def run_trending(feed: DataFrame, root: str, late_root: str, checkpoint: str) -> None:
    """Commit every micro-batch's raters to ``root`` and its rows that missed a window to ``late_root``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = with_windows(batch)
        publish(rows.where("missed > 0").select("insert_id", "userid", "movieid", "rated_at", "arrived_at", "missed"),
                late_root, batch_id, checkpoint)
        publish(rows.where("first_window <= last_window").select(
            "movieid", "userid", "first_window", "last_window").distinct(), root, batch_id, checkpoint)

    run_available(feed.writeStream.foreachBatch(apply), checkpoint)


def trending(spark: SparkSession, root: str, most: int = 10) -> DataFrame:
    """(window_start, movieid, raters, gain, rank): each window's movies with the highest gain above 0.

    ``gain`` is the number of raters minus that of the window ``DAYS`` days before; ties
    go to the lower movieid.
    """
    schema = spark.createDataFrame([], SCHEMA)
    stored = read_batches(spark, root, schema.schema)
    raters = (schema if stored is None else stored).select(
        F.explode(F.sequence("first_window", "last_window")).alias("day"), "movieid", "userid").distinct().groupBy(
        "day", "movieid").agg(F.count(F.lit(1)).alias("raters"))
    before = raters.select((F.col("day") + DAYS).alias("day"), "movieid", F.col("raters").alias("earlier"))
    best = Window.partitionBy("day").orderBy(F.desc("gain"), "movieid")
    return raters.join(before, ["day", "movieid"], "left").withColumn(
        "gain", F.col("raters") - F.coalesce("earlier", F.lit(0))).where("gain > 0").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        F.timestamp_seconds(F.col("day") * 86_400).alias("window_start"), "movieid", "raters", "gain", "rank")

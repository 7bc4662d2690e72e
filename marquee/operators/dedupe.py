"""Latest-row selection, redelivery removal and the upsert of new ratings.

Every "keep one row per key" rule here is a grouped aggregate (``max_by`` /
``min_by`` on a single ordering column, or ``max`` over a struct when the
order has several fields).  Unlike a window, the aggregate is combined
map-side, so a key holding a large share of all rows is reduced in every task
before the shuffle.  Single-column orders keep fixed-width buffers, which lets
Spark hash-aggregate instead of sorting every task's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_DECIMAL = "decimal(2,1)"


def resolve_rating_conflicts(ratings: DataFrame) -> DataFrame:
    """One row per (userid, movieid): the row with the greatest timestamp."""
    # Rows tied on the greatest timestamp are identical, so any of them will do.
    return ratings.groupBy("userid", "movieid").agg(
        F.max_by("rating", "timestamp").alias("rating"), F.max("timestamp").alias("timestamp"))


def dedupe_redelivered(inserts: DataFrame) -> DataFrame:
    """Keep the first delivery (smallest insert_id) of equal (userid, movieid, rating, rated_at)."""
    first = inserts.groupBy("userid", "movieid", "rating", "rated_at").agg(
        F.min("insert_id").alias("insert_id"), F.min_by("arrived_at", "insert_id").alias("arrived_at"))
    return first.select("insert_id", "userid", "movieid", "rating", "rated_at", "arrived_at")


def valid_insert(lo: float = 0.0, hi: float = 5.0):
    """Predicate for feed rows with a non-null rating inside [lo, hi]."""
    r = F.col("rating")
    return r.isNotNull() & (r >= F.lit(lo)) & (r <= F.lit(hi))


def split_inserts(inserts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) feed rows; invalid ones carry a ``reason``."""
    ok = valid_insert()
    invalid = inserts.where(~ok).withColumn(
        "reason", F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .otherwise(F.lit("rating_out_of_range")))
    return inserts.where(ok), invalid


def merge_rating_inserts(table: DataFrame, valid_inserts: DataFrame) -> DataFrame:
    """Upsert valid feed rows into a (userid, movieid)-unique ratings table.

    The latest row wins: time is the table's ``timestamp`` or the insert's
    ``rated_at`` in whole seconds rounded down; on equal time an insert beats
    the table row and a higher insert_id beats a lower one.
    """
    # The latest insert per pair (ties on time go to the higher insert_id) ...
    new = valid_inserts.select("userid", "movieid", F.unix_seconds("rated_at").alias("t"),
                               "insert_id",
                               F.col("rating").cast(RATING_DECIMAL).alias("rating"))
    latest_new = new.groupBy("userid", "movieid").agg(
        F.max(F.struct("t", "insert_id", "rating")).alias("w")).select(
        "userid", "movieid", F.col("w.t").alias("t"), F.col("w.rating").alias("rating"),
        F.lit(1).alias("src"))
    # ... then against the table row on one fixed-width key, 2 * time + source, so
    # an insert wins a tie on time and the large table folds by hash aggregation.
    old = table.select("userid", "movieid", F.col("timestamp").alias("t"), "rating",
                       F.lit(0).alias("src"))
    key = F.col("t") * F.lit(2) + F.col("src")
    both = old.unionByName(latest_new).withColumn("k", key)
    return both.groupBy("userid", "movieid").agg(
        F.max_by("rating", "k").alias("rating"), F.max_by("t", "k").alias("timestamp"))

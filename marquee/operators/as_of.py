"""A movie's mean rating as it stood on a day.

Every rating becomes a change on its day: it adds itself and takes back the same user's
earlier rating of the movie.  Changes are summed per movie and day, so a running sum
over at most one row per day gives the state on any day, and no task holds all ratings
of a popular movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.joins import SHARES, tasks_for
from marquee.operators.analytics import SUM_TYPE, mean_of

SECONDS_A_DAY = 86_400


def daily_changes(ratings: DataFrame) -> DataFrame:
    """(movieid, day, n, total): changes of the number and sum of ratings that count.

    ``day`` counts from 1970-01-01 in UTC, and may have several rows to add up.  Of each
    user the latest rating of a movie counts; repeated rows change nothing.
    """
    tasks = tasks_for(ratings.sparkSession, ratings.count())
    # All steps below group by movie and share, so this is the only shuffle of ratings.
    share = F.pmod(F.xxhash64("userid"), F.lit(SHARES)).cast("int")
    own = Window.partitionBy("movieid", "share", "userid")
    copy = F.lag("timestamp").over(own.orderBy("timestamp", F.desc("rating"))).eqNullSafe(F.col("timestamp"))
    rows = ratings.where("rating BETWEEN 0 AND 5 AND timestamp IS NOT NULL").select(
        "movieid", "userid", "timestamp", F.col("rating").cast(SUM_TYPE).alias("rating"), share.alias("share")).repartition(
        tasks, "movieid", "share").withColumn("copy", copy).where("NOT copy")
    earlier = F.lag("rating").over(own.orderBy("timestamp"))
    changes = rows.select(
        "movieid", "share", F.floor(F.col("timestamp") / SECONDS_A_DAY).cast("long").alias("day"),
        F.when(earlier.isNull(), 1).otherwise(0).alias("n"),
        (F.col("rating") - F.coalesce(earlier, F.lit(0))).alias("total"))
    return changes.groupBy("movieid", "share", "day").agg(
        F.sum("n").alias("n"), F.sum("total").cast(SUM_TYPE).alias("total")).drop("share")


def rating_at_reports(reports: DataFrame, ratings: DataFrame) -> DataFrame:
    """``reports`` with ``ratings`` and ``average`` of its movie at the end of ``reported_on``.

    Ratings given after that day never count.  A report without a movie, or of a movie
    nobody had rated yet, gets 0 and null.
    """
    day = F.unix_date("reported_on").cast("long")
    asked = reports.where("movieid IS NOT NULL").select(
        "movieid", day.alias("day"), F.lit(0).cast("long").alias("n"), F.lit(0).cast(SUM_TYPE).alias("total"),
        F.lit(True).alias("asked")).distinct()
    tasks = tasks_for(ratings.sparkSession, ratings.count() + reports.count())
    days = daily_changes(ratings).withColumn("asked", F.lit(False)).unionByName(asked).repartition(
        tasks, "movieid").groupBy("movieid", "day").agg(
        F.sum("n").alias("n"), F.sum("total").cast(SUM_TYPE).alias("total"), F.max("asked").alias("asked"))
    upto = Window.partitionBy("movieid").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = days.select("movieid", "day", "asked", F.sum("n").over(upto).alias("ratings"),
                        F.sum("total").over(upto).alias("total")).where("asked").drop("asked")
    return reports.withColumn("day", day).join(state, ["movieid", "day"], "left").select(
        *reports.columns, F.coalesce("ratings", F.lit(0)).alias("ratings"),
        mean_of(F.col("total"), F.col("ratings")).alias("average"))

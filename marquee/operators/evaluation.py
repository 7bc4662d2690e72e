"""How well rating similarity predicts: every user's latest rating is hidden and predicted.

The hidden ratings take no part in any mean, so a prediction never sees its answer.
Each user contributes one hidden movie, so comparing it with the user's other ratings
costs one row per rating, not one per pair of movies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.joins import keyed_join, tasks_for
from marquee.operators.analytics import mean_of, movie_rating_totals
from marquee.operators.recommend import similarity
from marquee.session import ensure_checkpoint_dir


def with_hidden(ratings: DataFrame) -> DataFrame:
    """(userid, movieid, rating, hidden): whether it is the latest of its user's two or more ratings.

    Equal timestamps are decided by the higher movieid.
    """
    own = Window.partitionBy("userid").orderBy(F.desc("timestamp"), F.desc("movieid"))
    place, after = F.row_number().over(own), F.lead("movieid").over(own)
    return ratings.select("userid", "movieid", "rating", ((place == 1) & after.isNotNull()).alias("hidden"))


def evaluate_recommender(ratings: DataFrame) -> DataFrame:
    """(userid, movieid, rating, predicted, movie_mean) for every hidden rating.

    ``ratings`` is unique in (userid, movieid) and has no nulls.  ``movie_mean`` is the
    mean of the movie's other ratings.  Both are null if it has none; ``predicted`` is
    also null if no rating of the user carries weight.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    tasks = tasks_for(ratings.sparkSession, ratings.count())
    placed = with_hidden(ratings.repartition(tasks, "userid")).checkpoint(eager=True)
    means = movie_rating_totals(placed.where("NOT hidden")).select(
        "movieid", mean_of(F.col("rating_sum"), F.col("n_rated")).alias("movie_mean")).checkpoint(eager=True)
    asked = F.max(F.when(F.col("hidden"), F.struct("movieid", "rating", "movie_mean"))).over(Window.partitionBy("userid"))
    seen = keyed_join(placed, means, "movieid", "userid", tasks, "left").repartition(tasks, "userid").withColumn(
        "asked", asked).where("NOT hidden AND asked IS NOT NULL")
    s = similarity(F.col("asked.movie_mean"), F.col("movie_mean"))
    return seen.groupBy("userid", "asked").agg(
        F.sum(s * F.col("rating")).alias("weighted"), F.sum(s).alias("weight")).select(
        "userid", "asked.movieid", "asked.rating", F.try_divide("weighted", "weight").alias("predicted"), "asked.movie_mean")


def recommender_errors(evaluated: DataFrame) -> DataFrame:
    """(predictor, ratings, mean_absolute_error, root_mean_squared_error), one row each.

    ``movie_mean`` is the baseline; both are measured on the rows that have a prediction.
    """
    def errors(name: str) -> Column:
        miss = F.col(name) - F.col("rating")
        return F.struct(F.lit(name).alias("predictor"), F.count(F.lit(1)).alias("ratings"),
                        F.avg(F.abs(miss)).alias("mean_absolute_error"),
                        F.sqrt(F.avg(miss * miss)).alias("root_mean_squared_error"))

    return evaluated.where("predicted IS NOT NULL").select(
        F.col("rating").cast("double").alias("rating"), "predicted", "movie_mean").agg(
        F.array(errors("predicted"), errors("movie_mean")).alias("rows")).select(F.inline("rows"))

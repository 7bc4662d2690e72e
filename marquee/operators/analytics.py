"""The nine analytical queries over the movie-ratings catalog.

Every rating aggregate first folds the ratings table to one row per movie
(rows, non-null ratings and their exact decimal sum).  That partial aggregate
runs map-side, so a movie holding a large share of all ratings is combined
before any shuffle, and the joins that follow see one row per movie instead of
one row per rating.  Means are exact decimal sums divided by counts, as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.joins import bounded_broadcast

# Decimal type wide enough to sum ratings over any number of rows.
SUM_TYPE = "decimal(38,1)"


def mean_of(total: Column, count: Column) -> Column:
    """total / count as a double, null when count is zero."""
    return F.when(count > 0, total.cast("double") / count)


def movie_rating_totals(ratings: DataFrame) -> DataFrame:
    """(movieid, n_rows, n_rated, rating_sum) for every movie with a ratings row."""
    return ratings.groupBy("movieid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.sum(F.col("rating").cast(SUM_TYPE)).alias("rating_sum"),
    )


def user_ratings(ratings: DataFrame, user: int = 1) -> DataFrame:
    """(movieid, rating) of every ratings row of one user, repeats kept."""
    return ratings.where(F.col("userid") == F.lit(user)).select("movieid", "rating")


def genre_movie_ids(hasagenre: DataFrame, genres: DataFrame, genre: str) -> DataFrame:
    """Distinct movieids linked to any genre id whose name equals ``genre`` exactly."""
    ids = genres.where(F.col("name") == F.lit(genre)).select("genreid")
    return (hasagenre.join(bounded_broadcast(ids), "genreid", "left_semi")
            .select("movieid").distinct())


def movies_in_genre(movies: DataFrame, hasagenre: DataFrame, genres: DataFrame,
                    genre: str = "Comedy") -> DataFrame:
    """(movieid, title) of the movies of one named genre, each once."""
    members = genre_movie_ids(hasagenre, genres, genre)
    return movies.join(members, "movieid", "left_semi").select("movieid", "title")


def genre_movie_counts(genres: DataFrame, hasagenre: DataFrame) -> DataFrame:
    """(name, moviecount): links per genre id, for ids that have links."""
    links = hasagenre.groupBy("genreid").agg(F.count(F.lit(1)).alias("moviecount"))
    return links.join(genres, "genreid").select("name", "moviecount")


def genre_avg_rating(genres: DataFrame, ratings: DataFrame, hasagenre: DataFrame) -> DataFrame:
    """(name, rating): mean rating per genre name; a rating counts once per genre id."""
    pairs = hasagenre.select("movieid", "genreid").distinct().join(genres, "genreid")
    per_movie = movie_rating_totals(ratings)
    return (per_movie.join(pairs.select("movieid", "name"), "movieid")
            .groupBy("name")
            .agg(F.sum("rating_sum").alias("s"), F.sum("n_rated").alias("n"))
            .select("name", mean_of(F.col("s"), F.col("n")).alias("rating")))


def title_rating_totals(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(title, n_rated, rating_sum) over all movies sharing a title."""
    per_movie = movie_rating_totals(ratings)
    return (per_movie.join(movies.select("movieid", "title"), "movieid")
            .groupBy("title")
            .agg(F.sum("n_rated").alias("n_rated"), F.sum("rating_sum").alias("rating_sum")))


def title_rating_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(title, countofratings): non-null ratings per title, equal titles merged."""
    return title_rating_totals(movies, ratings).select(
        "title", F.col("n_rated").alias("countofratings"))


def popular_titles(movies: DataFrame, ratings: DataFrame, min_count: int = 10) -> DataFrame:
    """Rows of ``title_rating_counts`` with at least ``min_count`` ratings."""
    return title_rating_counts(movies, ratings).where(F.col("countofratings") >= min_count)


def title_avg_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(title, average): mean of non-null ratings per title, equal titles merged."""
    return title_rating_totals(movies, ratings).select(
        "title", mean_of(F.col("rating_sum"), F.col("n_rated")).alias("average"))


def average_over_movies(ratings: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """One row (average) over all ratings rows whose movieid is in ``movie_ids``."""
    per_movie = movie_rating_totals(ratings).join(movie_ids, "movieid", "left_semi")
    return (per_movie.agg(F.sum("rating_sum").alias("s"), F.sum("n_rated").alias("n"))
            .select(mean_of(F.col("s"), F.col("n")).alias("average")))


def avg_rating_in_genre(ratings: DataFrame, hasagenre: DataFrame, genres: DataFrame,
                        genre: str = "Comedy") -> DataFrame:
    """One row: mean over every rating of the genre's movies (not a mean of means)."""
    return average_over_movies(ratings, genre_movie_ids(hasagenre, genres, genre))


def avg_rating_in_both_genres(ratings: DataFrame, hasagenre: DataFrame, genres: DataFrame,
                              first: str = "Comedy", second: str = "Romance") -> DataFrame:
    """One row: mean over ratings of movies that are in both genres."""
    both = genre_movie_ids(hasagenre, genres, first).intersect(
        genre_movie_ids(hasagenre, genres, second))
    return average_over_movies(ratings, both)


def avg_rating_in_genre_except(ratings: DataFrame, hasagenre: DataFrame, genres: DataFrame,
                               genre: str = "Romance", excluded: str = "Comedy") -> DataFrame:
    """One row: mean over ratings of movies in ``genre`` but not in ``excluded``."""
    only = genre_movie_ids(hasagenre, genres, genre).subtract(
        genre_movie_ids(hasagenre, genres, excluded))
    return average_over_movies(ratings, only)

"""Analytical queries and the recommender run over a catalog folder.

Each job reads the tables it needs from ``root`` (``<root>/<table>.parquet``)
and returns the lazy result.  The ``*_SQL`` constants state each result in
plain SQL over tables of the same names; the tests run them in DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import analytics as A
from marquee.operators import recommend as R
from marquee.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def user_ratings(spark: SparkSession, root: str, user: int = 1) -> DataFrame:
    (ratings,) = _t(spark, root, "ratings")
    return A.user_ratings(ratings, user)


def movies_in_genre(spark: SparkSession, root: str, genre: str = "Comedy") -> DataFrame:
    movies, hasagenre, genres = _t(spark, root, "movies", "hasagenre", "genres")
    return A.movies_in_genre(movies, hasagenre, genres, genre)


def genre_movie_counts(spark: SparkSession, root: str) -> DataFrame:
    genres, hasagenre = _t(spark, root, "genres", "hasagenre")
    return A.genre_movie_counts(genres, hasagenre)


def genre_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    genres, ratings, hasagenre = _t(spark, root, "genres", "ratings", "hasagenre")
    return A.genre_avg_rating(genres, ratings, hasagenre)


def title_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    movies, ratings = _t(spark, root, "movies", "ratings")
    return A.title_rating_counts(movies, ratings)


def popular_titles(spark: SparkSession, root: str, min_count: int = 10) -> DataFrame:
    movies, ratings = _t(spark, root, "movies", "ratings")
    return A.popular_titles(movies, ratings, min_count)


def title_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    movies, ratings = _t(spark, root, "movies", "ratings")
    return A.title_avg_rating(movies, ratings)


def avg_rating_in_genre(spark: SparkSession, root: str, genre: str = "Comedy") -> DataFrame:
    ratings, hasagenre, genres = _t(spark, root, "ratings", "hasagenre", "genres")
    return A.avg_rating_in_genre(ratings, hasagenre, genres, genre)


def avg_rating_in_both_genres(spark: SparkSession, root: str, first: str = "Comedy",
                              second: str = "Romance") -> DataFrame:
    ratings, hasagenre, genres = _t(spark, root, "ratings", "hasagenre", "genres")
    return A.avg_rating_in_both_genres(ratings, hasagenre, genres, first, second)


def avg_rating_in_genre_except(spark: SparkSession, root: str, genre: str = "Romance",
                               excluded: str = "Comedy") -> DataFrame:
    ratings, hasagenre, genres = _t(spark, root, "ratings", "hasagenre", "genres")
    return A.avg_rating_in_genre_except(ratings, hasagenre, genres, genre, excluded)


def item_similarity(spark: SparkSession, root: str, user: int = 1) -> DataFrame:
    ratings, movies = _t(spark, root, "ratings", "movies")
    return R.item_similarity(ratings, movies, user)


def recommend(spark: SparkSession, root: str, user: int = 1, threshold: float = 3.9) -> DataFrame:
    ratings, movies = _t(spark, root, "ratings", "movies")
    return R.recommend(ratings, movies, user, threshold)


def recommend_above_user_mean(spark: SparkSession, root: str, user: int = 1) -> DataFrame:
    ratings, movies = _t(spark, root, "ratings", "movies")
    return R.recommend_above_user_mean(ratings, movies, user)


# Mean of non-null ratings from an exact decimal sum, null when there are none.
_MEAN = "CASE WHEN COUNT({c}) > 0 THEN CAST(SUM({c}) AS DOUBLE) / COUNT({c}) END"

USER_RATINGS_SQL = "SELECT movieid, rating FROM ratings WHERE userid = 1"

MOVIES_IN_GENRE_SQL = """
SELECT movieid, title FROM movies
WHERE movieid IN (SELECT h.movieid FROM hasagenre h JOIN genres g ON h.genreid = g.genreid
                  WHERE g.name = 'Comedy')
"""

GENRE_MOVIE_COUNTS_SQL = """
SELECT g.name, COUNT(*) AS moviecount
FROM genres g JOIN hasagenre h ON g.genreid = h.genreid
GROUP BY g.genreid, g.name
"""

GENRE_AVG_RATING_SQL = f"""
SELECT g.name, {_MEAN.format(c="r.rating")} AS rating
FROM ratings r
JOIN (SELECT DISTINCT movieid, genreid FROM hasagenre) h ON r.movieid = h.movieid
JOIN genres g ON g.genreid = h.genreid
GROUP BY g.name
"""

TITLE_RATING_COUNTS_SQL = """
SELECT m.title, COUNT(r.rating) AS countofratings
FROM movies m JOIN ratings r ON m.movieid = r.movieid
GROUP BY m.title
"""

POPULAR_TITLES_SQL = """
SELECT m.title, COUNT(r.rating) AS countofratings
FROM movies m JOIN ratings r ON m.movieid = r.movieid
GROUP BY m.title HAVING COUNT(r.rating) >= 10
"""

TITLE_AVG_RATING_SQL = f"""
SELECT m.title, {_MEAN.format(c="r.rating")} AS average
FROM movies m JOIN ratings r ON m.movieid = r.movieid
GROUP BY m.title
"""

_GENRE_SET = ("SELECT h.movieid FROM hasagenre h JOIN genres g ON h.genreid = g.genreid "
              "WHERE g.name = '{name}'")

AVG_RATING_IN_GENRE_SQL = f"""
SELECT {_MEAN.format(c="rating")} AS average FROM ratings
WHERE movieid IN ({_GENRE_SET.format(name="Comedy")})
"""

AVG_RATING_IN_BOTH_GENRES_SQL = f"""
SELECT {_MEAN.format(c="rating")} AS average FROM ratings
WHERE movieid IN ({_GENRE_SET.format(name="Comedy")} INTERSECT {_GENRE_SET.format(name="Romance")})
"""

AVG_RATING_IN_GENRE_EXCEPT_SQL = f"""
SELECT {_MEAN.format(c="rating")} AS average FROM ratings
WHERE movieid IN ({_GENRE_SET.format(name="Romance")} EXCEPT {_GENRE_SET.format(name="Comedy")})
"""

_MEANS = f"SELECT movieid, {_MEAN.format(c='rating')} AS mean FROM ratings GROUP BY movieid"

ITEM_SIMILARITY_SQL = f"""
WITH means AS ({_MEANS}),
     r AS (SELECT movieid, rating FROM ratings WHERE userid = 1),
     cand AS (SELECT a.movieid, a.mean, m.title FROM means a JOIN movies m ON a.movieid = m.movieid
              WHERE a.movieid NOT IN (SELECT movieid FROM r))
SELECT c.movieid AS m1, r.movieid AS m2, 1 - ABS(c.mean - b.mean) / 5 AS s, r.rating, c.title
FROM cand c, r JOIN means b ON r.movieid = b.movieid
"""

_PREDICTED = f"""
WITH means AS ({_MEANS}),
     r AS (SELECT movieid, rating FROM ratings WHERE userid = 1),
     sim AS (SELECT c.movieid AS m1, c.title, 1 - ABS(c.mean - b.mean) / 5 AS s, r.rating
             FROM (SELECT a.movieid, a.mean, m.title FROM means a JOIN movies m
                   ON a.movieid = m.movieid WHERE a.movieid NOT IN (SELECT movieid FROM r)) c,
                  r JOIN means b ON r.movieid = b.movieid),
     pred AS (SELECT m1, title,
                     CASE WHEN COUNT(s * rating) > 0 AND COUNT(s) > 0 AND SUM(s) <> 0
                          THEN SUM(s * rating) / SUM(s) END AS predicted
              FROM sim GROUP BY m1, title)
"""

RECOMMEND_SQL = _PREDICTED + "SELECT title FROM pred WHERE ROUND(predicted, 9) > 3.9"

RECOMMEND_ABOVE_USER_MEAN_SQL = _PREDICTED + f"""
SELECT m1, title FROM pred
WHERE ROUND(predicted, 9) > (SELECT ROUND({_MEAN.format(c="rating")}, 9)
                             FROM ratings WHERE userid = 1)
"""

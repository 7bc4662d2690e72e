"""Integrity checks, cleanup, joins and sort run over a catalog folder.

Jobs that must store a result write under a fresh folder in the session's
shared work root and return what they read back.  The ``*_SQL`` constants
state the same results over tables of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import dedupe as D
from marquee.operators import integrity as I
from marquee.operators import relational as REL
from marquee.session import fresh_path
from marquee.sources import store
from marquee.sources.tables import (ANALYTICAL_SCHEMAS, FOREIGN_KEYS, PRIMARY_KEYS,
                                    TABLE_ORDER, read_catalog, read_table)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return I.not_null_counts(read_catalog(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return I.duplicate_keys(read_catalog(spark, root))


def check_value_range(spark: SparkSession, root: str) -> DataFrame:
    return I.out_of_range_ratings(read_table(spark, root, "ratings"))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return I.missing_parents(read_catalog(spark, root))


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return I.integrity_report(read_catalog(spark, root))


def conform_table(spark: SparkSession, root: str, table: str = "movies") -> DataFrame:
    """Movies cast to the declared schema; over-long titles are stored as rejects."""
    kept, rejected = I.conform(read_table(spark, root, table), table)
    store.write_table(rejected, fresh_path(spark, f"{table}-rejected"))
    return kept


def cascade_delete(spark: SparkSession, root: str, users: tuple[int, ...] = (1,),
                   movies: tuple[int, ...] = (1,)) -> DataFrame:
    """Delete users and movies with their dependent rows; report row counts.

    The remaining rows of each table go to new paths; inputs stay unchanged.
    """
    names = ["users", "movies", "ratings", "tags", "hasagenre"]
    tables = read_catalog(spark, root, ["users", "movies", "taginfo", "genres",
                                        "ratings", "tags", "hasagenre"])
    keys = {"users": spark.createDataFrame([(k,) for k in users], "k bigint"),
            "movies": spark.createDataFrame([(k,) for k in movies], "k bigint")}
    after = I.cascade_delete(tables, keys)
    out = fresh_path(spark, "cascade-delete")
    counts = []
    for n in names:
        store.write_table(after[n], f"{out}/{n}")
        kept = store.read_stored(spark, f"{out}/{n}", ANALYTICAL_SCHEMAS[n])
        counts.append(tables[n].agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(n).alias("table_name"), F.lit(True).alias("before"), "rows"))
        counts.append(kept.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(n).alias("table_name"), F.lit(False).alias("before"), "rows"))
    both = counts[0]
    for c in counts[1:]:
        both = both.unionByName(c)
    return both.groupBy("table_name").agg(
        F.sum(F.when(F.col("before"), F.col("rows"))).alias("rows_before"),
        F.sum(F.when(~F.col("before"), F.col("rows"))).alias("rows_after"))


def resolve_rating_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return D.resolve_rating_conflicts(read_table(spark, root, "ratings"))


def dedupe_redelivered_inserts(spark: SparkSession, root: str) -> DataFrame:
    return D.dedupe_redelivered(read_table(spark, root, "rating_inserts"))


def merge_rating_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the feed into a stored, conflict-free ratings table.

    The table is versioned: the merged table is written as the next version in
    one Spark job and replaces the previous one when that job commits.
    Invalid feed rows go to a quarantine table.
    """
    work = fresh_path(spark, "merge-rating-inserts")
    table = f"{work}/ratings"
    schema = ANALYTICAL_SCHEMAS["ratings"]
    store.commit_version(D.resolve_rating_conflicts(read_table(spark, root, "ratings")),
                         table, create=True)
    valid, invalid = D.split_inserts(read_table(spark, root, "rating_inserts"))
    store.write_table(invalid, f"{work}/quarantine")
    merged = D.merge_rating_inserts(store.read_current(spark, table, schema), valid)
    store.commit_version(merged, table)
    return store.read_current(spark, table, schema)


def parallel_join(spark: SparkSession, root: str) -> DataFrame:
    """Ratings joined to movies on movieid, right columns suffixed, stored and read back."""
    joined = REL.suffixed_join(read_table(spark, root, "ratings"),
                               read_table(spark, root, "movies"), "movieid", "movieid")
    out = fresh_path(spark, "parallel-join")
    store.write_table(joined, out)
    return store.read_stored(spark, out, joined.schema)


def join_box_office_genres(spark: SparkSession, root: str) -> DataFrame:
    joined = REL.suffixed_join(read_table(spark, root, "box_office"),
                               read_table(spark, root, "hasagenre"), "movieid", "movieid")
    out = fresh_path(spark, "join-box-office-genres")
    store.write_table(joined, out)
    return store.read_stored(spark, out, joined.schema)


def parallel_sort(spark: SparkSession, root: str, key: str = "rating") -> DataFrame:
    """Ratings stored in ascending ``key`` order; read back with each row's position."""
    ratings = read_table(spark, root, "ratings")
    out = fresh_path(spark, "parallel-sort")
    REL.write_sorted(ratings, key, out)
    return REL.read_sorted(spark, out, ratings.schema, key, "position")


def key_bounds(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return REL.key_bounds([read_table(spark, root, "ratings").select("movieid"),
                           read_table(spark, root, "box_office").select("movieid")], n)


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
    for t in TABLE_ORDER for c in ANALYTICAL_SCHEMAS[t].fieldNames())

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, concat_ws(',', {', '.join(f'CAST({k} AS VARCHAR)' for k in ks)})"
    f" AS key, COUNT(*) AS occurrences FROM {t} GROUP BY {', '.join(ks)} HAVING COUNT(*) > 1"
    for t, ks in PRIMARY_KEYS.items())

CHECK_VALUE_RANGE_SQL = "SELECT * FROM ratings WHERE rating IS NOT NULL AND (rating < 0 OR rating > 5)"

CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}' AS relationship, x.{col} AS missing_key, COUNT(*) AS child_rows "
    f"FROM {c} x WHERE x.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {p} y WHERE y.{pc} = x.{col}) GROUP BY x.{col}"
    for c, col, p, pc in FOREIGN_KEYS)

INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'not_null' AS rule, '{t}' AS table_name, COUNT(*) FILTER (WHERE "
     + " OR ".join(f"{c} IS NULL" for c in ANALYTICAL_SCHEMAS[t].fieldNames())
     + f") AS violations FROM {t}" for t in TABLE_ORDER]
    + [f"SELECT 'primary_key', '{t}', (SELECT COUNT(*) FROM {t}) - "
       f"(SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(ks)} FROM {t}))"
       for t, ks in PRIMARY_KEYS.items()]
    + ["SELECT 'value_range', 'ratings', COUNT(*) FROM ratings "
       "WHERE rating IS NOT NULL AND (rating < 0 OR rating > 5)"]
    + [f"SELECT 'foreign_key', '{c}', " + " + ".join(
        f"(SELECT COUNT(*) FROM {c} x WHERE x.{col} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {p} y WHERE y.{pc} = x.{col}))"
        for cc, col, p, pc in FOREIGN_KEYS if cc == c)
       for c in ["ratings", "tags", "hasagenre"]])

CONFORM_TABLE_SQL = "SELECT movieid, title FROM movies WHERE title IS NULL OR length(title) <= 255"

CASCADE_DELETE_SQL = """
SELECT 'users' AS table_name, COUNT(*) AS rows_before,
       COUNT(*) FILTER (WHERE userid IS DISTINCT FROM 1) AS rows_after FROM users
UNION ALL SELECT 'movies', COUNT(*), COUNT(*) FILTER (WHERE movieid IS DISTINCT FROM 1) FROM movies
UNION ALL SELECT 'ratings', COUNT(*), COUNT(*) FILTER (WHERE userid IS DISTINCT FROM 1
                                                   AND movieid IS DISTINCT FROM 1) FROM ratings
UNION ALL SELECT 'tags', COUNT(*), COUNT(*) FILTER (WHERE userid IS DISTINCT FROM 1
                                                AND movieid IS DISTINCT FROM 1) FROM tags
UNION ALL SELECT 'hasagenre', COUNT(*), COUNT(*) FILTER (WHERE movieid IS DISTINCT FROM 1)
FROM hasagenre
"""

RESOLVE_RATING_CONFLICTS_SQL = """
SELECT DISTINCT r.* FROM ratings r
JOIN (SELECT userid, movieid, MAX(timestamp) AS t FROM ratings GROUP BY userid, movieid) m
  ON r.userid = m.userid AND r.movieid = m.movieid AND r.timestamp = m.t
"""

DEDUPE_REDELIVERED_INSERTS_SQL = """
SELECT * FROM rating_inserts
WHERE insert_id IN (SELECT MIN(insert_id) FROM rating_inserts
                    GROUP BY userid, movieid, rating, rated_at)
"""

MERGE_RATING_INSERTS_SQL = f"""
WITH base AS ({RESOLVE_RATING_CONFLICTS_SQL}),
ins AS (SELECT userid, movieid, CAST(rating AS DECIMAL(2,1)) AS rating,
               CAST(floor(epoch(rated_at)) AS BIGINT) AS t, insert_id
        FROM rating_inserts WHERE rating IS NOT NULL AND rating >= 0 AND rating <= 5),
allrows AS (SELECT userid, movieid, rating, timestamp AS t, 0 AS src, -1 AS insert_id FROM base
            UNION ALL SELECT userid, movieid, rating, t, 1, insert_id FROM ins)
SELECT userid, movieid, rating, t AS timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY userid, movieid
                               ORDER BY t DESC, src DESC, insert_id DESC) AS rn FROM allrows)
WHERE rn = 1
"""

PARALLEL_JOIN_SQL = """
SELECT r.userid, r.movieid, r.rating, r.timestamp, m.movieid AS movieid1, m.title AS title1
FROM ratings r JOIN movies m ON r.movieid = m.movieid
"""

JOIN_BOX_OFFICE_GENRES_SQL = """
SELECT b.report_id, b.movieid, b.collection, b.reported_on, h.movieid AS movieid1,
       h.genreid AS genreid1
FROM box_office b JOIN hasagenre h ON b.movieid = h.movieid
"""

# Positions under the same tie-break the sort uses: the other columns in order.
PARALLEL_SORT_SQL = """
SELECT *, row_number() OVER (ORDER BY rating ASC NULLS LAST, userid ASC NULLS LAST,
                             movieid ASC NULLS LAST, timestamp ASC NULLS LAST) - 1 AS position
FROM ratings
"""

KEY_BOUNDS_SQL = """
SELECT MIN(v) AS min_value, MAX(v) AS max_value, CAST(MAX(v) - MIN(v) AS DOUBLE) / 5 AS step
FROM (SELECT movieid AS v FROM ratings UNION ALL SELECT movieid FROM box_office)
"""


def load_movie_schema(spark: SparkSession, root: str) -> DataFrame:
    """Load the seven tables under their rules into a new folder; report rows in and kept."""
    from marquee.plans.schema_load import load_movie_schema as load
    return load(spark, read_catalog(spark, root), fresh_path(spark, "movie-schema"))


def movie_analytics_report(spark: SparkSession, root: str, user: int = 1,
                           threshold: float = 3.9) -> DataFrame:
    """Load the schema, then store every analytical result by name; report row counts."""
    from marquee.plans import schema_load as S
    work = fresh_path(spark, "movie-analytics")
    S.load_movie_schema(spark, read_catalog(spark, root), f"{work}/tables").collect()
    return S.movie_analytics_report(spark, S.read_kept(spark, f"{work}/tables"),
                                    f"{work}/results", user, threshold)


_KEPT_PARENTS = ",\n".join(
    f"{t} AS (SELECT * FROM main.{t} WHERE {PRIMARY_KEYS[t][0]} IS NOT NULL AND {c} IS NOT NULL "
    f"AND length({c}) <= 255)"
    for t, c in [("users", "name"), ("movies", "title"), ("taginfo", "content"),
                 ("genres", "name")])

# The kept tables of the schema load, as CTEs that shadow the stored tables.
KEPT_TABLES_SQL = f"""{_KEPT_PARENTS},
ratings AS (SELECT userid, movieid, rating, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY userid, movieid ORDER BY timestamp DESC) AS rn
    FROM main.ratings
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating IS NOT NULL
      AND timestamp IS NOT NULL AND rating >= 0 AND rating <= 5
      AND userid IN (SELECT userid FROM users) AND movieid IN (SELECT movieid FROM movies))
  WHERE rn = 1),
tags AS (SELECT userid, movieid, tagid, MAX(timestamp) AS timestamp FROM main.tags
  WHERE userid IN (SELECT userid FROM users) AND movieid IN (SELECT movieid FROM movies)
    AND tagid IN (SELECT tagid FROM taginfo) AND timestamp IS NOT NULL
  GROUP BY userid, movieid, tagid),
hasagenre AS (SELECT DISTINCT movieid, genreid FROM main.hasagenre
  WHERE movieid IN (SELECT movieid FROM movies) AND genreid IN (SELECT genreid FROM genres))"""

LOAD_MOVIE_SCHEMA_SQL = f"WITH {KEPT_TABLES_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM main.{t}) AS rows_in, "
    f"(SELECT COUNT(*) FROM {t}) AS rows_kept" for t in TABLE_ORDER)


def _report_sql() -> str:
    from marquee.plans import analytics_jobs as AJ
    parts = [("query1", AJ.GENRE_MOVIE_COUNTS_SQL), ("query2", AJ.GENRE_AVG_RATING_SQL),
             ("temp1", AJ.TITLE_RATING_COUNTS_SQL), ("query3", AJ.POPULAR_TITLES_SQL),
             ("query4", AJ.MOVIES_IN_GENRE_SQL), ("query5", AJ.TITLE_AVG_RATING_SQL),
             ("query6", AJ.AVG_RATING_IN_GENRE_SQL), ("query7", AJ.AVG_RATING_IN_BOTH_GENRES_SQL),
             ("query8", AJ.AVG_RATING_IN_GENRE_EXCEPT_SQL), ("query9", AJ.USER_RATINGS_SQL),
             ("similarity", AJ.ITEM_SIMILARITY_SQL), ("recommendation", AJ.RECOMMEND_SQL)]
    return f"WITH {KEPT_TABLES_SQL}\n" + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, COUNT(*) AS rows FROM ({sql})" for name, sql in parts)


MOVIE_ANALYTICS_REPORT_SQL = _report_sql()

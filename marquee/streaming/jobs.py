"""The streaming jobs run over a catalog folder until its input is consumed.

Each job streams the stored table from ``root`` (all of it arrives as
available input), keeps its query checkpoint and outputs under a fresh folder
in the session's shared work root, and returns the final stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.dedupe import resolve_rating_conflicts
from marquee.plans import layouts as L
from marquee.plans.layout_jobs import APPLY_RATING_INSERTS_SQL, BUILD_RATING_LAYOUTS_SQL, built_layouts
from marquee.plans.catalog_jobs import MERGE_RATING_INSERTS_SQL
from marquee.session import fresh_path
from marquee.sources.tables import read_table, table_path
from marquee.streaming import aggregates as AG
from marquee.streaming import merge as M
from marquee.streaming import routing as RT
from marquee.streaming import trending as TR
from marquee.streaming.sources import feed_stream, lines_stream


def stream_genre_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_path(spark, "stream-genre-avg-rating")
    feed = feed_stream(spark, table_path(root, "rating_inserts"))
    return AG.run_genre_means(spark, feed, read_table(spark, root, "hasagenre"),
                              read_table(spark, root, "genres"), f"{work}/result",
                              f"{work}/checkpoint")


def stream_title_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_path(spark, "stream-title-rating-counts")
    feed = feed_stream(spark, table_path(root, "rating_inserts"))
    return AG.run_title_counts(spark, feed, read_table(spark, root, "movies"), f"{work}/result",
                               f"{work}/checkpoint")


def stream_merge_rating_inserts(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_path(spark, "stream-merge-rating-inserts")
    M.init_table(f"{work}/ratings", resolve_rating_conflicts(read_table(spark, root, "ratings")))
    M.run_merge(spark, feed_stream(spark, table_path(root, "rating_inserts")), f"{work}/ratings",
                f"{work}/quarantine", f"{work}/checkpoint")
    return M.read_merged(spark, f"{work}/ratings")


def compact_rating_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Keep the ratings table upserted from the feed, then fold its deltas into a snapshot."""
    work = fresh_path(spark, "compact-rating-deltas")
    M.init_table(f"{work}/ratings", resolve_rating_conflicts(read_table(spark, root, "ratings")))
    M.run_merge(spark, feed_stream(spark, table_path(root, "rating_inserts")), f"{work}/ratings",
                f"{work}/quarantine", f"{work}/checkpoint")
    M.compact(spark, f"{work}/ratings")
    return M.read_merged(spark, f"{work}/ratings")


def stream_rating_inserts(spark: SparkSession, root: str) -> DataFrame:
    paths = built_layouts(spark, root, name="stream-rating-inserts")
    RT.run_feed_routing(spark, feed_stream(spark, table_path(root, "rating_inserts")),
                        paths["range"], paths["round_robin"], paths["base"],
                        f"{paths['work']}/quarantine", f"{paths['work']}/checkpoint")
    return L.labelled(spark, {"range": paths["range"], "round_robin": paths["round_robin"]})


def stream_rating_files_to_layouts(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_path(spark, "stream-rating-files")
    RT.run_file_layouts(spark, lines_stream(spark, table_path(root, "rating_lines")),
                        f"{work}/range", f"{work}/round_robin", f"{work}/quarantine",
                        f"{work}/checkpoint")
    return L.labelled(spark, {"range": f"{work}/range", "round_robin": f"{work}/round_robin"})


def stream_trending_movies(spark: SparkSession, root: str) -> DataFrame:
    """The ten movies that gained most raters in every seven days of the feed."""
    work = fresh_path(spark, "stream-trending-movies")
    TR.run_trending(feed_stream(spark, table_path(root, "rating_inserts")), f"{work}/raters",
                    f"{work}/late", f"{work}/checkpoint")
    return TR.trending(spark, f"{work}/raters")


STREAM_GENRE_AVG_RATING_SQL = """
SELECT g.name, CAST(SUM(CAST(i.rating AS DECIMAL(38,10))) AS DOUBLE) / COUNT(*) AS rating
FROM rating_inserts i
JOIN (SELECT DISTINCT movieid, genreid FROM hasagenre) h ON i.movieid = h.movieid
JOIN genres g ON g.genreid = h.genreid
WHERE i.rating IS NOT NULL AND i.rating >= 0 AND i.rating <= 5
GROUP BY g.name
"""

STREAM_TITLE_RATING_COUNTS_SQL = """
SELECT m.title, COUNT(i.rating) AS countofratings
FROM rating_inserts i JOIN movies m ON i.movieid = m.movieid
GROUP BY m.title
"""

STREAM_MERGE_RATING_INSERTS_SQL = MERGE_RATING_INSERTS_SQL
COMPACT_RATING_DELTAS_SQL = MERGE_RATING_INSERTS_SQL
STREAM_RATING_INSERTS_SQL = APPLY_RATING_INSERTS_SQL
STREAM_RATING_FILES_TO_LAYOUTS_SQL = BUILD_RATING_LAYOUTS_SQL

STREAM_TRENDING_MOVIES_SQL = """
WITH days AS (SELECT movieid, userid, epoch_us(rated_at) // 86400000000 AS rated,
                     epoch_us(arrived_at) // 86400000000 AS arrived
              FROM rating_inserts WHERE rating BETWEEN 0 AND 5),
hits AS (SELECT DISTINCT unnest(range(greatest(rated - 6, arrived - 7), rated + 1)) AS day, movieid, userid FROM days),
raters AS (SELECT day, movieid, COUNT(*) AS raters FROM hits GROUP BY day, movieid),
gains AS (SELECT r.day, r.movieid, r.raters, r.raters - coalesce(b.raters, 0) AS gain
          FROM raters r LEFT JOIN raters b ON r.movieid = b.movieid AND r.day = b.day + 7)
SELECT make_timestamp(day * 86400000000) AS window_start, movieid, raters, gain,
       CAST(row_number() OVER (PARTITION BY day ORDER BY gain DESC, movieid) AS INT) AS rank
FROM gains WHERE gain > 0 QUALIFY rank <= 10
"""

"""Small hand-made inputs shared by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from marquee.sources.tables import RATING_INSERTS_SCHEMA, RATING_LINES_SCHEMA

# The 20-line export used by the layout scenarios: user 1 rates 20 movies with
# every half step from 0 to 5; movieids ascend, so they also give file order.
TWENTY = [(122, 5), (185, 4.5), (231, 4), (292, 3.5), (316, 3), (329, 2.5), (355, 2),
          (356, 1.5), (362, 1), (364, 0.5), (370, 0), (377, 3.5), (420, 5), (466, 4),
          (480, 5), (520, 2.5), (539, 5), (586, 3.5), (588, 5), (589, 1.5)]


def rating_text(r: float) -> str:
    return str(int(r)) if float(r).is_integer() else str(r)


def twenty_lines() -> list[tuple[str, int, str]]:
    return [("ratings.dat", i + 1, f"1::{m}::{rating_text(r)}::{838985046 + i}")
            for i, (m, r) in enumerate(TWENTY)]


def write_lines(spark: SparkSession, folder: str, rows) -> str:
    """Store export lines as ``<folder>/rating_lines.parquet``; return the folder."""
    spark.createDataFrame(rows, RATING_LINES_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/rating_lines.parquet")
    return folder


def feed_rows(rows) -> list[tuple]:
    """Insert feed rows from (insert_id, userid, movieid, rating) tuples."""
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return [(i, u, m, r, base + dt.timedelta(seconds=i), base + dt.timedelta(seconds=i + 5))
            for i, u, m, r in rows]


def write_feed(spark: SparkSession, path: str, rows) -> None:
    spark.createDataFrame(feed_rows(rows), RATING_INSERTS_SCHEMA).coalesce(1).write.parquet(path)

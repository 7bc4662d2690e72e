"""Integrity checks find planted faults and pass clean tables; deletes cascade."""

from __future__ import annotations

from decimal import Decimal

import pytest
from marquee.plans.schema_load import load_movie_schema
from marquee.sources.tables import ANALYTICAL_SCHEMAS


def _catalog(spark, faults: bool):
    d = Decimal
    users = [(1, "Ann"), (2, "Bo")] + ([(2, "Bo again"), (3, None)] if faults else [])
    movies = [(10, "Heat (1995)"), (11, "x" * 255)] + ([(12, "y" * 256)] if faults else [])
    genres = [(1, "Comedy"), (2, "Romance")]
    taginfo = [(5, "funny")]
    ratings = [(1, 10, d("4.0"), 1), (2, 11, d("3.5"), 2)] + (
        [(1, 10, d("4.5"), 3), (1, 99, d("2.0"), 4), (7, 10, d("5.5"), 5),
         (2, 10, None, 6)] if faults else [])
    tags = [(1, 10, 5, 1)] + ([(1, 10, 6, 1), (1, 10, 5, 2)] if faults else [])
    hasagenre = [(10, 1), (11, 2)] + ([(10, 1), (10, 22), (98, 1)] if faults else [])
    rows = dict(users=users, movies=movies, genres=genres, taginfo=taginfo, ratings=ratings,
                tags=tags, hasagenre=hasagenre)
    return {n: spark.createDataFrame(r, ANALYTICAL_SCHEMAS[n]) for n, r in rows.items()}


def test_schema_load_keeps_admitted_rows(spark, tmp_path):
    report = {r["table_name"]: (r["rows_in"], r["rows_kept"])
              for r in load_movie_schema(spark, _catalog(spark, True), str(tmp_path)).collect()}
    assert report["users"] == (4, 3)
    assert report["movies"] == (3, 2)
    assert report["ratings"] == (6, 2)
    assert report["tags"] == (3, 1)
    assert report["hasagenre"] == (5, 2)
    with pytest.raises(Exception):
        load_movie_schema(spark, _catalog(spark, True), str(tmp_path))

"""Recommendations, evaluation, tags, boundaries, as-of means, similar and trending movies.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from marquee.operators import as_of, evaluation, tags
from marquee.plans.rebalance import plan_boundaries
from marquee.sources.tables import ANALYTICAL_SCHEMAS, BOX_OFFICE_SCHEMA, RATING_INSERTS_SCHEMA
from marquee.streaming import trending as TR
from marquee.streaming.sources import feed_stream


def _ratings(spark, rows):
    return spark.createDataFrame([(u, m, Decimal(str(r)), t) for u, m, r, t in rows], ANALYTICAL_SCHEMAS["ratings"])


def _random_ratings(seed=4, users=40, movies=60):
    draw = random.Random(seed)
    rows = []
    for user in range(users):
        # Every fourth user gives one rating to everything, so all predictions tie.
        scale = [draw.choice([4.0, 5.0])] if user % 4 == 0 else [0, 1, 2.5, 4, 4.5, 5]
        for movie in draw.sample(range(movies), draw.choice([1, 3, movies // 3, movies])):
            rows.append((user, movie, draw.choice(scale), draw.randrange(1000)))
    return rows


def _means(rows):
    given: dict[int, list] = {}
    for _, movie, rating, _ in rows:
        given.setdefault(movie, []).append(rating)
    return {movie: sum(r) / len(r) for movie, r in given.items()}


def _predict(own, means, movie):
    weights = [(1 - abs(means[movie] - means[m]) / 5, r) for m, r in own.items()]
    total = sum(w for w, _ in weights)
    return sum(w * r for w, r in weights) / total if total else None


def test_a_hidden_rating_changes_only_its_own_row(spark):
    rows = _random_ratings(seed=8, users=12, movies=15)
    first = {r.userid: r for r in evaluation.evaluate_recommender(_ratings(spark, rows)).collect()}
    assert set(first) == {u for u, *_ in rows if sum(x[0] == u for x in rows) > 1}
    user = min(first)
    changed = [(u, m, 0.5 if (u, m) == (user, first[user].movieid) else r, t) for u, m, r, t in rows]
    second = {r.userid: r for r in evaluation.evaluate_recommender(_ratings(spark, changed)).collect()}
    shown = lambda r: (r.movieid, r.rating, *[x if x is None else round(x, 9) for x in (r.predicted, r.movie_mean)])
    assert {u: shown(r) for u, r in second.items()} == {
        u: (shown(r)[0], Decimal("0.5"), *shown(r)[2:]) if u == user else shown(r) for u, r in first.items()}


def test_errors_are_measured_against_the_movie_mean(spark):
    rows = [(1, 1, Decimal("4.0"), 3.0, 5.0), (2, 1, Decimal("2.0"), 5.0, 2.0), (3, 9, Decimal("1.0"), None, None)]
    frame = spark.createDataFrame(rows, "userid long, movieid long, rating decimal(2,1), predicted double, movie_mean double")
    found = {r.predictor: tuple(r)[1:] for r in evaluation.recommender_errors(frame).collect()}
    assert found == {"predicted": (2, 2.0, pytest.approx(5 ** 0.5)), "movie_mean": (2, 0.5, pytest.approx(0.5 ** 0.5))}


def test_merged_tags_stay_merged(spark):
    entries = [(5, "Sci Fi"), (3, " sci\t fi\r\n"), (9, "SCI FI"), (4, "été"), (2, "ÉTÉ"), (7, None), (8, None), (6, "scifi")]
    taginfo = spark.createDataFrame(entries, ANALYTICAL_SCHEMAS["taginfo"])
    merged = tags.merged_tags(taginfo)
    assert sorted(tuple(r) for r in merged.collect()) == [(4, 2), (5, 3), (9, 3)]
    given = spark.createDataFrame([(1, 1, 5, 10), (1, 1, 9, 30), (1, 1, 3, 20), (1, 1, 7, 1), (1, 1, 99, 1)],
                                  ANALYTICAL_SCHEMAS["tags"])
    once = tags.consolidate_tags(given, merged)
    assert sorted(tuple(r) for r in once.collect()) == [(1, 1, 3, 30), (1, 1, 7, 1), (1, 1, 99, 1)]
    left = tags.surviving_taginfo(taginfo, merged)
    assert sorted(r.tagid for r in left.collect()) == [2, 3, 6, 7, 8]
    assert tags.merged_tags(left).count() == 0


@pytest.mark.parametrize("values,n,plan", [
    ([1, 2, 3, 4], 4, [(0, 0, 1, 1), (1, 1, 2, 1), (2, 2, 3, 1), (3, 3, 5, 1)]),
    ([4] * 8 + [1, 5], 5, [(0, 0, 4, 9), (1, 4, 5, 1)]),  # one hot rating takes every cut
    ([5, 5, 5], 3, [(0, 0, 5, 3)]), ([0, 0, 5], 2, [(0, 0, 0, 2), (1, 0, 5, 1)]), ([], 5, [(0, 0, 5, 0)])])
def test_boundaries_lie_at_quantiles(spark, values, n, plan):
    rows = spark.createDataFrame([(float(v),) for v in values], "rating double")
    assert sorted(tuple(r) for r in plan_boundaries(rows, n).collect()) == plan


def test_reports_see_only_ratings_of_their_time(spark):
    day = 86_400
    ratings = _ratings(spark, [(1, 7, 4, 0), (1, 7, 4, 0), (2, 7, 1, day - 1), (1, 7, 2, 2 * day), (1, 7, 3, 2 * day + 5),
                               (3, 7, 9.9, 5), (3, 8, 5, day)])
    on = lambda n: dt.date(1970, 1, 1) + dt.timedelta(days=n)
    reports = spark.createDataFrame([(1, 7, 1.0, on(0)), (2, 7, None, on(1)), (3, 7, 1.0, on(2)), (4, 8, 1.0, on(0)),
                                     (5, None, 1.0, on(9)), (6, 7, 1.0, on(2))], BOX_OFFICE_SCHEMA)
    found = {r.report_id: (r.ratings, r.average) for r in as_of.rating_at_reports(reports, ratings).collect()}
    assert found == {1: (2, 2.5), 2: (2, 2.5), 3: (2, 2.0), 4: (0, None), 5: (0, None), 6: (2, 2.0)}


def test_late_and_replayed_raters(spark, tmp_path):
    at = lambda day, hour=12: dt.datetime(2025, 1, 1 + day, hour, tzinfo=dt.timezone.utc)
    rows = [(1, 1, 50, 4.0, at(10), at(10)), (2, 1, 50, 4.0, at(10), at(10, 13)),  # the second is a redelivery
            (3, 2, 50, 3.0, at(10), at(14)), (4, 3, 50, 3.0, at(10), at(25)),  # late for some windows, and for all
            (5, 4, 50, None, at(10), at(10)), (6, 5, 60, 5.0, at(17), at(17))]
    for i, part in enumerate((rows[3:], rows[:3], rows[:1])):
        spark.createDataFrame(part, RATING_INSERTS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/feed/{i}")
    root, late = f"{tmp_path}/raters", f"{tmp_path}/late"
    for _ in range(2):  # the second run finds nothing new
        TR.run_trending(feed_stream(spark, f"{tmp_path}/feed/*", 1), root, late, f"{tmp_path}/checkpoint")
    found = {((r.window_start - dt.datetime(2025, 1, 1)).days, r.movieid): (r.raters, r.gain, r["rank"])
             for r in TR.trending(spark, root).collect()}
    # The row that arrived on day 14 misses the windows that closed by then: starts 4 to 6.
    assert found == {(day, 50): (1 if day < 7 else 2,) * 2 + (1,) for day in range(4, 11)} | {
        (day, 60): (1, 1, 1) for day in range(11, 18)}
    assert sorted((r.insert_id, r.missed) for r in spark.read.parquet(f"{late}/_batches/*").collect()) == [(3, 3), (4, 7)]

"""Stopped and restarted insert routing, and the streaming jobs, against batch runs."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from marquee.operators import dedupe as D
from marquee.plans import feed_routing as FR
from marquee.plans import inserts as INS
from marquee.plans import layouts as L
from marquee.sources.tables import ANALYTICAL_SCHEMAS, RATING_INSERTS_SCHEMA
from marquee.streaming import aggregates as AG
from marquee.streaming import merge as M
from marquee.streaming import routing as RT
from marquee.streaming.sources import feed_stream, lines_stream
from tests.fixtures import feed_rows, twenty_lines, write_lines

# Made-up feed: valid rows, a null rating, an out-of-range rating and a redelivery.
FEED = [(1, 100, 2, 3.0), (2, 100, 3, None), (3, 101, 4, 4.5), (4, 100, 2, 3.0),
        (5, 102, 5, 7.5), (6, 103, 122, 0.0), (7, 104, 185, 5.0), (8, 100, 2, 1.5),
        (9, 105, 7, 2.0), (10, 106, 8, 2.5), (11, 107, 9, 3.5)]


def _build(spark, folder):
    write_lines(spark, folder, twenty_lines())
    return L.build_rating_layouts(spark, f"{folder}/rating_lines.parquet", f"{folder}/range",
                                  f"{folder}/robin", 5, base_path=f"{folder}/base")


def _rows(spark, paths):
    return sorted(tuple(r) for r in L.labelled(
        spark, {"range": paths["range"], "round_robin": paths["round_robin"]}).collect())


def _feed_df(spark, rows=FEED):
    return spark.createDataFrame(feed_rows(rows), RATING_INSERTS_SCHEMA)


def _landing(spark, folder, chunks):
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        _feed_df(spark, chunk).coalesce(1).write.parquet(f"{folder}/tmp{i}")
        part = [f for f in os.listdir(f"{folder}/tmp{i}") if f.endswith(".parquet")][0]
        os.link(f"{folder}/tmp{i}/{part}", f"{folder}/feed-{i:03d}.parquet")
        time.sleep(0.05)
    return folder


def _expected(spark, folder):
    paths = _build(spark, folder)
    INS.apply_rating_inserts(spark, paths["range"], paths["round_robin"], _feed_df(spark),
                             paths["base"])
    return _rows(spark, paths)


def test_restart_after_stops_equals_one_run(spark, tmp_path):
    want = _expected(spark, str(tmp_path / "once"))
    paths = _build(spark, str(tmp_path / "again"))
    args = (spark, paths["range"], paths["round_robin"], _feed_df(spark), paths["base"])
    assert FR.apply_feed_resumable(*args, stop_after=1) == 1
    # A write cut short: files in a batch folder whose job never committed.
    broken = f"{L.batch_root(paths['round_robin'])}/batch=upto_99_cut"
    _feed_df(spark).write.parquet(broken)
    os.remove(f"{broken}/_SUCCESS")
    assert FR.apply_feed_resumable(*args, stop_after=1) == 1
    assert FR.apply_feed_resumable(*args) == 1
    assert FR.apply_feed_resumable(*args) == 0
    assert _rows(spark, paths) == want
    base = L.read_base(spark, paths["base"]).count()
    assert base == 20 + sum(1 for _, _, _, r in FEED if r is not None and 0 <= r <= 5)


def test_inserts_below_the_highest_stored_id_are_applied(spark, tmp_path):
    paths = _build(spark, str(tmp_path))
    rated = [(i, 200 + i, i, 1.0) for i in range(1, 11)]
    for rows in (rated[5:], rated):
        FR.apply_feed_resumable(spark, paths["range"], paths["round_robin"], _feed_df(spark, rows), paths["base"])
    for root in (paths["range"], paths["round_robin"]):
        assert L.read_layout(spark, root).count() == 30
    assert L.read_base(spark, paths["base"]).count() == 30


def test_a_write_without_marker_is_an_error(spark, tmp_path):
    paths = _build(spark, str(tmp_path))
    conf, key = spark.sparkContext._jsc.hadoopConfiguration(), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf.set(key, "false")
    try:
        with pytest.raises(RuntimeError, match="marker"):
            INS.range_insert(spark, paths["range"], _feed_df(spark))
    finally:
        conf.unset(key)


def test_stream_routing_in_small_batches_equals_one_run(spark, tmp_path):
    want = _expected(spark, str(tmp_path / "once"))
    paths = _build(spark, str(tmp_path / "stream"))
    landing = _landing(spark, str(tmp_path / "landing"), [FEED[:4], FEED[4:7], FEED[7:]])
    feed = feed_stream(spark, landing, max_files_per_trigger=1)
    for _ in range(2):
        RT.run_feed_routing(spark, feed, paths["range"], paths["round_robin"], paths["base"],
                            str(tmp_path / "quarantine"), str(tmp_path / "checkpoint"))
    assert _rows(spark, paths) == want


def test_stream_aggregates_equal_batch(spark, tmp_path):
    landing = _landing(spark, str(tmp_path / "landing"), [FEED[:5], FEED[5:]])
    hasagenre = spark.createDataFrame([(2, 1), (2, 1), (3, 2), (122, 1), (185, 2), (4, 1)],
                                      ANALYTICAL_SCHEMAS["hasagenre"])
    genres = spark.createDataFrame([(1, "Comedy"), (2, "Romance"), (3, "Comedy")],
                                   ANALYTICAL_SCHEMAS["genres"])
    got = AG.run_genre_means(spark, feed_stream(spark, landing, 1), hasagenre, genres,
                             str(tmp_path / "g"), str(tmp_path / "gc"))
    means = {r["name"]: r["rating"] for r in got.collect()}
    # Comedy: movies 2 (3.0, 3.0, 1.5), 4 (4.5) and 122 (0.0); Romance: movie 185 (5.0),
    # movie 3's only insert has no rating and movie 5's is out of range.
    assert means == {"Comedy": 12.0 / 5, "Romance": 5.0}
    movies = spark.createDataFrame([(2, "A"), (3, "A"), (4, None), (122, "B")],
                                   ANALYTICAL_SCHEMAS["movies"])
    counts = AG.run_title_counts(spark, feed_stream(spark, landing, 1), movies,
                                 str(tmp_path / "t"), str(tmp_path / "tc"))
    assert {r["title"]: r["countofratings"] for r in counts.collect()} == {"A": 3, None: 1, "B": 1}


def test_stream_merge_equals_batch_merge(spark, tmp_path):
    base = spark.createDataFrame([(100, 2, None, 1), (100, 2, None, 1), (101, 4, None, 1)],
                                 ANALYTICAL_SCHEMAS["ratings"])
    base = base.withColumn("rating", F.lit(2.0).cast("decimal(2,1)")).select(
        *ANALYTICAL_SCHEMAS["ratings"].fieldNames())
    resolved = D.resolve_rating_conflicts(base)
    valid, _ = D.split_inserts(_feed_df(spark))
    want = sorted(tuple(r) for r in D.merge_rating_inserts(resolved, valid).collect())
    landing = _landing(spark, str(tmp_path / "landing"), [FEED[:3], FEED[3:8], FEED[8:]])
    root = str(tmp_path / "table")
    M.init_table(root, resolved)
    for _ in range(2):
        M.run_merge(spark, feed_stream(spark, landing, 1), root, str(tmp_path / "q"),
                    str(tmp_path / "c"))
    assert sorted(tuple(r) for r in M.read_merged(spark, root).collect()) == want


def test_files_to_layouts_across_restarts(spark, tmp_path):
    lines = twenty_lines()
    first = [("a.dat", i + 1, l) for i, (_, _, l) in enumerate(lines[:12])]
    second = [("b.dat", i + 1, l) for i, (_, _, l) in enumerate(lines[12:])] + [
        ("b.dat", 99, "not a rating line")]
    want_dir = str(tmp_path / "want")
    write_lines(spark, want_dir, first + second)
    L.build_rating_layouts(spark, f"{want_dir}/rating_lines.parquet", f"{want_dir}/range",
                           f"{want_dir}/robin", 5)
    want = _rows(spark, {"range": f"{want_dir}/range", "round_robin": f"{want_dir}/robin"})
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    roots = {"range": str(tmp_path / "r"), "round_robin": str(tmp_path / "rr")}
    for i, rows in enumerate([first, second]):
        write_lines(spark, f"{landing}/f{i}", rows)
        RT.run_file_layouts(spark, lines_stream(spark, f"{landing}/f*/rating_lines.parquet"),
                            roots["range"], roots["round_robin"], str(tmp_path / "q"),
                            str(tmp_path / "c"))
    assert _rows(spark, roots) == want


def test_compaction_keeps_the_merged_table(spark, tmp_path):
    base = spark.createDataFrame([(100, 2, None, 1), (101, 4, None, 1)],
                                 ANALYTICAL_SCHEMAS["ratings"])
    base = base.withColumn("rating", F.lit(2.0).cast("decimal(2,1)")).select(
        *ANALYTICAL_SCHEMAS["ratings"].fieldNames())
    valid, _ = D.split_inserts(_feed_df(spark))
    want = sorted(tuple(r) for r in D.merge_rating_inserts(base, valid).collect())
    root = str(tmp_path / "table")
    M.init_table(root, base)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    chunks = [FEED[:3], FEED[3:8], FEED[8:]]
    for i, chunk in enumerate(chunks):
        # Files arrive one at a time; compact after the second.
        _feed_df(spark, chunk).coalesce(1).write.parquet(f"{landing}/f{i}")
        M.run_merge(spark, feed_stream(spark, f"{landing}/f*/*.parquet"), root,
                    str(tmp_path / "q"), str(tmp_path / "c"))
        if i == 1:
            assert M.compact(spark, root) == 1
            assert M.compact(spark, root) == 1
    assert sorted(tuple(r) for r in M.read_merged(spark, root).collect()) == want
    M.compact(spark, root)
    assert sorted(tuple(r) for r in M.read_merged(spark, root).collect()) == want


def test_stream_routing_keeps_late_ids_and_rereads_add_nothing(spark, tmp_path):
    paths = _build(spark, str(tmp_path))
    landing = _landing(spark, str(tmp_path / "feed"), [FEED[6:], FEED[:6]])
    before = L.read_layout(spark, paths["range"]).count()
    for checkpoint in ("first", "second"):
        RT.run_feed_routing(spark, feed_stream(spark, landing, 1), paths["range"],
                            paths["round_robin"], paths["base"], str(tmp_path / "q"),
                            str(tmp_path / checkpoint))
        valid = 9  # of the 11 made-up inserts, one has no rating and one a rating of 7.5
        for kind in ("range", "round_robin"):
            assert L.read_layout(spark, paths[kind]).count() == before + valid
        assert L.read_base(spark, paths["base"]).count() == before + valid


def test_aggregate_restarts_after_a_batch_that_did_not_commit(spark, tmp_path):
    landing = _landing(spark, str(tmp_path / "feed"), [FEED[:6], FEED[6:]])
    movies = spark.createDataFrame([(2, "Two"), (3, "Three"), (8, "Eight")],
                                   ANALYTICAL_SCHEMAS["movies"])
    checkpoint, out = str(tmp_path / "cp"), str(tmp_path / "out")
    want = {"Two": 3, "Three": 0, "Eight": 1}
    for _ in range(2):
        counts = AG.run_title_counts(spark, feed_stream(spark, landing, 1), movies, out, checkpoint)
        assert {r.title: r.countofratings for r in counts.collect()} == want
        last = max((f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()), key=int)
        for name in (last, f".{last}.crc"):  # as if the stream had stopped before its commit
            if os.path.exists(f"{checkpoint}/commits/{name}"):
                os.remove(f"{checkpoint}/commits/{name}")


def test_merge_keeps_the_batches_of_a_new_checkpoint(spark, tmp_path):
    root = str(tmp_path / "table")
    M.init_table(root, spark.createDataFrame([], ANALYTICAL_SCHEMAS["ratings"]))
    for name, rows in (("a", FEED[:1]), ("b", FEED[8:])):
        landing = _landing(spark, str(tmp_path / name), [rows])
        M.run_merge(spark, feed_stream(spark, landing, 1), root, str(tmp_path / "q"),
                    str(tmp_path / f"cp-{name}"))
    assert sorted(r.userid for r in M.read_merged(spark, root).collect()) == [100, 105, 106, 107]

"""The partitioning scenarios on the 20-line export, with their expected placements."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marquee.functions.buckets import range_bucket_of, range_bounds
from marquee.plans import inserts as INS
from marquee.plans import layouts as L
from marquee.plans import lookups as LK
from marquee.sources.tables import RATING_INSERTS_SCHEMA
from tests.fixtures import feed_rows, twenty_lines, write_lines

RANGE_PARTS = {0: {362, 364, 370}, 1: {355, 356, 589}, 2: {316, 329, 520},
               3: {231, 292, 377, 466, 586}, 4: {122, 185, 420, 480, 539, 588}}
ROBIN_PARTS = {0: {122, 329, 370, 520}, 1: {185, 355, 377, 539}, 2: {231, 356, 420, 586},
               3: {292, 362, 466, 588}, 4: {316, 364, 480, 589}}


@pytest.fixture
def built(spark, workdir):
    write_lines(spark, workdir, twenty_lines())
    return L.build_rating_layouts(spark, f"{workdir}/rating_lines.parquet", f"{workdir}/range",
                                  f"{workdir}/robin", 5, base_path=f"{workdir}/base")


def _placement(spark, root):
    rows = L.read_layout(spark, root).collect()
    out: dict[int, set] = {}
    for r in rows:
        out.setdefault(r["part"], set()).add(r["movieid"])
    return out


def test_range_placement(spark, built):
    assert _placement(spark, built["range"]) == RANGE_PARTS


def test_round_robin_placement(spark, built):
    assert _placement(spark, built["round_robin"]) == ROBIN_PARTS


def test_descriptors(spark, built):
    d = L.read_descriptor(spark, built["range"])
    assert (d["scheme"], d["n"], d["lower"], d["upper"]) == ("range", 5, 0.0, 5.0)
    assert L.read_descriptor(spark, built["round_robin"])["n"] == 5
    assert range_bounds(5) == [(0, 0.0, 1.0), (1, 1.0, 2.0), (2, 2.0, 3.0), (3, 3.0, 4.0),
                               (4, 4.0, 5.0)]


def test_existing_target_fails_unless_replaced(spark, built, workdir):
    with pytest.raises(Exception):
        L.build_rating_layouts(spark, f"{workdir}/rating_lines.parquet", built["range"],
                               f"{workdir}/robin2", 5, parsed_path=f"{workdir}/p2")
    L.build_rating_layouts(spark, f"{workdir}/rating_lines.parquet", built["range"],
                           built["round_robin"], 5, mode="replace", parsed_path=f"{workdir}/p3")
    assert L.read_layout(spark, built["range"]).count() == 20


def test_two_partitions_split_eight_and_twelve(spark, workdir):
    write_lines(spark, workdir, twenty_lines())
    L.build_rating_layouts(spark, f"{workdir}/rating_lines.parquet", f"{workdir}/r2",
                           f"{workdir}/rr2", 2)
    counts = dict(L.read_layout(spark, f"{workdir}/r2").groupBy("part").count().collect())
    assert counts == {0: 8, 1: 12}


@pytest.mark.parametrize("n", [0, -1, 2.5, True])
def test_invalid_partition_counts(n):
    with pytest.raises(ValueError):
        L.check_n(n)


def test_bucket_laws():
    for n in range(1, 31):
        parts = [range_bucket_of(v / 100, n) for v in range(0, 501)]
        assert parts == sorted(parts) and parts[0] == 0 and parts[-1] == n - 1
        for i in range(1, n):
            boundary = 5 * i / n
            if Fraction(str(boundary)) == Fraction(5 * i, n):
                assert range_bucket_of(boundary, n) == i - 1
            else:
                assert range_bucket_of(boundary, n) in (i - 1, i)


def test_bucket_column_matches_exact_rule(spark):
    values = [v / 100 for v in range(0, 501)] + [5 / 3, 10 / 3, 0.1, 0.2, 0.3]
    df = spark.createDataFrame([(v,) for v in values], "rating double")
    for n in (1, 3, 5, 7, 9, 11, 30):
        got = {r["rating"]: r["part"] for r in L.assign_range(df, n).collect()}
        assert got == {v: range_bucket_of(v, n) for v in values}


def _lookup(spark, built, lo, hi):
    return sorted(tuple(r) for r in LK.range_query(spark, built["range"], built["round_robin"],
                                                   lo, hi).collect())


def test_range_lookup_counts(spark, built):
    hits = _lookup(spark, built, 1.5, 3.5)
    assert len(hits) == 18
    range_parts = [h[0] for h in hits if h[0].startswith("Range")]
    assert [range_parts.count(f"RangeRatingsPart{i}") for i in range(5)] == [0, 3, 3, 3, 0]
    robin = [h[0] for h in hits if h[0].startswith("RoundRobin")]
    assert [robin.count(f"RoundRobinRatingsPart{i}") for i in range(5)] == [2, 2, 2, 1, 2]
    assert len(_lookup(spark, built, 1, 4)) == 24


def test_lookup_inside_one_partition(spark, built):
    hits = _lookup(spark, built, 1.2, 1.8)
    assert sorted(h[2] for h in hits) == [356, 356, 589, 589]


def test_point_lookups_and_text(spark, built, workdir):
    hits = LK.point_query(spark, built["range"], built["round_robin"], 4.5)
    LK.export_matches(hits, f"{workdir}/out")
    lines = sorted(r["line"] for r in LK.read_lines_back(spark, f"{workdir}/out").collect())
    assert lines == ["RangeRatingsPart4,1,185,4.5", "RoundRobinRatingsPart1,1,185,4.5"]
    two = LK.as_lines(LK.point_query(spark, built["range"], built["round_robin"], 2)).collect()
    assert sorted(r["line"] for r in two) == ["RangeRatingsPart1,1,355,2.0",
                                              "RoundRobinRatingsPart1,1,355,2.0"]


@pytest.mark.parametrize("lo,hi", [(3, 2), (-0.5, 1), (4, 5.5)])
def test_bad_lookup_bounds_raise(spark, built, lo, hi):
    with pytest.raises(ValueError):
        LK.range_query(spark, built["range"], built["round_robin"], lo, hi)


def test_range_lookup_reads_only_matching_partitions(spark, built):
    plan = LK.range_rows(spark, built["range"], 4.5, 4.5)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan and "(part#" in plan
    assert "part#" in plan and ">= 4" in plan and "<= 4" in plan


def _feed(spark, rows):
    return spark.createDataFrame(feed_rows(rows), RATING_INSERTS_SCHEMA)


def test_range_inserts(spark, built):
    routed = INS.range_insert(spark, built["range"], _feed(spark, [(1, 100, 2, 3.0),
                                                                    (2, 100, 2, 0.0),
                                                                    (3, 100, 9, None),
                                                                    (4, 100, 9, 7.0)]),
                              built["base"])
    assert sorted((r["insert_id"], r["part"]) for r in routed.collect()) == [(1, 2), (2, 0)]
    stored = L.read_layout(spark, built["range"]).where(F.col("userid") == 100).collect()
    assert sorted((r["rating"], r["part"]) for r in stored) == [(0.0, 0), (3.0, 2)]


def test_round_robin_inserts_advance(spark, built):
    for i, expected in [(1, 0), (2, 1), (3, 2)]:
        routed = INS.round_robin_insert(spark, built["round_robin"],
                                        _feed(spark, [(i, 100, 1, 3.0)]), built["base"])
        assert [r["part"] for r in routed.collect()] == [expected]
    assert L.read_layout(spark, built["round_robin"]).count() == 23


def test_descriptor_records_build_facts(spark, built):
    rr = L.read_descriptor(spark, built["round_robin"])
    assert (rr["built_rows"], rr["excluded_rows"], rr["next_part"]) == (20, 0, 0)
    assert L.read_descriptor(spark, built["range"])["next_part"] is None


def test_partition_export_counts_rows_left_out(spark, workdir):
    # Made-up export: the twenty lines plus two rated outside 0 to 5 and one junk line.
    extra = [("ratings.dat", 21, "1::900::5.5::1"), ("ratings.dat", 22, "1::901::-1::1"),
             ("ratings.dat", 23, "junk")]
    write_lines(spark, workdir, twenty_lines() + extra)
    counts = L.partition_export(spark, f"{workdir}/rating_lines.parquet", f"{workdir}/rr",
                                "round_robin", 3)
    assert counts == {"placed": 20, "excluded": 2}
    d = L.read_descriptor(spark, f"{workdir}/rr")
    assert (d["n"], d["next_part"], d["excluded_rows"]) == (3, 2, 2)


def test_lookup_against_base_spots_a_planted_row(spark, built):
    base = spark.read.schema("userid long, movieid long, rating double").parquet(built["base"])
    lookups = {"range": (1.5, 3.5), "point": (4.5, 4.5)}
    clean = {(r["lookup"], r["layout"]): (r["base_hits"], r["layout_hits"], r["same"]) for r in
             LK.lookup_against_base(spark, base, built["range"], built["round_robin"],
                                    lookups).collect()}
    assert clean == {("range", "range"): (9, 9, True), ("range", "round_robin"): (9, 9, True),
                     ("point", "range"): (1, 1, True), ("point", "round_robin"): (1, 1, True)}
    # A made-up stray copy of movie 185 written into the round-robin layout.
    stray = spark.createDataFrame([(1, 185, 4.5, 3)], "userid long, movieid long, rating double, "
                                                      "part int")
    INS.append_to_layout(stray, built["round_robin"])
    after = {(r["lookup"], r["layout"]): r["same"] for r in
             LK.lookup_against_base(spark, base, built["range"], built["round_robin"],
                                    lookups).collect()}
    assert after == {("range", "range"): True, ("range", "round_robin"): True,
                     ("point", "range"): True, ("point", "round_robin"): False}

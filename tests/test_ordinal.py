"""The distributed row number against a plain sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marquee.functions.ordinal import with_ordinal


def test_ordinal_matches_sorted_enumeration(spark):
    rnd = random.Random(7)
    # One hot file holds most lines, as a skewed export might.
    rows = [("hot.dat" if rnd.random() < 0.6 else f"f{rnd.randint(0, 9)}.dat", i, rnd.random())
            for i in range(5000)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, x double")
    got = with_ordinal(df, [F.col("file_name").asc(), F.col("line_no").asc()], "k", 7).collect()
    want = sorted(rows, key=lambda r: (r[0], r[1]))
    by_pos = sorted(got, key=lambda r: r["k"])
    assert [r["k"] for r in by_pos] == list(range(len(rows)))
    assert [(r["file_name"], r["line_no"]) for r in by_pos] == [(a, b) for a, b, _ in want]


def test_ordinal_of_empty_input(spark):
    df = spark.createDataFrame([], "a long")
    assert with_ordinal(df, [F.col("a").asc()], "k").count() == 0


def test_stored_sort_positions_follow_the_order(spark, tmp_path):
    from marquee.operators.relational import read_sorted, write_sorted
    rnd = random.Random(3)
    # A hot value held by most rows, nulls, and exact repeats.
    rows = [(rnd.choice([None, 1.0, 2.0, 4.0, 4.0, 4.0, 4.0, 5.0]), rnd.randint(0, 50), i % 7)
            for i in range(3000)]
    rows += rows[:100]
    df = spark.createDataFrame(rows, "r double, u long, t long")
    for parts, name in [(6, "a"), (1, "b")]:
        write_sorted(df, "r", str(tmp_path / name), parts)
        got = sorted(read_sorted(spark, str(tmp_path / name), df.schema, "r").collect(),
                     key=lambda x: x["position"])
        assert [x["position"] for x in got] == list(range(len(rows)))
        keyed = [((x["r"] is None, x["r"] or 0), x["u"], x["t"]) for x in got]
        assert keyed == sorted(keyed)
        def order(v):
            return (v[0] is None, v[0] or 0, v[1], v[2])
        assert sorted((tuple(x)[:3] for x in got), key=order) == sorted(rows, key=order)
    write_sorted(df.limit(0), "r", str(tmp_path / "empty"))
    assert read_sorted(spark, str(tmp_path / "empty"), df.schema, "r").count() == 0

"""Loading plain text exports: line numbers, placements and stored tables for any file split."""

from __future__ import annotations

import os

import pytest

from marquee.plans import layouts as L
from marquee.plans.text_load import ExportTargets, load_text_export
from tests.fixtures import twenty_lines
from tests.test_layout_scenarios import RANGE_PARTS, ROBIN_PARTS


@pytest.fixture(params=["40b", "1m"])
def split_size(spark, request):
    """Splits shorter than two lines, then whole files."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {name: spark.conf.get(name) for name in names}
    spark.conf.set(names[0], request.param)
    spark.conf.set(names[1], "1b")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _write(folder: str, files: dict[str, bytes]) -> str:
    os.makedirs(folder)
    for name, data in files.items():
        with open(f"{folder}/{name}", "wb") as out:
            out.write(data)
    return folder


def test_twenty_lines_land_in_their_partitions(spark, workdir, split_size):
    lines = [row[-1] for row in twenty_lines()]
    text = _write(f"{workdir}/text", {"ratings.dat": "".join(f"{x}\n" for x in lines).encode()})
    rows = load_text_export(spark, text, ExportTargets.under(f"{workdir}/out")).collect()
    assert sorted(r.line_no for r in rows) == list(range(1, 21))
    assert all(lines[r.line_no - 1].startswith(f"{r.userid}::{r.movieid}::") for r in rows)
    for column, expected in (("range_part", RANGE_PARTS), ("round_robin_part", ROBIN_PARTS)):
        assert {p: {r.movieid for r in rows if r[column] == p} for p in range(5)} == expected


def test_files_are_numbered_apart_and_dealt_in_turn(spark, workdir, split_size):
    # Made-up lines: a mark at the start, carriage returns, junk, an empty line, no last line feed.
    text = _write(f"{workdir}/text", {
        "b.dat": b"1::10::5::0\n1::11::0.5::0",
        "a 1.dat": b"\xef\xbb\xbf7::1::3::0\r\nnot a rating\n\n7::2::9::0\n7::3::4.5::0\r7::4::1::0\n7::5::1::0\n",
        "c.dat": b""})
    targets = ExportTargets.under(f"{workdir}/out")
    found = sorted(tuple(r) for r in load_text_export(spark, text, targets, n=2).select(
        "file_name", "line_no", "movieid", "range_part", "round_robin_part").collect())
    assert found == [("a 1.dat", 1, 1, 1, 0), ("a 1.dat", 6, 5, 0, 1), ("b.dat", 1, 10, 1, 0),
                     ("b.dat", 2, 11, 0, 1)]
    assert spark.read.parquet(targets.ratings).count() == 5
    bad = spark.read.parquet(targets.quarantine).select("file_name", "line_no", "reason").collect()
    assert sorted(tuple(r) for r in bad) == [("a 1.dat", n, "field_count") for n in (2, 3, 5)]
    assert [(r.line_no, r.rating) for r in spark.read.parquet(targets.rejects).collect()] == [(4, 9.0)]
    for root in (targets.range_layout, targets.round_robin_layout):
        described = L.read_descriptor(spark, root)
        assert (described["n"], described["built_rows"], described["excluded_rows"]) == (2, 4, 1)


def test_nothing_is_written_if_a_target_exists(spark, workdir):
    text = _write(f"{workdir}/text", {"x.dat": b"1::2::3::4\n"})
    targets = ExportTargets.under(f"{workdir}/out")
    os.makedirs(targets.rejects)
    with pytest.raises(FileExistsError):
        load_text_export(spark, text, targets)
    assert os.listdir(f"{workdir}/out") == ["rejects"]
    assert load_text_export(spark, text, targets, mode="replace").count() == 1
    assert load_text_export(spark, text, targets, mode="replace").count() == 1

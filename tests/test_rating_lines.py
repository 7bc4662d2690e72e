"""Parsing of export lines: what loads, what is quarantined."""

from __future__ import annotations

import pytest

from marquee.sources import rating_lines as RL
from marquee.sources.tables import RATING_LINES_SCHEMA

# Made-up export lines covering clean, padded and broken shapes.
CASES = [
    ("1::2::3::4", (1, 2, 3.0)),
    ("﻿1::2::3.5::4", (1, 2, 3.5)),
    ("1::2::4.5::4\r", (1, 2, 4.5)),
    (" 7 :: 8 :: 0.5 :: 9 ", (7, 8, 0.5)),
    ("\t7\t::\t8\t::\t5\t::\t9", (7, 8, 5.0)),
    ("1::2::-1::4", (1, 2, -1.0)),
    ("1::2::10::4", (1, 2, 10.0)),
    ("1::2::3::", (1, 2, 3.0)),
    ("1::2::3::4:", (1, 2, 3.0)),
    ("0001::2::3::4", (1, 2, 3.0)),
    ("9223372036854775807::2::3::4", (9223372036854775807, 2, 3.0)),
    ("", None),
    ("userid::movieid::rating::timestamp", None),
    ("#export truncated", None),
    ("1::2::3", None),
    ("1::2::3::4::5", None),
    ("1:2:3:4", None),
    ("1;2;3;4", None),
    ("1::::3::4", None),
    ("1::2::four::4", None),
    ("1::2::NaN::4", None),
    ("1::2::3.::4", None),
    ("1::2::.5::4", None),
    ("1::2::+3::4", None),
    ("-1::2::3::4", None),
    ("1::2::1e9::4", None),
    ("9223372036854775808::2::3::4", None),
    ("1 2::3::4::5", None),
    (" ﻿1::2::3::4", None),
    ("1::2 ::3::4", None),
]


def _lines(spark):
    rows = [("f.dat", i + 1, line) for i, (line, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, RATING_LINES_SCHEMA)


def test_each_line_is_loaded_or_quarantined(spark):
    lines = _lines(spark)
    loaded = {(r["userid"], r["movieid"], r["rating"]) for r in RL.load_ratings(lines).collect()}
    parsed = {r["line_no"]: r for r in RL.parse_lines(lines).collect()}
    for i, (line, want) in enumerate(CASES):
        row = parsed[i + 1]
        if want is None:
            assert row["reason"] is not None, line
        else:
            assert row["reason"] is None, line
            assert (row["userid"], row["movieid"], row["rating"]) == want, line
            assert want in loaded
    bad = RL.invalid_lines(lines).count()
    assert bad + RL.load_ratings(lines).count() == len(CASES)


def test_ingest_modes(spark, workdir):
    src = f"{workdir}/lines.parquet"
    _lines(spark).write.parquet(src)
    q = RL.ingest(spark, src, f"{workdir}/t", f"{workdir}/q", "create")
    assert q.count() == sum(1 for _, w in CASES if w is None)
    with pytest.raises(Exception):
        RL.ingest(spark, src, f"{workdir}/t", f"{workdir}/q", "create")
    RL.ingest(spark, src, f"{workdir}/t", f"{workdir}/q", "append")
    good = sum(1 for _, w in CASES if w is not None)
    assert RL.read_loaded(spark, f"{workdir}/t").count() == 2 * good
    RL.ingest(spark, src, f"{workdir}/t", f"{workdir}/q", "replace")
    assert RL.read_loaded(spark, f"{workdir}/t").count() == good


def test_raw_text_export_parses_like_the_table(spark, workdir):
    path = f"{workdir}/raw"
    import os
    os.makedirs(path)
    with open(f"{path}/ratings.dat", "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(line for line, _ in CASES if "\n" not in line and "\r" not in line))
    raw = RL.read_text_export(spark, path)
    assert {r["file_name"] for r in raw.collect()} == {"ratings.dat"}
    got = sorted(tuple(r) for r in RL.load_ratings(
        raw.withColumn("line_no", raw["line"].isNull().cast("long"))).collect())
    want = sorted(w for line, w in CASES if w is not None and "\r" not in line)
    assert got == want

"""Range and point lookups over both layouts, and their text export.

On the range layout the lookup adds a predicate on ``part`` computed from the
buckets of its two endpoints, so the scan reads only the partition folders
that can hold a match (a filter on the rating alone prunes nothing).  The
round-robin layout has no value order and is scanned with the rating filter
pushed into Parquet.  Each match is reported once per layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.buckets import partition_label, range_bucket_of, rating_text
from marquee.plans.layouts import read_descriptor, read_layout

LOOKUP_COLUMNS = ["partition_name", "userid", "movieid", "rating"]


def check_bounds(lo: float, hi: float, lower: float = 0, upper: float = 5) -> None:
    if lo is None or hi is None or lo > hi or lo < lower or hi > upper:
        raise ValueError(f"lookup bounds must satisfy {lower} <= lo <= hi <= {upper}, "
                         f"got lo={lo}, hi={hi}")


def range_rows(spark: SparkSession, root: str, lo: float, hi: float) -> DataFrame:
    """Matches in a range layout, reading only partitions that can hold them."""
    d = read_descriptor(spark, root)
    check_bounds(lo, hi, d["lower"], d["upper"])
    first = range_bucket_of(lo, d["n"], d["lower"], d["upper"])
    last = range_bucket_of(hi, d["n"], d["lower"], d["upper"])
    r = F.col("rating")
    return (read_layout(spark, root)
            .where(F.col("part").between(first, last))
            .where((r >= F.lit(lo)) & (r <= F.lit(hi)))
            .select(partition_label("range", F.col("part")).alias("partition_name"),
                    "userid", "movieid", "rating"))


def round_robin_rows(spark: SparkSession, root: str, lo: float, hi: float) -> DataFrame:
    """Matches in a round-robin layout; every partition can hold any value."""
    d = read_descriptor(spark, root)
    check_bounds(lo, hi, d["lower"], d["upper"])
    r = F.col("rating")
    return (read_layout(spark, root).where((r >= F.lit(lo)) & (r <= F.lit(hi)))
            .select(partition_label("round_robin", F.col("part")).alias("partition_name"),
                    "userid", "movieid", "rating"))


def range_query(spark: SparkSession, range_root: str, round_robin_root: str,
                lo: float, hi: float) -> DataFrame:
    """Rows with lo <= rating <= hi from both layouts, labelled by partition."""
    check_bounds(lo, hi)
    return range_rows(spark, range_root, lo, hi).unionByName(
        round_robin_rows(spark, round_robin_root, lo, hi))


def point_query(spark: SparkSession, range_root: str, round_robin_root: str,
                value: float) -> DataFrame:
    """Rows with rating = value from both layouts; one range partition is read."""
    return range_query(spark, range_root, round_robin_root, value, value)


def as_lines(hits: DataFrame) -> DataFrame:
    """One text line per hit: partition,userid,movieid,rating with one decimal."""
    return hits.select(F.concat_ws(
        ",", "partition_name", F.col("userid").cast("string"), F.col("movieid").cast("string"),
        rating_text(F.col("rating"))).alias("line"))


def export_matches(hits: DataFrame, path: str) -> None:
    """Write hits as header-less comma-separated lines, replacing earlier output."""
    as_lines(hits).write.mode("overwrite").text(path)


def read_lines_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def export_lookups(spark: SparkSession, range_root: str, round_robin_root: str,
                   range_bounds: tuple[float, float], point: float,
                   range_path: str, point_path: str) -> DataFrame:
    """Run the range and the point lookup, write each as text, return (lookup, line)."""
    lo, hi = range_bounds
    check_bounds(lo, hi)
    check_bounds(point, point)
    export_matches(range_query(spark, range_root, round_robin_root, lo, hi), range_path)
    export_matches(point_query(spark, range_root, round_robin_root, point), point_path)
    return (read_lines_back(spark, range_path).select(F.lit("range").alias("lookup"), "line")
            .unionByName(read_lines_back(spark, point_path)
                         .select(F.lit("point").alias("lookup"), "line")))


def lookup_against_base(spark: SparkSession, base: DataFrame, range_root: str,
                        round_robin_root: str, lookups: dict[str, tuple[float, float]]
                        ) -> DataFrame:
    """(lookup, layout, base_hits, layout_hits, same) for each lookup and layout.

    Each lookup is answered from the unpartitioned base rows and from each
    layout; ``same`` says the two answers are equal as multisets of rows.
    """
    from marquee.plans.audit import multiset_audit
    frames = []
    for name, (lo, hi) in lookups.items():
        check_bounds(lo, hi)
        r = F.col("rating")
        want = base.where((r >= F.lit(lo)) & (r <= F.lit(hi))).select("userid", "movieid", "rating")
        total = want.count()
        hits = {"range": range_rows(spark, range_root, lo, hi),
                "round_robin": round_robin_rows(spark, round_robin_root, lo, hi)}
        for layout, rows in hits.items():
            tagged = rows.select(F.lit(name).alias("lookup"), F.lit(layout).alias("layout"),
                                 "userid", "movieid", "rating")
            audited = multiset_audit(want, tagged, ["lookup", "layout"])
            keys = spark.createDataFrame([(name, layout)], "lookup string, layout string")
            frames.append(keys.join(audited, ["lookup", "layout"], "left").select(
                "lookup", "layout", F.lit(total).cast("bigint").alias("base_hits"),
                F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("layout_hits"),
                ((F.coalesce("matched", F.lit(0)) == F.lit(total))
                 & (F.coalesce("surplus", F.lit(0)) == 0)).alias("same")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

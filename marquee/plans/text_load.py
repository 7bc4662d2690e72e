"""Loading a plain text ratings export: ratings table, quarantine and both layouts."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.buckets import range_bucket
from marquee.functions.ordinal import with_ordinal
from marquee.plans import layouts as L
from marquee.sources import store
from marquee.sources.text_export import parse_text_export


@dataclass(frozen=True)
class ExportTargets:
    """Where a load stores its results; every folder must be new unless it replaces."""

    ratings: str  # all valid lines as (userid, movieid, rating)
    range_layout: str
    round_robin_layout: str
    placed: str  # every placed line with its partition in both layouts
    quarantine: str  # lines that do not parse, with the reason
    rejects: str  # valid lines left out of the layouts for their rating

    @classmethod
    def under(cls, root: str) -> ExportTargets:
        return cls(*[f"{root.rstrip('/')}/{name}" for name in (
            "ratings", "range", "round_robin", "placed", "quarantine", "rejects")])


def load_text_export(spark: SparkSession, text_path: str, targets: ExportTargets, n: int = 5,
                     lo: float = 0, hi: float = 5, mode: str = "create") -> DataFrame:
    """Load the ``userid::movieid::rating::timestamp`` text files under ``text_path``.

    Returns the placed lines: file_name, line_no, userid, movieid, rating, range_part and
    round_robin_part.  Round robin deals lines in file order, files by name as text, and
    continues from one file to the next.  With ``create`` nothing is written if any target
    exists; ``replace`` overwrites them.
    """
    L.check_n(n)
    L.check_targets(spark, list(vars(targets).values()), mode)
    parsed = parse_text_export(spark, text_path,
                               f"{targets.placed.rstrip('/')}.parsed-{uuid.uuid4().hex[:12]}")
    valid = parsed.where(F.col("reason").isNull())
    store.write_table(valid.select("userid", "movieid", "rating"), targets.ratings, mode)
    store.write_table(parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"), targets.quarantine, mode)
    fits = L.in_bounds(F.col("rating"), lo, hi)
    store.write_table(valid.where(~fits).select("file_name", "line_no", "line", "rating"),
                      targets.rejects, mode)
    kept = valid.where(fits).select("file_name", "line_no", "userid", "movieid", "rating")
    store.write_table(with_ordinal(kept, L.file_order(), "_k").select(
        "file_name", "line_no", "userid", "movieid", "rating",
        range_bucket(F.col("rating"), n, lo, hi).alias("range_part"),
        F.pmod("_k", F.lit(n)).cast("int").alias("round_robin_part")), targets.placed, mode)
    placed = spark.read.parquet(targets.placed)
    excluded = spark.read.parquet(targets.rejects).count()
    for scheme, root in (("range", targets.range_layout), ("round_robin", targets.round_robin_layout)):
        L.write_layout(placed.withColumn("part", F.col(f"{scheme}_part")), root, scheme, n, "rating",
                       lo, hi, mode, excluded)
    return placed

"""Routing new ratings into the base table and both layouts.

A valid insert has a non-null rating inside the layout's bounds; the rest are
quarantined before anything is written.  Range routing uses the same bucket
expression as the layout build.  Round-robin routing continues from the rows
already stored: the j-th valid insert, in insert_id order, goes to
(stored + j) mod n, so the next slot is always derived from the stored row
count and never kept in a counter that could go stale.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.buckets import range_bucket
from marquee.functions.ordinal import with_ordinal
from marquee.plans.layouts import in_bounds, read_descriptor, read_layout
from marquee.sources import store



def insert_order() -> list:
    """Feed order: insert_id ascending."""
    return [F.col("insert_id").asc()]


def split_valid(spark: SparkSession, root: str, inserts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) inserts for the layout at ``root``; invalid rows carry a reason."""
    d = read_descriptor(spark, root)
    ok = in_bounds(F.col("rating"), d["lower"], d["upper"])
    invalid = inserts.where(~ok).withColumn(
        "reason", F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .otherwise(F.lit("rating_out_of_range")))
    return inserts.where(ok), invalid


def range_targets(spark: SparkSession, root: str, valid: DataFrame) -> DataFrame:
    """Valid inserts plus ``part`` in the range layout at ``root``."""
    d = read_descriptor(spark, root)
    return valid.withColumn("part", range_bucket(F.col("rating"), d["n"], d["lower"], d["upper"]))


def round_robin_targets(spark: SparkSession, root: str, valid: DataFrame,
                        stored: int | None = None) -> DataFrame:
    """Valid inserts plus ``part`` = (stored rows + j) mod n in insert_id order."""
    d = read_descriptor(spark, root)
    if stored is None:
        stored = read_layout(spark, root).count()
    ranked = with_ordinal(valid, insert_order(), "_j")
    return ranked.withColumn(
        "part", F.pmod(F.col("_j") + F.lit(stored), F.lit(d["n"])).cast("int")).drop("_j")


def _batch_path(root: str) -> str:
    return f"{root}/_batches/batch=ins_{uuid.uuid4().hex[:12]}"


def append_to_layout(routed: DataFrame, root: str) -> None:
    """Append routed rows to the layout at ``root`` as one committed batch.

    The rows go to a batch folder of their own, partitioned by ``part``; the
    layout's readers see them only once the write job committed, so a stopped
    insert never leaves part of a batch visible.
    """
    store.write_committed(routed.select("userid", "movieid", "rating", "part"), _batch_path(root), ["part"])


def append_to_base(valid: DataFrame, base_path: str) -> None:
    """Append valid inserts to the base table as one committed batch."""
    store.write_committed(valid.select("userid", "movieid", "rating"), _batch_path(base_path))


def range_insert(spark: SparkSession, root: str, inserts: DataFrame,
                 base_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Append valid inserts to their range partitions (and the base table)."""
    valid, invalid = split_valid(spark, root, inserts)
    if quarantine_path:
        store.write_table(invalid, quarantine_path, "append")
    routed = range_targets(spark, root, valid)
    append_to_layout(routed, root)
    if base_path:
        append_to_base(valid, base_path)
    return routed


def round_robin_insert(spark: SparkSession, root: str, inserts: DataFrame,
                       base_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Append valid inserts to the next round-robin slots (and the base table)."""
    valid, invalid = split_valid(spark, root, inserts)
    if quarantine_path:
        store.write_table(invalid, quarantine_path, "append")
    routed = round_robin_targets(spark, root, valid)
    append_to_layout(routed, root)
    if base_path:
        append_to_base(valid, base_path)
    return routed


def apply_rating_inserts(spark: SparkSession, range_root: str, round_robin_root: str,
                         inserts: DataFrame, base_path: str | None = None,
                         quarantine_path: str | None = None) -> dict[str, DataFrame]:
    """Route one batch of inserts into the base table and both layouts.

    Returns the routed rows of each layout (valid inserts with their part).
    """
    valid, invalid = split_valid(spark, range_root, inserts)
    if quarantine_path:
        store.write_table(invalid, quarantine_path, "append")
    rng = range_targets(spark, range_root, valid)
    rr = round_robin_targets(spark, round_robin_root, valid)
    append_to_layout(rng, range_root)
    append_to_layout(rr, round_robin_root)
    if base_path:
        append_to_base(valid, base_path)
    return {"range": rng, "round_robin": rr}

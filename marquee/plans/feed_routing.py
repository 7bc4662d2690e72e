"""Resumable routing of the insert feed into the base table and both layouts.

Each target (range layout, round-robin layout, base table) receives the inserts it
lacks as one committed batch folder that keeps their insert_ids.  The committed folders
are the durable record of what was applied, and ids are compared one by one.  So a stop
between targets or in the middle of a write neither loses nor repeats an insert, late
ids are applied whenever they come, and a half-written folder is never read.
Round-robin slots derive from the stored row count, so the final layouts equal those of
one uninterrupted run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.plans import inserts as INS
from marquee.plans.layouts import batch_root, read_batches, read_layout
from marquee.sources import store

INSERT_ID_SCHEMA = T.StructType([T.StructField("insert_id", T.LongType())])


def write_batch(df: DataFrame, root: str, tag: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as one new batch folder of ``root``; it counts once committed."""
    path = f"{batch_root(root)}/batch={tag}_{uuid.uuid4().hex[:12]}"
    store.write_committed(df, path, partition_by)
    return path


def not_stored(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """The inserts of ``rows`` that no committed batch of a target holds."""
    done = read_batches(spark, root, INSERT_ID_SCHEMA)
    return rows if done is None else rows.join(done, "insert_id", "left_anti")


def route_batch(spark: SparkSession, targets: dict[str, str], valid: DataFrame,
                stop_after: int | None = None) -> int:
    """Apply valid inserts (any order) to every target that has not applied them yet.

    ``targets`` maps ``range``, ``round_robin`` and optionally ``base`` to paths.
    ``stop_after`` ends the run after that many targets were written (a planned stop).
    Returns how many were.
    """
    written = 0
    for kind, root in targets.items():
        rows = not_stored(spark, root, valid)
        if written == stop_after or rows.isEmpty():
            continue
        if kind == "base":
            write_batch(rows.select("userid", "movieid", "rating", "insert_id"), root, "feed")
        else:
            routed = (INS.range_targets(spark, root, rows) if kind == "range" else
                      INS.round_robin_targets(spark, root, rows, read_layout(spark, root).count()))
            write_batch(routed.select("userid", "movieid", "rating", "insert_id", "part"), root, "feed", ["part"])
        written += 1
    return written


def apply_feed_resumable(spark: SparkSession, range_root: str, round_robin_root: str,
                         feed: DataFrame, base_path: str | None = None,
                         quarantine_path: str | None = None, stop_after: int | None = None) -> int:
    """Apply the feed with one commit per target; see ``route_batch`` for the result.

    Run it again with the same arguments after any stop.
    """
    targets = {"range": range_root, "round_robin": round_robin_root}
    if base_path:
        targets["base"] = base_path
    valid, invalid = INS.split_valid(spark, range_root, feed)
    if quarantine_path:
        store.write_table(invalid, quarantine_path, "replace")
    return route_batch(spark, targets, valid, stop_after)

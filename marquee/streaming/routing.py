"""Streams that route the feed and export files into the stored layouts.

Progress is tracked twice: the query checkpoint records which input files were
read, and each target's committed batch folders record what it holds.  A
insert is known by its insert_id and an export line by its file and line number,
so rows may arrive in any order, a file may span batches, and a batch replayed
after a stop, or read again by a stream with a new checkpoint, adds no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.buckets import range_bucket
from marquee.functions.ordinal import with_ordinal
from marquee.plans import inserts as INS
from marquee.plans import layouts as L
from marquee.plans.feed_routing import route_batch, write_batch
from marquee.sources import store
from marquee.sources.rating_lines import parse_lines
from marquee.sources.tables import spread
from marquee.streaming.snapshots import publish
from marquee.streaming.sources import run_available

# What identifies an export line.
LINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                            T.StructField("line_no", T.LongType())])


def run_feed_routing(spark: SparkSession, feed: DataFrame, range_root: str,
                     round_robin_root: str, base_path: str | None, quarantine_root: str,
                     checkpoint: str) -> None:
    """Route every micro-batch of the feed into the base table and both layouts."""
    targets = {"range": range_root, "round_robin": round_robin_root}
    if base_path:
        targets["base"] = base_path

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        valid, invalid = INS.split_valid(session, range_root, batch)
        publish(invalid, quarantine_root, batch_id, checkpoint)
        route_batch(session, targets, valid)

    run_available(feed.writeStream.foreachBatch(apply), checkpoint)


def ensure_layout(spark: SparkSession, root: str, scheme: str, n: int,
                  lo: float = 0, hi: float = 5) -> None:
    """Create an empty layout (its descriptor) unless one exists."""
    if not store.exists(spark, f"{root}/_layout"):
        L.descriptor_frame(spark, scheme, n, "rating", lo, hi).coalesce(1).write.mode(
            "errorifexists").parquet(f"{root}/_layout")


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """Export lines already committed into a layout, by file and line number."""
    done = L.read_batches(spark, root, LINE_SCHEMA)
    return spark.createDataFrame([], LINE_SCHEMA) if done is None else done


def append_files(spark: SparkSession, kept: DataFrame, root: str) -> None:
    """Append the export lines not yet in the layout, in file order."""
    d = L.read_descriptor(spark, root)
    rows = kept.join(stored_lines(spark, root), LINE_SCHEMA.names, "left_anti")
    if rows.limit(1).count() == 0:
        return
    if d["scheme"] == "range":
        routed = rows.withColumn("part", range_bucket(F.col("rating"), d["n"], d["lower"], d["upper"]))
    else:
        stored = L.read_layout(spark, root).count()
        ranked = with_ordinal(rows, L.file_order(), "_k")
        routed = ranked.withColumn(
            "part", F.pmod(F.col("_k") + F.lit(stored), F.lit(d["n"])).cast("int"))
    write_batch(routed.select("userid", "movieid", "rating", *LINE_SCHEMA.names, "part"),
                root,
                "files", ["part"])


def run_file_layouts(spark: SparkSession, lines: DataFrame, range_root: str,
                     round_robin_root: str, quarantine_root: str, checkpoint: str,
                     n: int = 5, staging_root: str | None = None) -> None:
    """Grow both layouts as export files arrive; invalid lines are quarantined.

    Each micro-batch is parsed once into ``staging_root`` (next to the
    checkpoint by default) and every step reads the parsed lines from there.
    """
    L.check_n(n)
    ensure_layout(spark, range_root, "range", n)
    ensure_layout(spark, round_robin_root, "round_robin", n)
    staging = staging_root or f"{checkpoint.rstrip('/')}-staging"

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parsed = store.read_stored(session, write_batch(
            parse_lines(spread(batch)).select(*L.PARSED_SCHEMA.fieldNames()), staging,
            f"b{batch_id:012d}"), L.PARSED_SCHEMA)
        good = parsed.where(F.col("reason").isNull()).drop("reason")
        ok = L.in_bounds(F.col("rating"), 0, 5)
        kept, outside = good.where(ok), good.where(~ok)
        publish(parsed.where(F.col("reason").isNotNull())
                .select("file_name", "line_no", "line", "reason").unionByName(
            outside.select("file_name", "line_no", "line",
                           F.lit("rating_out_of_range").alias("reason"))),
            quarantine_root, batch_id, checkpoint)
        for root in (range_root, round_robin_root):
            append_files(session, kept, root)

    run_available(lines.writeStream.foreachBatch(apply), checkpoint)

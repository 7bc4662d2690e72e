"""The ratings table kept upserted from the feed, as a merge-on-read table.

The table folder holds ``base`` (the conflict-free ratings) and one committed
delta folder per micro-batch with that batch's valid inserts.  Reading folds
base and deltas with the upsert rule, so every batch commits by writing only
its own rows, a late insert loses to newer rows instead of being dropped, and
replaying a batch cannot change the result.

Compaction folds the deltas into a committed snapshot of the whole table,
tagged with the last micro-batch it includes; reads start from the newest
snapshot and apply only later deltas, so they stay one scan of the table plus
the recent batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.operators.dedupe import merge_rating_inserts, split_inserts
from marquee.plans.feed_routing import write_batch
from marquee.plans.layouts import read_batches
from marquee.sources import store
from marquee.sources.tables import ANALYTICAL_SCHEMAS, RATING_INSERTS_SCHEMA
from marquee.streaming.snapshots import batch_ids, batch_tag, latest, publish
from marquee.streaming.sources import run_available

DELTA_SCHEMA = T.StructType([f for f in RATING_INSERTS_SCHEMA.fields if f.name != "arrived_at"])


def init_table(table_root: str, resolved: DataFrame) -> None:
    """Store the conflict-free starting table unless it was stored before."""
    spark = resolved.sparkSession
    if not store.committed(spark, f"{table_root}/base"):
        store.write_table(resolved, f"{table_root}/base", "create")


def _snapshots(table_root: str) -> str:
    return f"{table_root}/compacted"


def read_merged(spark: SparkSession, table_root: str) -> DataFrame:
    """The current table: the newest snapshot (or base) with later deltas upserted."""
    schema = ANALYTICAL_SCHEMAS["ratings"]
    snaps = batch_ids(spark, _snapshots(table_root))
    folded = max(snaps) if snaps else -1
    if snaps:
        base = latest(spark, _snapshots(table_root), schema)
    else:
        base = store.read_stored(spark, f"{table_root}/base", schema)
    later = [name for i, name in batch_ids(spark, table_root).items() if i > folded]
    deltas = read_batches(spark, table_root, DELTA_SCHEMA, sorted(later))
    if deltas is None:
        return base
    return merge_rating_inserts(base, deltas)


def compact(spark: SparkSession, table_root: str) -> int | None:
    """Fold every committed delta into a new snapshot; returns the last batch folded.

    Deltas stay in place (nothing is deleted); reads simply stop applying them.
    """
    ids = batch_ids(spark, table_root)
    if not ids:
        return None
    last = max(ids)
    if last not in batch_ids(spark, _snapshots(table_root)):
        write_batch(read_merged(spark, table_root), _snapshots(table_root), batch_tag(last))
    return last


def run_merge(spark: SparkSession, feed: DataFrame, table_root: str, quarantine_root: str,
              checkpoint: str) -> None:
    """Commit each micro-batch's valid inserts as a delta of the table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        valid, invalid = split_inserts(batch)
        publish(invalid, quarantine_root, batch_id, checkpoint)
        publish(valid.select(*DELTA_SCHEMA.fieldNames()), table_root, batch_id, checkpoint)

    run_available(feed.writeStream.foreachBatch(apply), checkpoint)

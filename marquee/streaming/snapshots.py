"""Result tables published as one committed snapshot per micro-batch.

Each micro-batch writes its full result to
``<root>/_batches/batch=b<number>_<stream>-<batch>_<unique>``; readers take the
committed snapshot with the highest number.  Numbers follow the order of commits.
A replayed micro-batch is known by its stream and batch, so it is not stored
again, while a stream with a new checkpoint adds its batches behind those present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.plans.feed_routing import write_batch
from marquee.plans.layouts import batch_root, committed_batches
from marquee.streaming.sources import stream_identity


def batch_tag(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def batch_ids(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed micro-batch ids of a table and one folder name for each."""
    out: dict[int, str] = {}
    for name in committed_batches(spark, root):
        tag = name[len("batch="):].split("_")[0]
        if tag.startswith("b") and tag[1:].isdigit():
            out.setdefault(int(tag[1:]), name)
    return out


def publish(df: DataFrame, root: str, batch_id: int, checkpoint: str) -> None:
    """Store the output of one micro-batch of the stream that owns ``checkpoint``.

    A batch that already committed is still computed, because a stateful stream
    commits its state only when its rows are read.
    """
    spark = df.sparkSession
    key = f"{stream_identity(spark, checkpoint)}-{batch_id}"
    stored = batch_ids(spark, root)
    if any(f"_{key}_" in name for name in stored.values()):
        df.write.format("noop").mode("overwrite").save()
    else:
        write_batch(df, root, f"{batch_tag(max(stored, default=-1) + 1)}_{key}")


def latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot (empty before the first batch)."""
    ids = batch_ids(spark, root)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{batch_root(root)}/{ids[max(ids)]}")

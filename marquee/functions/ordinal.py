"""A global 0-based row number in a total order, computed without one big task.

``row_number()`` with no partitioning moves every row to a single task.
Instead the rows are range-partitioned and sorted on the order, and that sorted
result is checkpointed to the shared checkpoint folder so that every later pass
sees the same partitions.  Rows are counted per partition (at most P rows,
where P is the number of range partitions), a running sum over that small table
gives each partition's offset, and each row adds its index within its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir

# Bits of monotonically_increasing_id() that hold the record number in a partition.
RECORD_BITS = 33


def sorted_checkpoint(df: DataFrame, order: list[Column],
                      partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, checkpointed reliably.

    Without ``partitions`` the range count follows ``spark.sql.shuffle.partitions``
    and adaptive execution may merge neighbouring ranges to its advisory size;
    merged ranges stay contiguous, so the order across partitions holds.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(partitions, *order) if partitions else \
        df.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order).checkpoint(eager=True)


def with_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal",
                 partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: the row's 0-based position in ``order``.

    ``order`` must be total apart from identical rows.  The result keeps the
    sorted partitioning, so writing it yields files in order.
    """
    cols = df.columns
    tagged = sorted_checkpoint(df, order, partitions).select(
        *cols, F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), RECORD_BITS)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_off") + local).alias(name))

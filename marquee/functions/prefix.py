"""Running totals in a global value order, without moving all rows to one task.

Rows are cut into value buckets at approximate quantiles (the driver receives
only the bucket boundaries), each bucket's totals are summed (one row per
bucket), bucket offsets come from a running sum over that small table, and a
window inside each bucket adds the rows before it.  Inputs should hold one row
per distinct value so that no bucket can grow past its quantile share.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def running_totals(df: DataFrame, value_col: str, tie_col: str, sum_cols: list[str],
                   buckets: int = DEFAULT_BUCKETS, prefix: str = "cum_") -> DataFrame:
    """Add ``prefix + c`` = sum of ``c`` over rows at or before each row.

    Order is (``value_col``, ``tie_col``) ascending; ``value_col`` is a non-null
    double.  The offsets table has at most ``buckets`` rows, so broadcasting it
    is bounded by a parameter, not by the data.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted({q for q in df.approxQuantile(value_col, probs, 0.001)})
    splits = [float("-inf")] + cuts + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=value_col,
                          outputCol="_bucket").transform(df)
    totals = bucketed.groupBy("_bucket").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                     for c in sum_cols])
    upto = (Window.partitionBy("_bucket").orderBy(value_col, tie_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = bucketed.join(F.broadcast(offsets), "_bucket")
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{c}") + F.sum(c).over(upto)).alias(prefix + c) for c in sum_cols])

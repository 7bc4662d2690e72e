"""Planning boundaries that even out a skewed range layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.prefix import running_totals
from marquee.plans import layouts as L


def plan_boundaries(rows: DataFrame, n: int, lo: float = 0, hi: float = 5,
                    column: str = "rating") -> DataFrame:
    """(part, lower, upper, rows) of at most ``n`` ranges cut at exact quantiles of ``column``.

    Cut i is the lowest value that at least i / n of the rows do not exceed.  A value is
    never split, so one that takes several cuts gives one boundary and fewer ranges.
    All values lie in [lo, hi].
    """
    L.check_n(n)
    total = rows.count()
    ends = rows.sparkSession.range(1).select(
        F.lit(float(hi)).alias("upper"), F.lit(total).cast("long").alias("upto"))
    if total:
        counts = rows.groupBy(F.col(column).cast("double").alias("upper")).agg(
            F.count(F.lit(1)).alias("n")).withColumn("tie", F.lit(0))
        upto = running_totals(counts, "upper", "tie", ["n"], prefix="upto_")
        # A value is a cut if the running count passes a multiple of total / n on it.
        passed = lambda rows_upto: F.expr(f"least(({rows_upto}) * {n} div {total}, {n - 1})")
        cut = passed("upto_n") > passed("upto_n - n")
        ends = ends.union(upto.where(cut & (F.col("upper") < hi)).select("upper", F.col("upto_n")))
    # At most n rows are left, so one task orders them.
    order = Window.orderBy("upper")
    return ends.select(
        (F.row_number().over(order) - 1).alias("part"),
        F.lag("upper", 1, float(lo)).over(order).alias("lower"), "upper",
        (F.col("upto") - F.lag("upto", 1, 0).over(order)).alias("rows"))


def rebalance_plan(spark: SparkSession, range_root: str, n: int | None = None) -> DataFrame:
    """``plan_boundaries`` for a stored range layout, which stays as it is."""
    layout = L.read_descriptor(spark, range_root)
    return plan_boundaries(L.read_layout(spark, range_root), n or layout["n"], layout["lower"],
                           layout["upper"], layout["column"])

"""Generic equi-join, total sort and key profiling of arbitrary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.joins import bounded_broadcast
from marquee.functions.ordinal import with_ordinal

# Largest per-file offsets table shipped to every task when numbering a sorted table.
MAX_BROADCAST_FILES = 1_000_000


def suffixed_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  suffix: str = "1") -> DataFrame:
    """Inner equi-join: all left columns, then all right columns renamed with ``suffix``.

    Keys must compare as numbers; NULL keys never match and repeated keys
    multiply.  Spark picks the strategy from measured sizes: a broadcast when
    one side is small, otherwise a sort-merge join whose skewed partitions
    adaptive execution splits.
    """
    renamed = [c + suffix for c in right.columns]
    clash = sorted(set(renamed) & set(left.columns))
    if clash:
        raise ValueError(f"suffixed right columns clash with left columns: {clash}")
    r = right.toDF(*renamed)
    return left.join(r, left[left_key] == r[right_key + suffix], "inner").select(
        *[left[c] for c in left.columns], *[r[c] for c in renamed])


def sort_table(df: DataFrame, key: str, position: str | None = None,
               drop_nulls: bool = False) -> DataFrame:
    """Rows of ``df`` ascending on ``key`` with NULL keys last.

    The remaining columns break ties so that the order is total apart from
    identical rows and a range partitioning on it splits even a hot key.  With
    ``position`` set, each row also gets its 0-based place in that order.
    """
    data = df.where(F.col(key).isNotNull()) if drop_nulls else df
    order = sort_order(df, key)
    if position is None:
        return data.orderBy(*order)
    return with_ordinal(data, order, position)


def sort_order(df: DataFrame, key: str) -> list:
    """Ascending on ``key`` with nulls last, the other columns breaking ties."""
    return [F.col(key).asc_nulls_last()] + [F.col(c).asc_nulls_last()
                                           for c in df.columns if c != key]


def write_sorted(df: DataFrame, key: str, path: str, partitions: int | None = None,
                 drop_nulls: bool = False) -> None:
    """Store ``df`` sorted on ``key`` (nulls last): range-partitioned, each file in order.

    The tie-breaking columns make the order total apart from identical rows, so
    the range partitioning splits even a value held by many rows.
    """
    data = df.where(F.col(key).isNotNull()) if drop_nulls else df
    order = sort_order(df, key)
    ranged = data.repartitionByRange(partitions, *order) if partitions else \
        data.repartitionByRange(*order)
    ranged.sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)


def read_sorted(spark, path: str, schema, key: str, position: str = "position") -> DataFrame:
    """A table stored by ``write_sorted``, with each row's 0-based place in the order.

    Files are ordered by their first row (then by name, which follows write
    order), counted (one row per file), and a running sum over that small table
    gives each file's offset; a row adds its index within its file.
    """
    df = spark.read.schema(schema).parquet(path)
    tagged = df.select("*", F.col("_metadata.file_name").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    cols = [c for c in schema.fieldNames() if c != key]
    first_key = F.struct(*[x for c in [key] + cols
                           for x in (F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c))])
    files = tagged.groupBy("_file").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.when(F.col("_row") == 0, first_key)).alias("_first"))
    before = Window.orderBy("_first", "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                           .alias("_off"))
    # One row per file: bounded by the range partitions written, and checked.
    return tagged.join(bounded_broadcast(offsets, MAX_BROADCAST_FILES), "_file").select(
        *schema.fieldNames(), (F.col("_off") + F.col("_row")).alias(position))


def key_bounds(columns: list[DataFrame], n: int = 5) -> DataFrame:
    """One row (min_value, max_value, step) over the first column of each frame.

    Nulls are ignored; ``step`` is the equal-width width (max - min) / n, and
    all three are null when no value is present.
    """
    if n < 1:
        raise ValueError("n must be a positive integer")
    parts = [c.select(F.col(c.columns[0]).alias("v")) for c in columns]
    bounds = [p.agg(F.min("v").alias("lo"), F.max("v").alias("hi")) for p in parts]
    both = bounds[0]
    for b in bounds[1:]:
        both = both.unionByName(b)
    return both.agg(F.min("lo").alias("min_value"), F.max("hi").alias("max_value")).select(
        "min_value", "max_value",
        ((F.col("max_value") - F.col("min_value")).cast("double") / F.lit(float(n))).alias("step"))

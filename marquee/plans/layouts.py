"""Range and round-robin layouts of ratings, stored as partitioned Parquet.

A layout is a Parquet folder partitioned by ``part`` plus a ``_layout``
sub-folder holding its one-row descriptor (scheme, n, column, lower, upper).
Spark's file listing skips names starting with ``_``, so reading the folder
returns only data rows.  The descriptor defines n: a partition without rows is
valid and simply has no folder.

Writes never repartition by ``part``: every task writes its own rows into the
partition folders it holds, so a partition holding a large share of the rows is
still written by many tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.buckets import range_bucket
from marquee.functions.ordinal import with_ordinal
from marquee.sources import store
from marquee.sources.tables import LOADED_RATINGS_SCHEMA
from marquee.sources.rating_lines import PARSED_SCHEMA as RL_PARSED_SCHEMA
from marquee.sources.rating_lines import parse_lines, parse_to

LAYOUT_SCHEMA = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("movieid", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("part", T.IntegerType()),
])

DESCRIPTOR_SCHEMA = T.StructType([
    T.StructField("scheme", T.StringType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("column", T.StringType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    # Facts of the build: rows placed, rows left out for their value, and for a
    # round-robin layout the slot after the build.  Inserts recount stored rows.
    T.StructField("built_rows", T.LongType()),
    T.StructField("excluded_rows", T.LongType()),
    T.StructField("next_part", T.IntegerType()),
])

SCHEMES = ("range", "round_robin")


def file_order() -> list[Column]:
    """Export order: file name as text, then line number."""
    return [F.col("file_name").asc(), F.col("line_no").asc()]


def check_n(n: int) -> None:
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"the number of partitions must be a positive integer, not {n!r}")


def check_targets(spark: SparkSession, paths: list[str], mode: str) -> None:
    """Raise before anything is written if ``mode`` is ``create`` and a target exists."""
    store.save_mode(mode)
    taken = [path for path in paths if store.exists(spark, path)] if mode == "create" else []
    if taken:
        raise FileExistsError(f"already exists: {', '.join(taken)}")


def in_bounds(c: Column, lo: float, hi: float) -> Column:
    return c.isNotNull() & (c >= F.lit(lo)) & (c <= F.lit(hi))


def assign_range(rows: DataFrame, n: int, lo: float = 0, hi: float = 5,
                 column: str = "rating") -> DataFrame:
    """Rows plus ``part``: the right-closed equal-width range holding ``column``."""
    check_n(n)
    return rows.withColumn("part", range_bucket(F.col(column), n, lo, hi))


def assign_round_robin(rows: DataFrame, n: int, order: list[Column] | None = None,
                       start: int = 0) -> DataFrame:
    """Rows plus ``part`` = (start + k) mod n for the k-th row in ``order``."""
    check_n(n)
    ranked = with_ordinal(rows, order or file_order(), "_k")
    return ranked.withColumn(
        "part", F.pmod(F.col("_k") + F.lit(start), F.lit(n)).cast("int")).drop("_k")


def descriptor_frame(spark: SparkSession, scheme: str, n: int, column: str = "rating",
                     lo: float = 0, hi: float = 5, built_rows: int = 0,
                     excluded_rows: int | None = None) -> DataFrame:
    next_part = built_rows % n if scheme == "round_robin" else None
    return spark.createDataFrame(
        [(scheme, n, column, float(lo), float(hi), built_rows, excluded_rows, next_part)],
        DESCRIPTOR_SCHEMA)


def write_layout(rows: DataFrame, root: str, scheme: str, n: int, column: str = "rating",
                 lo: float = 0, hi: float = 5, mode: str = "create",
                 excluded_rows: int | None = None) -> None:
    """Store rows (with ``part``) as a layout at ``root`` with its descriptor.

    ``create`` fails if ``root`` exists; ``replace`` overwrites it.  The
    descriptor records the rows stored and, when given, the rows left out.
    """
    if scheme not in SCHEMES:
        raise ValueError(f"unknown scheme {scheme!r}")
    if mode not in ("create", "replace"):
        raise ValueError("a layout is written with mode 'create' or 'replace'")
    spark = rows.sparkSession
    (rows.select(*LAYOUT_SCHEMA.fieldNames())
     .write.mode(store.save_mode(mode)).partitionBy("part").parquet(root))
    built = spark.read.schema(LAYOUT_SCHEMA).parquet(root).count()
    descriptor_frame(spark, scheme, n, column, lo, hi, built, excluded_rows).coalesce(1).write.mode(
        "errorifexists").parquet(f"{root}/_layout")


def read_descriptor(spark: SparkSession, root: str) -> dict:
    """The layout's descriptor as a dict (one tiny row)."""
    row = spark.read.schema(DESCRIPTOR_SCHEMA).parquet(f"{root}/_layout").first()
    if row is None:
        raise FileNotFoundError(f"no layout descriptor under {root}")
    return row.asDict()


def read_layout(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row of a layout: the base write and its committed batches."""
    base = spark.read.schema(LAYOUT_SCHEMA).parquet(root)
    extra = read_batches(spark, root, LAYOUT_SCHEMA)
    return base if extra is None else base.unionByName(extra)


# Batches that must appear all at once are written to their own folder
# ``<root>/_batches/batch=<tag>`` and count only once their Spark job committed
# (wrote ``_SUCCESS``).  A folder left half-written by a stopped job is never read.
def batch_root(root: str) -> str:
    return f"{root}/_batches"


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Names (``batch=<tag>``) of the committed batch folders of a table."""
    broot = batch_root(root)
    return [name for name in store.list_children(spark, broot)
            if name.startswith("batch=") and store.committed(spark, f"{broot}/{name}")]


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 names: list[str] | None = None) -> DataFrame | None:
    """Rows of committed batches of a table in one scan, or None if there are none.

    ``names`` restricts the read to some committed batch folders.
    """
    names = committed_batches(spark, root) if names is None else names
    if not names:
        return None
    broot = batch_root(root)
    return (spark.read.schema(schema).option("basePath", broot)
            .parquet(*[f"{broot}/{n}" for n in names]).select(*schema.fieldNames()))


def read_base(spark: SparkSession, base_path: str) -> DataFrame:
    """The base ratings table with its committed insert batches."""
    base = store.read_stored(spark, base_path, LOADED_RATINGS_SCHEMA)
    extra = read_batches(spark, base_path, LOADED_RATINGS_SCHEMA)
    return base if extra is None else base.unionByName(extra)


def labelled(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """(layout, part, userid, movieid, rating) over several layouts."""
    frames = [read_layout(spark, path).select(F.lit(name).alias("layout"), "part", "userid",
                                              "movieid", "rating")
              for name, path in roots.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


PARSED_SCHEMA = RL_PARSED_SCHEMA


def parse_once(spark: SparkSession, input_path: str, parsed_path: str) -> DataFrame:
    """Parse every export line once into a stored table; see ``rating_lines.parse_to``."""
    return parse_to(spark, input_path, parsed_path)


def partition_export(spark: SparkSession, input_path: str, root: str, scheme: str, n: int = 5,
                     mode: str = "create", lo: float = 0, hi: float = 5,
                     parsed_path: str | None = None) -> dict[str, int]:
    """Build one layout (range or round robin) of an export; return row counts.

    Returns ``placed`` (rows stored) and ``excluded`` (valid lines rated
    outside [lo, hi]); both are also recorded in the layout's descriptor.
    """
    check_n(n)
    check_targets(spark, [root], mode)
    parsed = parse_once(spark, input_path, parsed_path or f"{root.rstrip('/')}.parsed"
                        ).where(F.col("reason").isNull()).drop("reason")
    ok = in_bounds(F.col("rating"), lo, hi)
    # The raw line is kept with the rejects only, so no sort or layout carries it.
    kept, outside = parsed.where(ok).drop("line"), parsed.where(~ok)
    excluded = outside.count()
    placed = assign_range(kept, n, lo, hi) if scheme == "range" else assign_round_robin(kept, n)
    write_layout(placed, root, scheme, n, "rating", lo, hi, mode, excluded)
    return {"placed": read_descriptor(spark, root)["built_rows"], "excluded": excluded}


def build_rating_layouts(spark: SparkSession, input_path: str, range_root: str,
                         round_robin_root: str, n: int = 5, base_path: str | None = None,
                         rejects_path: str | None = None, mode: str = "create",
                         lo: float = 0, hi: float = 5, parsed_path: str | None = None
                         ) -> dict[str, str]:
    """Build the range and round-robin layouts of an export's placeable ratings.

    Lines that parse but are rated outside [lo, hi] go to ``rejects_path``; the
    placed rows themselves are stored as the base table at ``base_path``.  The
    parsed lines are kept at ``parsed_path`` (next to the range layout by
    default) so every step reads them instead of parsing again.
    """
    check_n(n)
    check_targets(spark, [p for p in (range_root, round_robin_root, base_path) if p], mode)
    parsed = parse_once(spark, input_path, parsed_path or f"{range_root.rstrip('/')}.parsed"
                        ).where(F.col("reason").isNull()).drop("reason")
    ok = in_bounds(F.col("rating"), lo, hi)
    # The raw line is kept with the rejects only, so no sort or layout carries it.
    kept, outside = parsed.where(ok).drop("line"), parsed.where(~ok)
    excluded = outside.count()
    write_layout(assign_range(kept, n, lo, hi), range_root, "range", n, "rating", lo, hi, mode,
                 excluded)
    write_layout(assign_round_robin(kept, n), round_robin_root, "round_robin", n,
                 "rating", lo, hi, mode, excluded)
    paths = {"range": range_root, "round_robin": round_robin_root}
    if base_path:
        store.write_table(kept.select("userid", "movieid", "rating"), base_path,
                          "replace" if mode == "replace" else "create")
        paths["base"] = base_path
    if rejects_path:
        store.write_table(outside.select("file_name", "line_no", "line", "rating"),
                          rejects_path, "replace")
        paths["rejects"] = rejects_path
    return paths

"""Audits of stored layouts against the rows they were built from.

Rows are compared as multisets on (userid, movieid, rating): both sides are
counted per distinct row (map-side combined), and a lost row and a doubled row
show up separately, as a deficit and a surplus, instead of cancelling out in a
total count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.buckets import range_bucket
from marquee.session import ensure_checkpoint_dir

ROW = ["userid", "movieid", "rating"]


def row_counts(rows: DataFrame, groups: list[str] | None = None, name: str = "c") -> DataFrame:
    g = (groups or []) + ROW
    return rows.groupBy(*g).agg(F.count(F.lit(1)).alias(name))


def multiset_audit(source: DataFrame, layout: DataFrame, groups: list[str]) -> DataFrame:
    """Per group of ``layout``: matched (rows also in source) and surplus counts.

    ``source`` is the input the layout must reproduce; ``layout`` carries the
    ``groups`` columns (such as layout and n) that name one stored layout.
    """
    want = row_counts(source, name="kc")
    have = row_counts(layout, groups, name="lc")
    kc = F.coalesce(F.col("kc"), F.lit(0))
    return (have.join(want, ROW, "left")
            .groupBy(*groups)
            .agg(F.sum(F.least(F.col("lc"), kc)).alias("matched"),
                 F.sum(F.greatest(F.col("lc") - kc, F.lit(0))).alias("surplus"),
                 F.sum("lc").alias("stored_rows")))


def audit_flags(audited: DataFrame, source_rows: int) -> list[Column]:
    complete = F.coalesce(F.col("matched"), F.lit(0)) == F.lit(source_rows)
    disjoint = F.coalesce(F.col("surplus"), F.lit(0)) == 0
    return [complete.alias("complete"), disjoint.alias("disjoint"),
            (complete & disjoint).alias("reconstructs")]


def verify_partitions(spark: SparkSession, source: DataFrame,
                      layouts: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """(layout, partitions, complete, disjoint, reconstructs, stored_rows) per layout.

    ``layouts`` maps a name to (stored rows, partition count from its descriptor).
    """
    total = source.count()
    frames = []
    for name, (rows, n) in layouts.items():
        names = spark.createDataFrame([(name, n)], "layout string, partitions int")
        audited = multiset_audit(source, rows.withColumn("layout", F.lit(name)), ["layout"])
        frames.append(names.join(audited, "layout", "left").select(
            "layout", "partitions", *audit_flags(audited, total),
            F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def partition_grid(spark: SparkSession, layouts: list[str], counts: list[int]) -> DataFrame:
    """(layout, n, part) for every partition of every listed layout and n."""
    rows = [(lay, n) for lay in layouts for n in counts]
    return (spark.createDataFrame(rows, "layout string, n int")
            .select("layout", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("part")))


def partition_counts(spark: SparkSession, expected: DataFrame, actual: DataFrame,
                     layouts: list[str], n: int) -> DataFrame:
    """(layout, part, expected, actual) for every partition, empty ones as 0.

    ``expected`` and ``actual`` hold (layout, part) rows, one per row placed.
    """
    grid = partition_grid(spark, layouts, [n]).drop("n")
    exp = expected.groupBy("layout", "part").agg(F.count(F.lit(1)).alias("expected"))
    act = actual.groupBy("layout", "part").agg(F.count(F.lit(1)).alias("actual"))
    return (grid.join(exp, ["layout", "part"], "left").join(act, ["layout", "part"], "left")
            .select("layout", F.col("part").cast("int").alias("part"),
                    F.coalesce("expected", F.lit(0)).alias("expected"),
                    F.coalesce("actual", F.lit(0)).alias("actual")))


def round_robin_expected(spark: SparkSession, rows: int, n: int) -> DataFrame:
    """(part, expected) for dealing ``rows`` rows to n partitions from slot 0."""
    return spark.range(n).select(
        F.col("id").cast("int").alias("part"),
        (F.lit(rows // n) + F.when(F.col("id") < rows % n, 1).otherwise(0)).cast("bigint")
        .alias("expected"))


def sweep_assignments(ranked: DataFrame, counts: list[int], lo: float = 0,
                      hi: float = 5) -> DataFrame:
    """(layout, n, part, userid, movieid, rating) for every n, both schemes.

    ``ranked`` holds the source rows with ``_k``, their 0-based file-order
    position, so the round-robin slot for any n is ``_k mod n``.
    """
    ns = F.explode(F.array(*[F.lit(n) for n in counts])).alias("n")
    per_n = ranked.select(ns, "_k", *ROW)
    layout = F.explode(F.array(F.lit("range"), F.lit("round_robin"))).alias("layout")
    return per_n.select(layout, "n", "_k", *ROW).select(
        "layout", "n",
        F.when(F.col("layout") == "range", range_bucket(F.col("rating"), F.col("n"), lo, hi))
        .otherwise(F.pmod(F.col("_k"), F.col("n")).cast("int")).alias("part"),
        *ROW)


def fingerprint(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Per group: row count ``fp_rows`` and exact sums of two independent 64-bit row hashes.

    Equal multisets of (userid, movieid, rating) give equal fingerprints in any
    order; a lost and a doubled row cancel only if their hashes collide in both
    sums.  Each hash is summed in three pieces of at most 22 bits, which whole
    numbers hold for any table.  Each task folds its rows to one row per group
    before the shuffle.
    """
    hashes = [F.xxhash64(*ROW), F.xxhash64(F.lit("marquee"), *reversed(ROW))]
    pieces = [F.shiftrightunsigned(h, start).bitwiseAND(F.lit((1 << 22) - 1)) for h in hashes for start in (0, 22, 44)]
    return rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("fp_rows"),
                                     *[F.sum(p).alias(f"fp_{i}") for i, p in enumerate(pieces)])


def sweep_report(spark: SparkSession, source: DataFrame, stored: DataFrame,
                 counts: list[int]) -> DataFrame:
    """Audit every (layout, n) in ``stored`` against ``source`` with partition sizes.

    Layouts whose fingerprint equals the source's reproduce it exactly; only
    layouts that differ are audited row by row, to tell a lost row (not
    complete) from a doubled one (not disjoint).
    """
    total = source.count()
    want = fingerprint(source, [])
    marks = want.columns
    ensure_checkpoint_dir(spark)
    # Stored rows are many times the source's, so they are read once for marks and sizes.
    parts = fingerprint(stored, ["layout", "n", "part"]).checkpoint(eager=True)
    got = parts.groupBy("layout", "n").agg(*[F.sum(m).alias(m) for m in marks]).collect()
    expected = want.first()
    same = {(r["layout"], r["n"]) for r in got if all(r[m] == expected[m] for m in marks)}
    grid_keys = [(lay, n) for lay in ("range", "round_robin") for n in counts]
    differ = [k for k in grid_keys if k not in same]
    flags = spark.createDataFrame(
        [(lay, n, True, True, True) for lay, n in same],
        "layout string, n int, complete boolean, disjoint boolean, reconstructs boolean")
    if differ:
        keys = spark.createDataFrame(differ, "layout string, n int")
        suspect = stored.join(F.broadcast(keys), ["layout", "n"], "left_semi")
        audited = keys.join(multiset_audit(source, suspect, ["layout", "n"]), ["layout", "n"],
                            "left")
        flags = flags.unionByName(audited.select("layout", "n", *audit_flags(audited, total)))
    sizes = parts.select("layout", "n", "part", F.col("fp_rows").alias("rows"))
    grid = partition_grid(spark, ["range", "round_robin"], counts)
    spread = (grid.join(sizes, ["layout", "n", "part"], "left")
              .groupBy("layout", "n")
              .agg(F.min(F.coalesce("rows", F.lit(0))).alias("min_rows"),
                   F.max(F.coalesce("rows", F.lit(0))).alias("max_rows")))
    return (spread.join(flags, ["layout", "n"], "left")
            .select("layout", F.col("n").cast("int").alias("n"),
                    F.col("n").cast("int").alias("partitions"),
                    F.coalesce("complete", F.lit(False)).alias("complete"),
                    F.coalesce("disjoint", F.lit(False)).alias("disjoint"),
                    F.coalesce("reconstructs", F.lit(False)).alias("reconstructs"),
                    F.col("min_rows").cast("bigint").alias("min_rows"),
                    F.col("max_rows").cast("bigint").alias("max_rows")))


def placement(inserts: DataFrame, layout_rows: DataFrame, layout: str) -> DataFrame:
    """(insert_id, layout, expected_part, occurrences, elsewhere) for one layout.

    ``inserts`` holds (insert_id, userid, movieid, rating, part) with the
    expected part; rows equal on (userid, movieid, rating) all count.
    """
    counts = row_counts(layout_rows, ["part"], "c").withColumnRenamed("part", "stored_part")
    exp = inserts.select("insert_id", *ROW, F.col("part").alias("expected_part"))
    here = F.col("stored_part") == F.col("expected_part")
    return (exp.join(counts, ROW, "left")
            .groupBy("insert_id", "expected_part")
            .agg(F.coalesce(F.sum(F.when(here, F.col("c"))), F.lit(0)).alias("occurrences"),
                 F.coalesce(F.sum(F.when(~here, F.col("c"))), F.lit(0)).alias("elsewhere"))
            .select("insert_id", F.lit(layout).alias("layout"),
                    F.col("expected_part").cast("int").alias("expected_part"),
                    F.col("occurrences").cast("bigint").alias("occurrences"),
                    F.col("elsewhere").cast("bigint").alias("elsewhere")))


def partition_skew(spark: SparkSession, layouts: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """(layout, part, rows, share, vs_mean) for every partition, empty ones included.

    ``share`` is the partition's fraction of the layout's rows and ``vs_mean``
    its rows over the mean rows per partition; a hot rating range shows up as a
    range partition far above 1.  ``layouts`` maps a name to (rows, n).
    """
    frames = []
    for name, (rows, n) in layouts.items():
        grid = partition_grid(spark, [name], [n]).drop("n")
        sizes = rows.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
        counted = (grid.join(sizes, "part", "left")
                   .select("layout", F.col("part").cast("int").alias("part"),
                           F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
        frames.append(counted)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    totals = out.groupBy("layout").agg(F.sum("rows").alias("total"),
                                       F.count(F.lit(1)).alias("parts"))
    return out.join(totals, "layout").select(
        "layout", "part", "rows",
        F.when(F.col("total") > 0, F.col("rows") / F.col("total")).alias("share"),
        F.when(F.col("total") > 0, F.col("rows") * F.col("parts") / F.col("total"))
        .alias("vs_mean"))

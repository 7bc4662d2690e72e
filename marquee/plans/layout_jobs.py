"""Export loading, layouts, lookups, inserts and audits run over a catalog folder.

Each job reads the raw export table ``rating_lines`` (and the insert feed
where it needs it) from ``root``, builds what it needs under a fresh folder in
the session's shared work root, and returns what it reads back from storage.
The ``*_SQL`` constants state the same results over tables of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.ordinal import with_ordinal
from marquee.plans import audit as AU
from marquee.plans import inserts as INS
from marquee.plans import layouts as L
from marquee.plans import lookups as LK
from marquee.session import fresh_path
from marquee.sources import rating_lines as RL
from marquee.sources import store
from marquee.sources.tables import LOADED_RATINGS_SCHEMA, read_table, table_path

N = 5
RANGE_LOOKUP = (1.5, 3.5)
POINT_LOOKUP = 4.5


def _lines_path(root: str) -> str:
    return table_path(root, "rating_lines")


def built_layouts(spark: SparkSession, root: str, n: int = N, name: str = "layouts",
                  with_base: bool = True, with_rejects: bool = False) -> dict:
    """Build both layouts of the export under a new folder.

    With ``with_base`` the placed rows are also stored as the base table, and with
    ``with_rejects`` the lines left out for their rating; jobs that only read the
    layouts skip both.
    """
    work = fresh_path(spark, name)
    extra = {"base_path": f"{work}/base"} if with_base else {}
    if with_rejects:
        extra["rejects_path"] = f"{work}/rejects"
    paths = L.build_rating_layouts(
        spark, _lines_path(root), f"{work}/range", f"{work}/round_robin", n,
        parsed_path=f"{work}/parsed", **extra)
    paths["work"] = work
    return paths


def _kept(spark: SparkSession, paths: dict) -> DataFrame:
    """K: the build's parsed lines that are valid and rated inside the bounds."""
    parsed = store.read_stored(spark, f"{paths['work']}/parsed", L.PARSED_SCHEMA)
    return parsed.where(F.col("reason").isNull() & L.in_bounds(F.col("rating"), 0, 5))


def load_ratings(spark: SparkSession, root: str, mode: str = "create") -> DataFrame:
    """Parse the export into a stored (userid, movieid, rating) table and read it back."""
    out = fresh_path(spark, "load-ratings")
    store.write_table(RL.load_ratings(RL.read_lines(spark, _lines_path(root))), out, mode)
    return RL.read_loaded(spark, out)


def ingest_rating_lines(spark: SparkSession, root: str, mode: str = "create") -> DataFrame:
    """Store the parsable lines as a ratings table; return the quarantined lines."""
    work = fresh_path(spark, "ingest-rating-lines")
    quarantined = RL.ingest(spark, _lines_path(root), f"{work}/ratings", f"{work}/quarantine", mode)
    return quarantined.select("file_name", "line_no", "line")


def materialize(spark: SparkSession, root: str) -> DataFrame:
    """Create a table from the export, append the rated feed rows, read it back."""
    out = fresh_path(spark, "materialize")
    store.write_table(RL.load_ratings(RL.read_lines(spark, _lines_path(root))), out, "create")
    feed = read_table(spark, root, "rating_inserts").where(F.col("rating").isNotNull())
    store.write_table(feed.select("userid", "movieid", "rating"), out, "append")
    return store.read_stored(spark, out, LOADED_RATINGS_SCHEMA)


def build_rating_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Both layouts of the export; lines left out for their rating are stored beside them."""
    paths = built_layouts(spark, root, with_base=False, with_rejects=True)
    return L.labelled(spark, {"range": paths["range"], "round_robin": paths["round_robin"]})


def range_partition(spark: SparkSession, root: str, n: int = N) -> DataFrame:
    """The range layout of the export; its descriptor counts the rows left out."""
    out = fresh_path(spark, "range-partition")
    L.partition_export(spark, _lines_path(root), f"{out}/layout", "range", n,
                       parsed_path=f"{out}/parsed")
    return L.read_layout(spark, f"{out}/layout").select("part", "userid", "movieid", "rating")


def round_robin_partition(spark: SparkSession, root: str, n: int = N) -> DataFrame:
    """The round-robin layout of the export; its descriptor holds n and the next slot."""
    out = fresh_path(spark, "round-robin-partition")
    L.partition_export(spark, _lines_path(root), f"{out}/layout", "round_robin", n,
                       parsed_path=f"{out}/parsed")
    return L.read_layout(spark, f"{out}/layout").select("part", "userid", "movieid", "rating")


def modulo_partition(spark: SparkSession, root: str, n: int = N) -> DataFrame:
    """The insert feed partitioned by (insert_id - 1) mod n, stored and read back."""
    feed = read_table(spark, root, "rating_inserts")
    parted = feed.withColumn("part", F.pmod(F.col("insert_id") - 1, F.lit(n)).cast("int"))
    out = fresh_path(spark, "modulo-partition")
    store.write_table(parted, out, partition_by=["part"])
    return spark.read.schema(parted.schema).parquet(out).select(
        "insert_id", "part", "userid", "movieid", "rating", "rated_at", "arrived_at")


def describe_range_layout(spark: SparkSession, root: str) -> DataFrame:
    """(part, lower, upper) of every range partition, from the stored descriptor."""
    paths = built_layouts(spark, root, with_base=False)
    d = spark.read.schema(L.DESCRIPTOR_SCHEMA).parquet(f"{paths['range']}/_layout")
    parts = d.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("part"))
    span = F.col("upper") - F.col("lower")
    return parts.select(
        F.col("part").cast("int").alias("part"),
        ((F.col("lower") * F.col("n") + F.col("part") * span) / F.col("n")).alias("lower"),
        ((F.col("lower") * F.col("n") + (F.col("part") + 1) * span) / F.col("n")).alias("upper"))


def describe_round_robin_layout(spark: SparkSession, root: str) -> DataFrame:
    """(num_partitions, next_part): n and stored rows mod n."""
    paths = built_layouts(spark, root, with_base=False)
    n = L.read_descriptor(spark, paths["round_robin"])["n"]
    return L.read_layout(spark, paths["round_robin"]).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("num_partitions"), F.pmod(F.col("rows"), F.lit(n)).cast("int")
        .alias("next_part"))


def reconstruct(spark: SparkSession, root: str) -> DataFrame:
    """Each layout's stored rows with the partition number dropped, repeats kept."""
    paths = built_layouts(spark, root, with_base=False)
    return L.labelled(spark, {"range": paths["range"], "round_robin": paths["round_robin"]}
                      ).drop("part")


def partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Expected against stored rows for every partition of both layouts."""
    paths = built_layouts(spark, root, with_base=False)
    kept = _kept(spark, paths)
    n = L.read_descriptor(spark, paths["range"])["n"]
    expected_range = L.assign_range(kept, n).select(F.lit("range").alias("layout"), "part")
    rr_expected = AU.round_robin_expected(spark, kept.count(), n)
    actual = L.labelled(spark, {"range": paths["range"], "round_robin": paths["round_robin"]})
    counts = AU.partition_counts(spark, expected_range, actual.select("layout", "part"),
                                 ["range", "round_robin"], n)
    rr = rr_expected.select(F.lit("round_robin").alias("layout"), "part",
                            F.col("expected").alias("rr_expected"))
    return (counts.join(rr, ["layout", "part"], "left")
            .select("layout", "part",
                    F.coalesce("rr_expected", "expected").alias("expected"), "actual"))


def verify_partitions(spark: SparkSession, root: str) -> DataFrame:
    paths = built_layouts(spark, root, with_base=False)
    kept = _kept(spark, paths)
    layouts = {s: (L.read_layout(spark, paths[s]), L.read_descriptor(spark, paths[s])["n"])
               for s in ("range", "round_robin")}
    return AU.verify_partitions(spark, kept, layouts)


def layout_partition_skew(spark: SparkSession, root: str) -> DataFrame:
    """Rows per partition of both layouts against the layout's mean partition size."""
    paths = built_layouts(spark, root, with_base=False)
    layouts = {s: (L.read_layout(spark, paths[s]), L.read_descriptor(spark, paths[s])["n"])
               for s in ("range", "round_robin")}
    return AU.partition_skew(spark, layouts)


def verify_partitions_sweep(spark: SparkSession, root: str, low: int = 1,
                            high: int = 30) -> DataFrame:
    """Build both layouts for every n in [low, high] as one stored dataset and audit it.

    The sweep is stored as one flat dataset with (layout, n, part) columns, so
    sixty layouts cost one write rather than one folder per partition.
    """
    counts = list(range(low, high + 1))
    work = fresh_path(spark, "partition-sweep-input")
    parsed = L.parse_once(spark, _lines_path(root), f"{work}/parsed")
    kept = parsed.where(F.col("reason").isNull() & L.in_bounds(F.col("rating"), 0, 5)).drop("reason")
    ranked = with_ordinal(kept, L.file_order(), "_k")
    out = fresh_path(spark, "partition-sweep")
    store.write_table(AU.sweep_assignments(ranked, counts), out)
    stored = spark.read.schema(
        "userid bigint, movieid bigint, rating double, layout string, n int, part int").parquet(out)
    return AU.sweep_report(spark, kept, stored, counts)


def range_query(spark: SparkSession, root: str, lo: float = RANGE_LOOKUP[0],
                hi: float = RANGE_LOOKUP[1]) -> DataFrame:
    paths = built_layouts(spark, root, with_base=False)
    return LK.range_query(spark, paths["range"], paths["round_robin"], lo, hi)


def point_query(spark: SparkSession, root: str, value: float = POINT_LOOKUP) -> DataFrame:
    paths = built_layouts(spark, root, with_base=False)
    return LK.point_query(spark, paths["range"], paths["round_robin"], value)


def export_matches(spark: SparkSession, root: str) -> DataFrame:
    """The range lookup written as text lines and read back."""
    paths = built_layouts(spark, root, with_base=False)
    hits = LK.range_query(spark, paths["range"], paths["round_robin"], *RANGE_LOOKUP)
    out = f"{paths['work']}/matches"
    LK.export_matches(hits, out)
    return LK.read_lines_back(spark, out)


def export_lookups(spark: SparkSession, root: str) -> DataFrame:
    paths = built_layouts(spark, root, with_base=False)
    return LK.export_lookups(spark, paths["range"], paths["round_robin"], RANGE_LOOKUP,
                             POINT_LOOKUP, f"{paths['work']}/range_lookup",
                             f"{paths['work']}/point_lookup")


def lookup_against_base(spark: SparkSession, root: str) -> DataFrame:
    """Both lookups answered from the base table and from each layout, compared."""
    paths = built_layouts(spark, root)
    base = L.read_base(spark, paths["base"])
    return LK.lookup_against_base(spark, base, paths["range"], paths["round_robin"],
                                  {"range": RANGE_LOOKUP, "point": (POINT_LOOKUP, POINT_LOOKUP)})


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rating_inserts")


def range_insert(spark: SparkSession, root: str) -> DataFrame:
    paths = built_layouts(spark, root)
    routed = INS.range_insert(spark, paths["range"], _feed(spark, root), paths["base"],
                              f"{paths['work']}/quarantine")
    return routed.select("insert_id", "part")


def round_robin_insert(spark: SparkSession, root: str) -> DataFrame:
    paths = built_layouts(spark, root)
    routed = INS.round_robin_insert(spark, paths["round_robin"], _feed(spark, root),
                                    paths["base"], f"{paths['work']}/quarantine")
    return routed.select("insert_id", "part")


def applied_layouts(spark: SparkSession, root: str) -> tuple[dict, dict]:
    paths = built_layouts(spark, root, name="apply-inserts")
    routed = INS.apply_rating_inserts(spark, paths["range"], paths["round_robin"],
                                      _feed(spark, root), paths["base"],
                                      f"{paths['work']}/quarantine")
    return paths, routed


def apply_rating_inserts(spark: SparkSession, root: str) -> DataFrame:
    paths, _ = applied_layouts(spark, root)
    return L.labelled(spark, {"range": paths["range"], "round_robin": paths["round_robin"]})


def verify_placement(spark: SparkSession, root: str) -> DataFrame:
    paths, routed = applied_layouts(spark, root)
    frames = [AU.placement(routed[s], L.read_layout(spark, paths[s]), s)
              for s in ("range", "round_robin")]
    return frames[0].unionByName(frames[1])


# Trim set for the export: space, tab, CR and LF; chr(65279) is the byte-order mark.
_WS = "' ' || chr(9) || chr(13) || chr(10)"

LOAD_RATINGS_PARSE_SQL = f"""
SELECT file_name, line_no, line, a, b, c,
       len(f) = 4 AND regexp_full_match(a, '[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
       AND regexp_full_match(b, '[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL
       AND regexp_full_match(c, '-?[0-9]+(\\.[0-9]+)?') AS ok
FROM (SELECT *, trim(f[1], {_WS}) AS a, trim(f[2], {_WS}) AS b, trim(f[3], {_WS}) AS c
      FROM (SELECT *, string_split(trim(regexp_replace(line, '^' || chr(65279), ''), {_WS}), '::')
                      AS f FROM rating_lines))
"""

LOADED_SQL = f"""SELECT file_name, line_no, CAST(a AS BIGINT) AS userid, CAST(b AS BIGINT) AS movieid,
       CAST(c AS DOUBLE) AS rating FROM ({LOAD_RATINGS_PARSE_SQL}) WHERE ok"""

KEPT_SQL = f"SELECT * FROM ({LOADED_SQL}) WHERE rating >= 0 AND rating <= 5"

LOAD_RATINGS_SQL = f"SELECT userid, movieid, rating FROM ({LOADED_SQL})"

INGEST_RATING_LINES_SQL = (f"SELECT file_name, line_no, line FROM ({LOAD_RATINGS_PARSE_SQL}) "
                           "WHERE NOT ok")

MATERIALIZE_SQL = (LOAD_RATINGS_SQL + " UNION ALL SELECT userid, movieid, rating "
                   "FROM rating_inserts WHERE rating IS NOT NULL")

_RANGE_PART = "CAST(greatest(0, ceil(rating * 5 / 5) - 1) AS INT)"
_RR_PART = "CAST((row_number() OVER (ORDER BY file_name, line_no) - 1) % 5 AS INT)"

RANGE_PARTITION_SQL = f"SELECT {_RANGE_PART} AS part, userid, movieid, rating FROM ({KEPT_SQL})"

ROUND_ROBIN_PARTITION_SQL = f"SELECT {_RR_PART} AS part, userid, movieid, rating FROM ({KEPT_SQL})"

_LAYOUTS = (f"SELECT 'range' AS layout, {_RANGE_PART} AS part, userid, movieid, rating "
            f"FROM ({KEPT_SQL}) UNION ALL SELECT 'round_robin', {_RR_PART}, userid, movieid, "
            f"rating FROM ({KEPT_SQL})")

BUILD_RATING_LAYOUTS_SQL = _LAYOUTS

MODULO_PARTITION_SQL = """
SELECT insert_id, CAST(((insert_id - 1) % 5 + 5) % 5 AS INT) AS part, userid, movieid, rating,
       rated_at, arrived_at FROM rating_inserts
"""

DESCRIBE_RANGE_LAYOUT_SQL = """
SELECT CAST(i AS INT) AS part, 5.0 * i / 5 AS lower, 5.0 * (i + 1) / 5 AS upper FROM range(5) t(i)
"""

DESCRIBE_ROUND_ROBIN_LAYOUT_SQL = (f"SELECT 5 AS num_partitions, CAST(COUNT(*) % 5 AS INT) "
                                   f"AS next_part FROM ({KEPT_SQL})")

RECONSTRUCT_SQL = f"SELECT layout, userid, movieid, rating FROM ({_LAYOUTS})"

PARTITION_COUNTS_SQL = f"""
WITH lay AS ({_LAYOUTS}),
grid AS (SELECT l.layout, CAST(p.i AS INT) AS part FROM (VALUES ('range'), ('round_robin')) l(layout),
         range(5) p(i))
SELECT g.layout, g.part, CAST(COUNT(lay.part) AS BIGINT) AS expected,
       CAST(COUNT(lay.part) AS BIGINT) AS actual
FROM grid g LEFT JOIN lay ON g.layout = lay.layout AND g.part = lay.part
GROUP BY g.layout, g.part
"""

VERIFY_PARTITIONS_SQL = f"""
SELECT l.layout, 5 AS partitions, true AS complete, true AS disjoint, true AS reconstructs,
       (SELECT COUNT(*) FROM ({KEPT_SQL})) AS stored_rows
FROM (VALUES ('range'), ('round_robin')) l(layout)
"""

LAYOUT_PARTITION_SKEW_SQL = f"""
WITH lay AS ({_LAYOUTS}),
grid AS (SELECT l.layout, CAST(p.i AS INT) AS part FROM (VALUES ('range'), ('round_robin')) l(layout),
         range(5) p(i)),
sizes AS (SELECT g.layout, g.part, CAST(COUNT(lay.part) AS BIGINT) AS rows FROM grid g
          LEFT JOIN lay ON g.layout = lay.layout AND g.part = lay.part GROUP BY g.layout, g.part),
tot AS (SELECT layout, SUM(rows) AS total, COUNT(*) AS parts FROM sizes GROUP BY layout)
SELECT s.layout, s.part, s.rows,
       CASE WHEN t.total > 0 THEN s.rows / t.total END AS share,
       CASE WHEN t.total > 0 THEN s.rows * t.parts / t.total END AS vs_mean
FROM sizes s JOIN tot t ON s.layout = t.layout
"""

VERIFY_PARTITIONS_SWEEP_SQL = f"""
WITH k AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) - 1 AS pos FROM ({KEPT_SQL})),
ns AS (SELECT CAST(i AS INT) AS n FROM range(1, 31) t(i)),
placed AS (SELECT 'range' AS layout, n, CAST(greatest(0, ceil(rating * n / 5) - 1) AS INT) AS part
           FROM k, ns
           UNION ALL SELECT 'round_robin', n, CAST(pos % n AS INT) FROM k, ns),
grid AS (SELECT l.layout, ns.n, CAST(unnest(range(0, ns.n)) AS INT) AS part
         FROM (VALUES ('range'), ('round_robin')) l(layout), ns),
sizes AS (SELECT g.layout, g.n, g.part, COUNT(p.part) AS c FROM grid g
          LEFT JOIN placed p ON g.layout = p.layout AND g.n = p.n AND g.part = p.part
          GROUP BY g.layout, g.n, g.part)
SELECT layout, n, n AS partitions, true AS complete, true AS disjoint, true AS reconstructs,
       CAST(MIN(c) AS BIGINT) AS min_rows, CAST(MAX(c) AS BIGINT) AS max_rows
FROM sizes GROUP BY layout, n
"""

_LABELLED = (f"SELECT CASE layout WHEN 'range' THEN 'RangeRatingsPart' "
             f"ELSE 'RoundRobinRatingsPart' END || CAST(part AS VARCHAR) AS partition_name, "
             f"userid, movieid, rating FROM ({_LAYOUTS})")

RANGE_QUERY_SQL = f"SELECT * FROM ({_LABELLED}) WHERE rating >= 1.5 AND rating <= 3.5"

POINT_QUERY_SQL = f"SELECT * FROM ({_LABELLED}) WHERE rating = 4.5"

_LINE = ("partition_name || ',' || CAST(userid AS VARCHAR) || ',' || CAST(movieid AS VARCHAR) "
         "|| ',' || printf('%.1f', rating)")

EXPORT_MATCHES_SQL = f"SELECT {_LINE} AS line FROM ({RANGE_QUERY_SQL})"

EXPORT_LOOKUPS_SQL = (f"SELECT 'range' AS lookup, {_LINE} AS line FROM ({RANGE_QUERY_SQL}) "
                      f"UNION ALL SELECT 'point', {_LINE} FROM ({POINT_QUERY_SQL})")

LOOKUP_AGAINST_BASE_SQL = f"""
WITH k AS ({KEPT_SQL})
SELECT q.lookup, l.layout, q.n AS base_hits, q.n AS layout_hits, true AS same
FROM (SELECT 'range' AS lookup, COUNT(*) FILTER (WHERE rating >= 1.5 AND rating <= 3.5) AS n FROM k
      UNION ALL SELECT 'point', COUNT(*) FILTER (WHERE rating = 4.5) FROM k) q,
     (VALUES ('range'), ('round_robin')) l(layout)
"""

_VALID_FEED = "SELECT * FROM rating_inserts WHERE rating IS NOT NULL AND rating >= 0 AND rating <= 5"

RANGE_INSERT_SQL = f"SELECT insert_id, {_RANGE_PART} AS part FROM ({_VALID_FEED})"

_RR_FEED_PART = (f"CAST(((SELECT COUNT(*) FROM ({KEPT_SQL})) + row_number() OVER "
                 f"(ORDER BY insert_id) - 1) % 5 AS INT)")

ROUND_ROBIN_INSERT_SQL = f"SELECT insert_id, {_RR_FEED_PART} AS part FROM ({_VALID_FEED})"

_FEED_ROUTED = (f"SELECT insert_id, userid, movieid, rating, {_RANGE_PART} AS range_part, "
                f"{_RR_FEED_PART} AS rr_part FROM ({_VALID_FEED})")

APPLY_RATING_INSERTS_SQL = (f"{_LAYOUTS} UNION ALL SELECT 'range', range_part, userid, movieid, "
                            f"rating FROM ({_FEED_ROUTED}) UNION ALL SELECT 'round_robin', "
                            f"rr_part, userid, movieid, rating FROM ({_FEED_ROUTED})")

VERIFY_PLACEMENT_SQL = f"""
WITH fin AS ({APPLY_RATING_INSERTS_SQL}),
ins AS (SELECT insert_id, userid, movieid, rating, 'range' AS layout, range_part AS expected_part
        FROM ({_FEED_ROUTED})
        UNION ALL SELECT insert_id, userid, movieid, rating, 'round_robin', rr_part
        FROM ({_FEED_ROUTED}))
SELECT i.insert_id, i.layout, i.expected_part,
       CAST(COUNT(*) FILTER (WHERE f.part = i.expected_part) AS BIGINT) AS occurrences,
       CAST(COUNT(*) FILTER (WHERE f.part <> i.expected_part) AS BIGINT) AS elsewhere
FROM ins i LEFT JOIN fin f ON f.layout = i.layout AND f.userid = i.userid
     AND f.movieid = i.movieid AND f.rating = i.rating
GROUP BY i.insert_id, i.layout, i.expected_part
"""


def restart_rating_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Apply the feed with a durable record of progress; the final layouts."""
    from marquee.plans.feed_routing import apply_feed_resumable
    paths = built_layouts(spark, root, name="restart-inserts")
    apply_feed_resumable(spark, paths["range"], paths["round_robin"], _feed(spark, root),
                         paths["base"], f"{paths['work']}/quarantine")
    return L.labelled(spark, {"range": paths["range"], "round_robin": paths["round_robin"]})


RESTART_RATING_INSERTS_SQL = APPLY_RATING_INSERTS_SQL

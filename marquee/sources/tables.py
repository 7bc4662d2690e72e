"""Declared schemas of the catalog and readers for its stored tables.

The seven analytical tables are declared with every column NOT NULL, the text
columns limited to 255 characters, and the keys below.  Readers always pass an
explicit schema so that nothing is inferred from the data and an empty folder
still reads as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAX_TEXT_CHARS = 255

# Declared schemas of the seven analytical tables, columns in declared order.
ANALYTICAL_SCHEMAS: dict[str, T.StructType] = {
    "users": T.StructType([T.StructField("userid", T.LongType()),
                           T.StructField("name", T.StringType())]),
    "movies": T.StructType([T.StructField("movieid", T.LongType()),
                            T.StructField("title", T.StringType())]),
    "taginfo": T.StructType([T.StructField("tagid", T.LongType()),
                             T.StructField("content", T.StringType())]),
    "genres": T.StructType([T.StructField("genreid", T.LongType()),
                            T.StructField("name", T.StringType())]),
    "ratings": T.StructType([T.StructField("userid", T.LongType()),
                             T.StructField("movieid", T.LongType()),
                             T.StructField("rating", T.DecimalType(2, 1)),
                             T.StructField("timestamp", T.LongType())]),
    "tags": T.StructType([T.StructField("userid", T.LongType()),
                          T.StructField("movieid", T.LongType()),
                          T.StructField("tagid", T.LongType()),
                          T.StructField("timestamp", T.LongType())]),
    "hasagenre": T.StructType([T.StructField("movieid", T.LongType()),
                               T.StructField("genreid", T.LongType())]),
}

# Primary keys of the analytical tables, in declared order.
PRIMARY_KEYS: dict[str, list[str]] = {
    "users": ["userid"],
    "movies": ["movieid"],
    "taginfo": ["tagid"],
    "genres": ["genreid"],
    "ratings": ["userid", "movieid"],
    "tags": ["userid", "movieid", "tagid"],
    "hasagenre": ["movieid", "genreid"],
}

# Foreign keys as (child table, child column, parent table, parent column),
# all declared ON DELETE CASCADE.
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("ratings", "userid", "users", "userid"),
    ("tags", "userid", "users", "userid"),
    ("ratings", "movieid", "movies", "movieid"),
    ("tags", "movieid", "movies", "movieid"),
    ("hasagenre", "movieid", "movies", "movieid"),
    ("tags", "tagid", "taginfo", "tagid"),
    ("hasagenre", "genreid", "genres", "genreid"),
]

# The text column of each parent table that carries the 255-character limit.
TEXT_COLUMNS: dict[str, str] = {
    "users": "name", "movies": "title", "taginfo": "content", "genres": "name",
}

PARENT_TABLES = ["users", "movies", "taginfo", "genres"]
CHILD_TABLES = ["ratings", "tags", "hasagenre"]
TABLE_ORDER = ["users", "movies", "taginfo", "genres", "ratings", "tags", "hasagenre"]

# Schemas of the operational tables that feed the layouts and the insert feed.
RATING_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RATING_INSERTS_SCHEMA = T.StructType([
    T.StructField("insert_id", T.LongType()),
    T.StructField("userid", T.LongType()),
    T.StructField("movieid", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

BOX_OFFICE_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("movieid", T.LongType()),
    T.StructField("collection", T.DoubleType()),
    T.StructField("reported_on", T.DateType()),
])

# Plain (userid, movieid, rating) rows as loaded from the raw export.
LOADED_RATINGS_SCHEMA = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("movieid", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    **ANALYTICAL_SCHEMAS,
    "rating_lines": RATING_LINES_SCHEMA,
    "rating_inserts": RATING_INSERTS_SCHEMA,
    "box_office": BOX_OFFICE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of a catalog table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one catalog table from ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least the cluster's parallelism before heavy row work.

    A small table stored as one row group scans as a single task; large inputs
    already scan as many tasks and are returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def read_catalog(spark: SparkSession, root: str,
                 names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several catalog tables (the seven analytical ones by default)."""
    return {n: read_table(spark, root, n) for n in (names or TABLE_ORDER)}

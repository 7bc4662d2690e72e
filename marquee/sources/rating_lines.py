"""The raw ``userid::movieid::rating::timestamp`` ratings export.

A line is valid when, after dropping one leading byte-order mark and trimming
spaces, tabs, CR and LF from the line and from each field, it splits on ``::``
into exactly four fields: userid and movieid are ASCII digit strings that fit a
signed 64-bit integer, rating is an optional ``-``, digits, and optionally
``.`` and more digits, and the fourth field (the timestamp) is present but not
checked.  Parsing is built from column expressions only, so it runs inside the
scan's generated code.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources import store
from marquee.sources.tables import LOADED_RATINGS_SCHEMA, RATING_LINES_SCHEMA, spread

BOM = "\ufeff"
FIELD_SEPARATOR = "::"
TRIMMED = " \t\r\n"
DIGITS = r"^[0-9]+\z"
RATING_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _trim(c: Column) -> Column:
    return F.btrim(c, F.lit(TRIMMED))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add userid, movieid, rating (double) and ``reason`` (null when valid) to each line."""
    line = F.col("line")
    body = _trim(F.when(line.startswith(BOM), F.substring(line, 2, 1 << 30)).otherwise(line))
    fields = F.split(body, FIELD_SEPARATOR, -1)
    f = [_trim(F.get(fields, i)) for i in range(4)]
    uid = F.when(f[0].rlike(DIGITS), f[0].try_cast("bigint"))
    mid = F.when(f[1].rlike(DIGITS), f[1].try_cast("bigint"))
    rating = F.when(f[2].rlike(RATING_PATTERN), f[2].try_cast("double"))
    reason = (F.when(F.size(fields) != 4, F.lit("field_count"))
              .when(uid.isNull(), F.lit("bad_userid"))
              .when(mid.isNull(), F.lit("bad_movieid"))
              .when(rating.isNull(), F.lit("bad_rating")))
    return lines.select("*", uid.alias("userid"), mid.alias("movieid"),
                        rating.alias("rating"), reason.alias("reason"))


def load_ratings(lines: DataFrame) -> DataFrame:
    """(userid, movieid, rating) of every valid line, repeats kept, timestamp dropped."""
    return parse_lines(lines).where(F.col("reason").isNull()).select("userid", "movieid", "rating")


def invalid_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, reason) of every line that does not parse."""
    return (parse_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Export lines stored as a (file_name, line_no, line) Parquet table."""
    return spread(spark.read.schema(RATING_LINES_SCHEMA).parquet(path))


PARSED_SCHEMA = T.StructType(RATING_LINES_SCHEMA.fields + [
    T.StructField("userid", T.LongType()),
    T.StructField("movieid", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("reason", T.StringType()),
])


def parse_to(spark: SparkSession, input_path: str, parsed_path: str) -> DataFrame:
    """Parse every export line once into a stored table (``reason`` null when valid).

    Later steps filter this table instead of parsing again.  Storing all lines
    keeps the parse a plain projection, so no filter pulls it back into the
    scan tasks of a small input, and one parse decides each line's fate.
    """
    store.write_table(parse_lines(read_lines(spark, input_path)).select(
        *PARSED_SCHEMA.fieldNames()), parsed_path, "create")
    return store.read_stored(spark, parsed_path, PARSED_SCHEMA)


def read_text_export(spark: SparkSession, path: str) -> DataFrame:
    """Export lines read from raw text files as (file_name, line).

    Raw text has no line numbers; use the stored (file_name, line_no, line)
    table where file order matters.
    """
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"),
                                        F.col("value").alias("line"))


def ingest(spark: SparkSession, input_path: str, table_path: str, quarantine_path: str,
           mode: str = "create", parsed_path: str | None = None) -> DataFrame:
    """Load an export into a stored ratings table and quarantine unparsable lines.

    Valid lines are written to ``table_path`` in ``mode`` (create, replace or
    append; create fails if the table exists).  Invalid lines, with their
    reason, replace the quarantine table.  The parsed lines are kept at
    ``parsed_path`` (next to the quarantine by default).  Returns the
    quarantined lines.
    """
    store.save_mode(mode)
    if mode == "create" and store.exists(spark, table_path):
        raise FileExistsError(f"table already exists: {table_path}")
    parsed = parse_to(spark, input_path, parsed_path or f"{quarantine_path.rstrip('/')}.parsed-"
                      f"{uuid.uuid4().hex[:12]}")
    valid = F.col("reason").isNull()
    store.write_table(parsed.where(valid).select("userid", "movieid", "rating"), table_path, mode)
    store.write_table(parsed.where(~valid).select("file_name", "line_no", "line", "reason"),
                      quarantine_path, "replace")
    return spark.read.parquet(quarantine_path)


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """A stored ratings table of loaded (userid, movieid, rating) rows."""
    return store.read_stored(spark, table_path, LOADED_RATINGS_SCHEMA)

"""Raw ratings exports as plain text files, with line numbers that don't depend on file splits.

Spark reads a large text file in several splits at once, so no task knows how many
lines lie before its own.  Every line is stored with its split and its place in the
scan; the stored lines are counted per split, and a running sum over that small table
turns places into line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.joins import bounded_broadcast
from marquee.sources import store
from marquee.sources.rating_lines import parse_lines


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, split_start, place, line) of every line under ``path``.

    A line ends at a line feed and nowhere else.  ``place`` grows with the line's
    position in its split; it holds for this scan only, so store it before using it.
    """
    # File metadata spells names as in a URI, where a plus sign stands for itself.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return spark.read.text(path, lineSep="\n").select(
        name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))


def with_line_numbers(stored: DataFrame) -> DataFrame:
    """Stored lines with ``line_no``, counted from 1 in each file, in place of split and place."""
    before = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = stored.groupBy("file_name", "split_start").agg(
        F.count(F.lit(1)).alias("lines"), F.min("place").alias("first")).select(
        "file_name", "split_start",
        (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = stored.join(bounded_broadcast(splits), ["file_name", "split_start"])
    return numbered.withColumn("line_no", F.col("place") + F.col("shift")).drop(
        "split_start", "place", "shift")


def parse_text_export(spark: SparkSession, text_path: str, parsed_path: str) -> DataFrame:
    """Parse every line of a text export once into a stored table; return it with line numbers.

    Columns: file_name, line, userid, movieid, rating, reason (null when valid), line_no.
    """
    store.write_table(parse_lines(read_text_lines(spark, text_path)), parsed_path)
    return with_line_numbers(spark.read.parquet(parsed_path))

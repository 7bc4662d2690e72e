"""Streaming sources and a run-to-completion helper.

File sources read a folder as new files arrive.  A table stored as a single
Parquet file is streamed from its folder with a file-name filter, so the same
job runs over a landing folder of many files or over one stored table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from marquee.sources import store
from marquee.sources.tables import RATING_INSERTS_SCHEMA, RATING_LINES_SCHEMA


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files under ``path``, or the single file ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if store.is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The insert feed as a stream."""
    return file_stream(spark, path, RATING_INSERTS_SCHEMA, max_files_per_trigger)


def lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export lines (file_name, line_no, line) as a stream of whole stored files."""
    return file_stream(spark, path, RATING_LINES_SCHEMA, max_files_per_trigger)


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """The id that a running stream keeps in its checkpoint, over all restarts."""
    return spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"].replace("-", "")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

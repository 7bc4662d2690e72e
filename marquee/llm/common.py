"""Readers, text expressions and lineage cuts shared by the operators."""

from __future__ import annotations

import gc
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def free_unused(spark: SparkSession) -> None:
    """Let Spark delete shuffle files and checkpoints that no frame refers to any more.

    Spark does so when its driver collects garbage, which a long job of small plans may
    not do by itself until the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` reads it.

    Inside a lambda, a plain column expression is computed again for each element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def text_bytes(text: Column) -> Column:
    """UTF-8 length of ``text``; a null has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def fold(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` stable folds a row belongs to, from the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts

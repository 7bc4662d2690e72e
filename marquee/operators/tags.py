"""One id per tag: entries that spell the same words are merged and taggings follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.joins import bounded_broadcast

WHITE_SPACE = " \t\r\n"


def spelling(content: Column) -> Column:
    """``content`` in lower case, trimmed, with every run of white space as one space."""
    return F.lower(F.regexp_replace(F.btrim(content, F.lit(WHITE_SPACE)), f"[{WHITE_SPACE}]+", " "))


def merged_tags(taginfo: DataFrame) -> DataFrame:
    """(tagid, survivor) for every entry that gives way to a lower id of the same spelling.

    Entries without content are like no other.
    """
    spelled = taginfo.where("content IS NOT NULL").select("tagid", spelling(F.col("content")).alias("spelled"))
    lowest = spelled.groupBy("spelled").agg(F.min("tagid").alias("survivor"))
    return spelled.join(lowest, "spelled").where("tagid <> survivor").select("tagid", "survivor")


def surviving_taginfo(taginfo: DataFrame, merged: DataFrame) -> DataFrame:
    """``taginfo`` without the entries that were merged into another."""
    return taginfo.join(merged, "tagid", "left_anti")


def consolidate_tags(tags: DataFrame, merged: DataFrame) -> DataFrame:
    """``tags`` under surviving ids: one row per (userid, movieid, tagid), the latest timestamp.

    Ids that ``merged`` does not name stay as they are.
    """
    return tags.join(bounded_broadcast(merged), "tagid", "left").groupBy(
        "userid", "movieid", F.coalesce("survivor", "tagid").alias("tagid")).agg(
        F.max("timestamp").alias("timestamp"))

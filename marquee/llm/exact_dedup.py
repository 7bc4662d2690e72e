"""Exact duplicates by content sort.

Splitters sampled from the normalised texts range-partition the rows, an
external sort inside each partition puts equal texts next to each other, and
each text is compared in full with its neighbour.  The sort key is the text's
first characters, then its digest, then the id: long texts never reach the
sampler, and a text with very many copies spreads over several partitions.  A
run of equal texts cut by a partition border is put together again from the
border runs alone, at most two per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.llm.common import WHITE_SPACE, materialized

HEAD_CHARS = 24


def normalized(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _runs(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn sorted (doc, digest, body) rows into rows that know their run of equal bodies."""

    def run_rows(ids: list[pa.Array], digest, part: int, border: bool) -> pa.RecordBatch:
        doc = pa.concat_arrays(ids)
        n = len(doc)
        first = np.zeros(n, bool)
        first[0] = True
        return pa.RecordBatch.from_arrays(
            [doc, pa.array([digest] * n, pa.binary()), pa.repeat(doc[0], n),
             pa.array(np.full(n, n, np.int64)), pa.array(first), pa.array(np.full(n, border)),
             pa.array(np.full(n, part, np.int32))], schema=schema)

    def closed(doc: pa.Array, digest: pa.Array, cuts: np.ndarray, part: int) -> pa.RecordBatch:
        """Rows of the runs that begin and end inside one batch; ``cuts`` are their borders."""
        sizes = np.diff(cuts)
        heads = np.repeat(cuts[:-1], sizes)
        rows = np.arange(cuts[0], cuts[-1])
        return pa.RecordBatch.from_arrays(
            [doc.take(pa.array(rows)), digest.take(pa.array(rows)), doc.take(pa.array(heads)),
             pa.array(np.repeat(sizes, sizes)), pa.array(rows == heads),
             pa.array(np.zeros(len(rows), bool)), pa.array(np.full(len(rows), part, np.int32))],
            schema=schema)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held: list[pa.Array] = []  # ids of the run that is still open
        body = digest = None
        opening = True
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            doc, digests, texts = batch.columns
            new = np.ones(n, bool)
            new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
            new[0] = body is not None and texts[0].as_py() != body
            starts = np.flatnonzero(new)
            if len(starts):
                if starts[0]:
                    held.append(doc[:starts[0]])
                    digest = digest if digest is not None else digests[0].as_py()
                if held:
                    yield run_rows(held, digest, part, opening)
                    opening = False
                if len(starts) > 1:
                    yield closed(doc, digests, starts, part)
                held, digest = [doc[starts[-1]:]], digests[int(starts[-1])].as_py()
            else:
                held.append(doc)
                digest = digest if digest is not None else digests[0].as_py()
            body = texts[n - 1].as_py()
        if held:
            yield run_rows(held, digest, part, True)

    return mark


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Every row's group of equal texts, and whether the row stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.
    Exactly one row of each group is kept: the one with the smallest id, of rows
    repeated with that id any one, and a row without an id only if no row of the
    group has one.  A null text equals an empty one.  Other columns are ignored;
    an empty table gives an empty result.
    """
    body = docs.select(F.col(id_col).alias("doc_id"), normalized(F.col(text_col)).alias("body"))
    keyed = body.withColumn("digest", F.unhex(F.sha2("body", 256)))
    order = [F.substring("body", 1, HEAD_CHARS), F.col("digest"), F.col("doc_id").asc_nulls_last()]
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("digest", T.BinaryType()),
        T.StructField("run_id", id_type), T.StructField("run_size", T.LongType()),
        T.StructField("first", T.BooleanType()), T.StructField("border", T.BooleanType()),
        T.StructField("part", T.IntegerType())])
    runs = materialized(placed.select("doc_id", "digest", "body").mapInArrow(
        _runs(to_arrow_schema(schema)), schema))
    # At most two border runs per partition, so this table stays small at any input size.
    whole = runs.where("border").groupBy("digest").agg(
        F.min("doc_id").alias("whole_id"), F.count(F.lit(1)).alias("whole_size"),
        F.min("part").alias("whole_part"))
    return runs.join(F.broadcast(whole), "digest", "left").select(
        "doc_id",
        F.when(F.col("border"), F.col("whole_id")).otherwise(F.col("run_id")).alias("keep_id"),
        F.coalesce("whole_size", "run_size").alias("group_size"),
        (F.col("first") & (~F.col("border") | (F.col("part") == F.col("whole_part")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))

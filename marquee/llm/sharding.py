"""Shards of near-equal size by histogram sort.

Rows are ordered by a 63-bit key, by default a hash of the text, so equal texts
are neighbours; a tie key orders rows of one key.  The borders between shards are
places in that order.  They are found by counting the exact bytes of candidate
cells over all partitions and probing again, nine bits finer each round, only in
the cells that hold a border.  Only counts travel, so the rows themselves are
exchanged once, after the borders are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.ordinal import with_ordinal
from marquee.llm.common import materialized, text_bytes

KEY_BITS = 63
STEP = 9
#: How far a border may lie from its exact place, as a share of a shard.
TOLERANCE = 0.001
#: The same, where it keeps all rows of one key in one shard.
GROUP_TOLERANCE = 0.05
#: What a row takes besides its text.
ROW_BYTES = 8


def text_key(text: Column) -> Column:
    """63-bit hash of a text; null counts as empty."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 1)


def tie_key(row_id: Column) -> Column:
    """63-bit hash of a row's id."""
    return F.shiftrightunsigned(F.xxhash64(row_id), 1)


def _cell(level: int) -> Column:
    """First place of the cell that holds a row, ``level`` steps into key and tie."""
    free = 2 * KEY_BITS - STEP * level
    start = lambda name, bits: F.shiftleft(F.shiftright(name, bits), bits)
    if free >= KEY_BITS:
        return F.struct(start("key", free - KEY_BITS).alias("key"),
                        F.lit(0).cast("long").alias("tie"))
    return F.struct(F.col("key"), start("tie", free).alias("tie"))


def _after(cell: tuple[int, int], level: int) -> tuple[int, int]:
    """First place behind a cell."""
    free, end = 2 * KEY_BITS - STEP * level, (1 << KEY_BITS) - 1
    if free >= KEY_BITS:
        return min(cell[0] + (1 << (free - KEY_BITS)), end), 0
    return cell[0], min(cell[1] + (1 << free), end)


def _places(places: list[tuple[int, int]]) -> Column:
    return F.array(*[F.struct(F.lit(key).cast("long").alias("key"),
                              F.lit(tie).cast("long").alias("tie")) for key, tie in places])


def shard_borders(keys: DataFrame, shards: int) -> list[tuple[int, int]]:
    """First place of every shard but the first, from rows of (key, tie, size)."""
    share = (keys.agg(F.sum("size")).first()[0] or 0) / shards
    borders: dict[int, tuple[int, int]] = {}
    # Cells with borders still to place: the bytes below the cell, and the borders.
    probes = {(0, 0): (0, list(range(1, shards)))} if share else {}
    for level in range(1, 2 * KEY_BITS // STEP + 1):
        if not probes:
            break
        whole_keys, last = STEP * level == KEY_BITS, STEP * level == 2 * KEY_BITS
        near = share * (GROUP_TOLERANCE if whole_keys else TOLERANCE)
        counts: dict[tuple[int, int], list] = {}
        # At most 2**STEP counts per probed cell, and no more such cells than shards.
        for row in keys.where(F.array_contains(_places(list(probes)), _cell(level - 1))).groupBy(
                _cell(level - 1).alias("home"), _cell(level).alias("cell")).agg(
                F.sum("size").alias("size")).collect():
            counts.setdefault(tuple(row.home), []).append((tuple(row.cell), row["size"]))
        finer: dict[tuple[int, int], tuple[int, list[int]]] = {}
        for home, (below, wanted) in probes.items():
            for cell, size in sorted(counts[home]):
                for border in wanted:
                    ahead = border * share - below
                    if not 0 <= ahead < size:
                        continue
                    if last or min(ahead, size - ahead) <= near:
                        borders[border] = cell if 2 * ahead <= size else _after(cell, level)
                    else:
                        finer.setdefault(cell, (below, []))[1].append(border)
                below += size
        probes = finer
    return [borders[b] for b in sorted(borders)]


def with_shards(docs: DataFrame, shards: int, key: Column, tie: Column,
                text_col: str = "text", name: str = "shard") -> DataFrame:
    """``docs`` plus ``name``: a shard number from 0, in the order of ``key`` and ``tie``.

    ``key`` and ``tie`` are columns of whole numbers from 0 to 2**63 - 1.  Sizes
    are UTF-8 bytes of the text plus ``ROW_BYTES``; each border lies within 5% of a
    shard from its exact place, unless one row alone is larger.  Rows of one key share a
    shard where that bound allows it; a larger group is divided.  Null texts are
    empty, an empty table stays empty, and a column called ``name`` is replaced.
    """
    keys = materialized(docs.select(key.alias("key"), tie.alias("tie"),
                                    (text_bytes(F.col(text_col)) + ROW_BYTES).alias("size")))
    borders = shard_borders(keys, shards)
    place = F.struct(key.alias("key"), tie.alias("tie"))
    passed = F.filter(_places(borders), lambda border: border <= place) if borders else F.array()
    return docs.withColumn(name, F.size(passed))


def shard_slots(docs: DataFrame, shards: int, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Each document's shard and its place there, without the text.

    Returns one row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard``
    and ``slot``, which counts from 0 in every shard without gaps.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = with_shards(docs.select(id_col, text_col), shards, text_key(F.col(text_col)),
                       tie_key(F.col(id_col)), text_col).select(
        F.col(id_col).alias("doc_id"), (text_bytes(F.col(text_col)) + ROW_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), "shard",
        text_key(F.col(text_col)).alias("key"), tie_key(F.col(id_col)).alias("tie"))
    placed = with_ordinal(slim, [F.col(c) for c in ("shard", "key", "tie", "doc_id")])
    starts = placed.groupBy("shard").agg(F.min("ordinal").alias("start"))  # a row per shard
    return placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("ordinal") - F.col("start")).alias("slot"))

"""Interleaving of sources by target weight, with proportionate-fair scheduling.

Every source is cut into blocks of equal bytes.  With a target weight w, its k-th
block is released at slot floor((k - 1) / w) and due at slot ceil(k / w).  Taking
the released block with the earliest deadline for every slot keeps each source
within one block of its target share at any point of the order.  The schedule runs
over all blocks with the exact weights, so no error adds up in long mixtures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.common import bound, text_bytes

BLOCK_BYTES = 256 << 10
#: Slots that are scheduled before they are put away.
PERIOD = 1000
#: Blocks of a source whose slots are kept in one row.
ROW_BLOCKS = 64
#: Times this close to a whole slot differ from it only by rounding.
CLOSE = 1e-6
#: Bits of the shuffle key by which running sizes are first added up.
SUM_BITS = 16


def size_weights(sizes: DataFrame, temperature: float) -> DataFrame:
    """Target weight of every source: its bytes to the power ``temperature``."""
    return sizes.select("stream", F.pow(F.col("bytes").cast("double"), temperature).alias("weight"))


def schedule(sources: DataFrame, period: int = PERIOD) -> DataFrame:
    """Slots until a source is used up, from one row per source: ``stream``, ``weight``, ``blocks``.

    Returns ``stream``, ``turn`` (a source's blocks from 0), ``slot`` and ``end``, the
    first slot that a used-up source misses.  Turns are listed a little beyond it.
    """
    total = F.sum("weight").over(Window.partitionBy())  # one row per source
    listed = sources.where("weight > 0").withColumn("weight", F.col("weight") / total).agg(
        F.sort_array(F.collect_list(F.struct("stream", "weight", "blocks"))).alias("streams"),
        F.min(F.ceil((F.col("blocks") + 1) / F.col("weight"))).alias("slots"))

    def step(state: Column, slot: Column) -> Column:
        blocks = F.transform(state["done"], lambda done, i: F.struct(
            (F.floor(done / F.col("streams")[i]["weight"] + CLOSE) > slot).alias("early"),
            F.ceil((done + 1) / F.col("streams")[i]["weight"] - CLOSE).alias("due"), i.alias("i")))
        return bound(F.array_min(blocks)["i"], lambda pick: F.struct(
            F.transform(state["done"], lambda done, i: done + (i == pick).cast("long")).alias("done"),
            F.concat(state["picks"], F.array(F.struct(
                pick.alias("i"), state["done"][pick].alias("turn")))).alias("picks")))

    none = F.array().cast("array<struct<i:int,turn:bigint>>")

    def stretch(state: Column, first: Column) -> Column:
        run = F.aggregate(F.sequence(first, first + (period - 1)),
                          F.struct(state["done"].alias("done"), none.alias("picks")), step)
        return bound(run, lambda ran: F.struct(
            ran["done"].alias("done"), F.concat(state["runs"], F.array(ran["picks"])).alias("runs")))

    start = F.struct(F.transform("streams", lambda s: F.lit(0).cast("long")).alias("done"),
                     F.array().cast("array<array<struct<i:int,turn:bigint>>>").alias("runs"))
    runs = F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("slots"), F.lit(period).cast("long")),
                       start, stretch, lambda state: state["runs"])
    picks = listed.where("slots > 0").select("streams", F.posexplode(runs).alias("run", "picks")).select(
        "streams", "run", F.posexplode("picks").alias("at", "pick")).select(
        F.col("streams")[F.col("pick.i")].alias("source"), F.col("pick.turn").alias("turn"),
        (F.col("run").cast("long") * period + F.col("at")).alias("slot"))
    ends = picks.where("turn = source.blocks").agg(F.min("slot").alias("end"))
    return picks.join(F.broadcast(ends)).select("source.stream", "turn", "slot", "end")


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
          source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
          block_bytes: int = BLOCK_BYTES, period: int = PERIOD) -> DataFrame:
    """``docs`` plus ``mix_slot``, ``mix_seq`` and ``on_target``: their place in the mixture.

    Read in the order of ``mix_slot``, then ``mix_seq``, every source keeps its share
    within one block as long as all sources last; those rows have ``on_target``
    true.  When a source is used up the others close ranks.  Every row has exactly
    one place and none is left out or repeated.

    Shares come from ``weights`` by source name, where a source that is missing or
    not positive comes after all weighted ones, or else from each source's bytes
    to the power ``temperature``.  A null source is a source of its own.  Inside a
    source, rows are in hashed order.  A text larger than a block fills as many
    blocks as it needs.  Null texts take one byte, like the end of any text.
    """
    keyed = docs.withColumns({
        "__stream": F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")),
        "__key": F.xxhash64(id_col, text_col),
        "__size": text_bytes(F.col(text_col)) + 1,
    }).withColumn("__cell", F.shiftright("__key", 64 - SUM_BITS))
    cells = keyed.groupBy("__stream", "__cell").agg(F.sum("__size").alias("__cell_size"))
    ahead = Window.partitionBy("__stream").orderBy("__cell").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = cells.withColumn("__ahead", F.coalesce(F.sum("__cell_size").over(ahead), F.lit(0)))
    sizes = cells.groupBy(F.col("__stream").alias("stream")).agg(F.sum("__cell_size").alias("bytes"))
    if weights is None:
        shares = size_weights(sizes, temperature)
    else:
        known = F.create_map(*[x for name, weight in weights.items()
                               for x in (F.lit(f"={name}"), F.lit(float(weight)))])
        shares = sizes.select("stream", F.coalesce(known[F.col("stream")], F.lit(0.0)).alias("weight"))
    blocks = sizes.select("stream", F.ceil(F.col("bytes") / block_bytes).alias("blocks"))
    shares = shares.join(blocks, "stream")
    plan = schedule(shares, period)

    inside = Window.partitionBy("__stream", "__cell").orderBy("__key", id_col).rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.col("__ahead") + F.coalesce(F.sum("__size").over(inside), F.lit(0))
    spread = keyed.join(offsets, ["__stream", "__cell"]).withColumn("__before", before).withColumn(
        "__block", F.floor(F.col("__before") / block_bytes))
    # Eight bytes for each block of the input, so the plan of a terabyte takes about 32 MB.
    turns = F.broadcast(plan.groupBy(
        F.col("stream").alias("__of"), F.floor(F.col("turn") / ROW_BLOCKS).alias("__part")).agg(
        F.array_sort(F.collect_list("slot")).alias("__at")))
    ends = F.broadcast(plan.agg(F.min("end").alias("__end")))
    # One row per source.  Later blocks follow in the order of their release.
    late = F.broadcast(shares.where("weight > 0").select(
        F.col("stream").alias("__late"), (F.col("weight") / F.sum("weight").over(
            Window.partitionBy())).alias("__weight"),
        F.row_number().over(Window.partitionBy().orderBy("stream")).alias("__i"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("__n")))
    planned = F.get("__at", (F.col("__block") % ROW_BLOCKS).cast("int"))
    after = F.col("__end") + F.floor(F.least(
        F.col("__block") / F.col("__weight"), F.lit(1e15))) * F.col("__n") + F.col("__i") - 1
    slot = F.when(planned < F.col("__end"), planned).otherwise(after)
    placed = spread.join(turns, (F.col("__stream") == F.col("__of")) & (
        F.floor(F.col("__block") / ROW_BLOCKS) == F.col("__part")), "left").join(
        late, F.col("__stream") == F.col("__late"), "left").join(ends)
    return placed.select(
        *[docs[c] for c in docs.columns],
        F.coalesce(slot, F.lit((1 << 63) - 1)).alias("mix_slot"),
        F.col("__before").alias("mix_seq"),
        F.coalesce(slot < F.col("__end"), F.lit(False)).alias("on_target"))

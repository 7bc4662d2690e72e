"""Near-duplicates by an inverted join on pairs of MinHash signature coordinates.

1. Each text becomes its set of word shingles, and texts with equal sets become
   one node, so thousands of copies cost as much as one.
2. A node has ``coordinates`` MinHash values.  The coordinates are dealt to
   ``min_matches - 1`` groups, so two nodes that agree in ``min_matches`` of them
   agree twice in some group.
3. A node is therefore posted under the values of every two coordinates of a group,
   and lists that hold no other node are dropped.  Unrelated texts often share one
   value, the more of them the larger the corpus, but seldom two given ones.
4. Large groups are gathered first, without expanding a list into all its pairs.
   Its members are compared with a few leaders: first the member whose values are
   shared most, in later passes members drawn by hash, anew for every list.
   Agreeing coordinates are counted on the spot, in digests of one byte a coordinate
   that travel with the postings.  The best leaders of a text are confirmed on the
   full shingle sets.  Lists whose members are all in one group are closed.
5. When such passes bring few new links, or links that hardly lessen the pairs still to
   be compared, as among many texts that nearly reach the threshold, leaders no longer
   pay, and every list still open is compared whole:
   all its pairs from different groups are counted, and all that agree often enough
   are confirmed.  So the leaders only save work, and no link depends on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import free_unused, materialized
from marquee.llm.components import components
from marquee.llm.words import join_hash, mix, word_hashes

Batches = Iterator[pa.RecordBatch]

COORDINATES = 32
MIN_MATCHES = 15
#: Members of each posting list that the others are compared with in one later pass.
LEADERS = 6
#: Leaders of the later passes that are confirmed for one text and pass.
CONFIRMED = 3
#: Share of the first pass's links below which a pass is the last one with leaders.
FEW_LINKS = 0.01
#: Share of the pairs still to be compared that a pass must get below for another one to follow.
LITTLE_SAVED = 0.9
#: Members of a list, and members outside its largest group, that one row compares.
BLOCK = 1000
#: Bits by which pairs that differ too much are told before their full sets are read.
PARITIES = 1024
#: Pairs of members that are counted at once.
PAIRS_AT_ONCE = 1 << 18
#: Candidate pairs (two ids each) that are sent to every executor; more are shuffled.
BROADCAST_PAIRS = 500_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``width`` words has its whole word sequence as one
    shingle, and a text without words has none.
    """
    for _, offsets, hashes in word_hashes(texts):
        grams = hashes
        for step in range(1, width):
            grams = join_hash(grams[:-1], hashes[step:]) if len(grams) else grams
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
            if stop - start >= width:
                yield np.unique(grams[start:stop - width + 1])
            elif stop > start:
                short = hashes[start:start + 1]
                for word in range(start + 1, stop):
                    short = join_hash(short, hashes[word:word + 1])
                yield mix(short + np.uint64(stop - start))
            else:
                yield hashes[:0]


def _describe(width: int, coordinates: int) -> Callable[[Batches], Batches]:
    """Set size, 128-bit set fingerprint, signature and parities of every text.

    A signature is one whole number for each coordinate: its number, then its value.
    """
    places = np.arange(coordinates, dtype=np.int64) << 32
    seeds = np.random.default_rng(7).integers(1, 1 << 63, (2, coordinates), dtype=np.uint64)
    flips, factors = seeds[0], seeds[1] | np.uint64(1)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            sizes, marks, signatures, parities = [], [], [], []
            for grams in shingle_sets(batch.column(1), width):
                sizes.append(len(grams))
                if not len(grams):
                    marks.append(None)
                    signatures.append(None)
                    parities.append(None)
                    continue
                marks.append(np.array([mix(grams).sum(dtype=np.uint64),
                                       mix(grams ^ flips[0]).sum(dtype=np.uint64)]).tobytes())
                low = [((grams ^ a) * b).min() for a, b in zip(flips, factors, strict=True)]
                signatures.append(places + (np.array(low) >> np.uint64(32)).astype(np.int64))
                parities.append(_parities(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
                 *[pa.array(x, pa.list_(pa.int64())) for x in (signatures, parities)]],
                ["doc_id", "n_shingles", "mark", "signature", "parities"])

    return run


def _parities(grams: np.ndarray) -> np.ndarray:
    """Whether the set has an odd number of shingles in each of ``PARITIES`` hash places.

    Two sets differ in at least as many shingles as they do in these bits.
    """
    odd = np.bincount((grams % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _full_sets(width: int) -> Callable[[Batches], Batches]:
    """The shingle set of every text, under the node the text stands for."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.tobytes() for x in shingle_sets(batch.column(1), width)],
                                           pa.binary())], ["node", "value"])

    return run


def _confirmed(percent: int) -> Callable[[Batches], Batches]:
    """Keep the pairs whose full sets overlap by ``percent`` of their union."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            good = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            if any(good):
                yield batch.select([0, 1]).filter(pa.array(good))

    return run


def _digest(signature: Column) -> Column:
    """Eleven bits of every coordinate's value with the coordinate's number, in two bytes each."""
    return F.transform(signature, lambda value: (F.shiftright(value, 32) * 2048 + value.bitwiseAND(
        F.lit(2047)) - 32768).cast("short"))


def _tokens(signature: Column, coordinates: int, min_matches: int) -> Column:
    """Hashes of coordinate pairs; signatures with ``min_matches`` equal values share one."""
    groups = max(min_matches - 1, 0)
    pairs = [(i, j) for i in range(coordinates)
             for j in (range(i + groups, coordinates, groups) if groups else [i])]
    return F.array(*[F.xxhash64(signature[i], signature[j]) for i, j in pairs])


def _postings(nodes: DataFrame, coordinates: int, min_matches: int) -> DataFrame:
    """Postings (node, size, weight, digest, token) of all nodes that can have a match."""
    posted = nodes.select("node", F.explode(
        _tokens(F.col("signature"), coordinates, min_matches)).alias("token"))
    shared = posted.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A node has one row per coordinate pair at most, so these arrays are short.
    met = posted.join(shared, "token").groupBy("node").agg(
        F.collect_list("token").alias("tokens"), F.sum("n").alias("weight"))
    return met.join(nodes, "node").select(
        "node", "n_shingles", "weight", _digest(F.col("signature")).alias("digest"),
        F.explode("tokens").alias("token"))


def _lists(postings: DataFrame) -> DataFrame:
    """Length ``n`` and largest group ``most`` (n, part) of the lists with several groups."""
    return postings.groupBy("token", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("token").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "part")).alias("most")).where("n > most.n")


def _open_lists(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Postings, with each node's group as ``part``, of lists that can still bring a link.

    ``others`` counts the members outside the list's largest group.
    """
    parted = postings.drop("part", "others").join(labels, "node", "left").withColumn(
        "part", F.coalesce("component", "node")).drop("component")
    return parted.join(_lists(parted).select("token", (F.col("n") - F.col("most.n")).alias("others")), "token")


def _candidates(postings: DataFrame, turn: int, percent: int, min_matches: int) -> DataFrame:
    """Pairs (a, b) of texts with the best leaders of their lists, from other groups.

    Half of the later leaders are drawn among the members, half among the groups,
    so that neither a large group nor many small ones hide the others.
    """
    ranks = [F.struct(-F.col("weight"), "node")] if turn == 0 else [
        F.struct(F.xxhash64("part" if i % 2 else "node", "token", F.lit(turn * LEADERS + i)),
                 F.xxhash64("node", F.lit(turn))) for i in range(LEADERS)]
    leader = F.struct("node", "n_shingles", "part", "digest")
    tops = postings.groupBy("token").agg(
        F.array_distinct(F.array(*[F.min_by(leader, rank) for rank in ranks])).alias("tops"))
    alike = lambda top: (top["part"] != F.col("part")) & (
        100 * F.least(F.col("n_shingles"), top["n_shingles"])
        >= percent * F.greatest(F.col("n_shingles"), top["n_shingles"]))
    # One leader of each list goes on, so a posting stays one row however many it meets.
    met = postings.join(tops, "token").select("node", F.array_max(F.transform(
        F.filter("tops", alike), lambda top: F.struct(
            F.size(F.array_intersect("digest", top["digest"])).alias("same"),
            top["node"].alias("node")))).alias("best"))
    place = F.pmod(F.xxhash64("best.node"), F.lit(1 if turn == 0 else CONFIRMED))
    best = met.groupBy("node", place.alias("place")).agg(F.max("best").alias("best")).where(
        F.col("best.same") >= min_matches)
    return best.select(F.least("node", "best.node").alias("a"),
                       F.greatest("node", "best.node").alias("b")).distinct()


def _agreeing(percent: int, min_matches: int) -> Callable[[Batches], Batches]:
    """All pairs (a, b) of the members of each row that may be linked, from other groups."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            members = batch.column(0).flatten()
            node, size, part, outer, digest, parities = (members.field(i) for i in range(6))
            size, part = size.to_numpy(), part.to_numpy()
            digest = digest.flatten().to_numpy().reshape(len(members), -1)
            parities = parities.flatten().to_numpy().view(np.uint64).reshape(len(members), -1)
            lengths = batch.column(0).value_lengths().to_numpy()
            first = np.repeat(np.cumsum(lengths) - lengths, lengths)
            # Each member outside its list's largest group meets the whole list.
            right = np.flatnonzero(outer.to_numpy(zero_copy_only=False))
            meets = np.repeat(lengths, lengths)[right].astype(np.int64)
            ends = np.cumsum(meets)
            cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, PAIRS_AT_ONCE))
            for start, stop in zip(cuts, [*cuts[1:], len(right)], strict=True):
                n = meets[start:stop]
                b = np.repeat(right[start:stop], n)
                a = np.arange(len(b)) - np.repeat(np.cumsum(n) - n - first[right[start:stop]], n)
                near = (part[a] != part[b]) & (100 * np.minimum(size[a], size[b])
                                               >= percent * np.maximum(size[a], size[b]))
                a, b = a[near], b[near]
                near = (digest[a] == digest[b]).sum(axis=1) >= min_matches
                a, b = a[near], b[near]
                # Sets that overlap by p percent differ in (100 - p) / (100 + p) of their sizes.
                differ = np.bitwise_count(parities[a] ^ parities[b]).sum(axis=1, dtype=np.int64)
                near = (100 + percent) * differ <= (100 - percent) * (size[a] + size[b])
                if near.any():
                    yield pa.RecordBatch.from_arrays(
                        [node.take(pa.array(a[near])), node.take(pa.array(b[near]))], ["a", "b"])

    return run


def _all_candidates(postings: DataFrame, sets: DataFrame, percent: int, min_matches: int) -> DataFrame:
    """Every pair (a, b) from different groups that meets in a list and may be linked.

    A long list is cut into blocks: one side are all its members, the other those
    outside its largest group, as a pair inside that group needs no comparison.
    """
    outer = F.col("part") != F.col("most.part")
    rows = F.ceil(F.col("n") / BLOCK).cast("int")
    columns = F.ceil((F.col("n") - F.col("most.n")) / BLOCK).cast("int")
    row, column = F.pmod(F.xxhash64("node"), rows).cast("int"), F.pmod(F.hash("node"), columns)
    cells = F.transform(F.sequence(F.lit(0), columns - 1), lambda i: F.struct(
        row.alias("row"), i.alias("column")))
    crossed = F.transform(F.sequence(F.lit(0), rows - 1), lambda i: F.struct(
        i.alias("row"), column.alias("column")))
    member = F.struct("node", "n_shingles", F.xxhash64("part").alias("part"), outer.alias("outer"),
                      F.transform("digest", lambda x: (F.pmod(x, F.lit(256)) - 128).cast("byte")).alias("digest"),
                      "parities")
    known = sets.groupBy("node").agg(F.first("parities").alias("parities"))
    blocks = postings.join(known, "node").join(_lists(postings), "token").select(
        "token", F.explode(F.when(outer, F.array_union(cells, crossed)).otherwise(cells)).alias("cell"),
        member.alias("member")).groupBy("token", "cell").agg(F.collect_list("member").alias("members"))
    pairs = blocks.select("members").mapInArrow(_agreeing(percent, min_matches), postings.select(
        F.col("node").alias("a"), F.col("node").alias("b")).schema)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _side_by_side(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``pairs`` (a, b) with the shingle sets of both nodes as ``left`` and ``right``.

    Sets are built only for the texts (node, text) that some pair needs.  Those are found
    without a shuffle of texts as long as the pairs are few enough to be sent to every
    executor; that is counted first.
    """
    asked = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    nodes = asked.select("node").distinct()
    if pairs.count() <= BROADCAST_PAIRS:
        asked, nodes = F.broadcast(asked), F.broadcast(nodes)
    sets = texts.join(nodes, "node", "left_semi").mapInArrow(_full_sets(width), texts.select(
        "node", F.lit(None).cast("binary").alias("value")).schema)
    value = lambda side: F.first(F.when(F.col("node") == F.col(side), F.col("value")), True)
    return sets.join(asked, "node").groupBy("a", "b").agg(
        value("a").alias("left"), value("b").alias("right"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80, coordinates: int = COORDINATES,
                    min_matches: int = MIN_MATCHES) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent`` / 100.

    Texts are sets of ``width``-word shingles, words split at ASCII white space
    with A-Z lower-cased.  Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id that can be reached over links,
    the row's own included) and ``kept``.  Null and blank texts have no shingles
    and link with nothing.  Rows that repeat an id count as one document.  A row
    without an id joins the group of its text but never names it, so a group of
    such rows alone has a null ``component_id`` and its rows are kept.
    ``coordinates`` is 32 at most.
    """
    if not min_matches <= coordinates <= 32:
        raise ValueError("coordinates must be between min_matches and 32")
    described = materialized(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col)).mapInArrow(
        _describe(width, coordinates), docs.select(
            F.col(id_col).alias("doc_id"), F.lit(0).cast("long").alias("n_shingles"),
            F.lit(None).cast("binary").alias("mark"),
            F.lit(None).cast("array<long>").alias("signature"),
            F.lit(None).cast("array<long>").alias("parities")).schema))
    nodes = described.where("mark IS NOT NULL").groupBy("mark").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"),
        F.first("parities").alias("parities"),
        F.first("n_shingles").alias("n_shingles"))
    named = nodes.where("node IS NOT NULL").dropDuplicates(["node"])
    postings = materialized(_postings(named, coordinates, min_matches).withColumn(
        "part", F.col("node")))
    free_unused(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))

    labels = named.select("node", F.col("node").alias("component")).where("false")

    def link(pairs: DataFrame) -> int:
        """Join the groups of all pairs that the full sets confirm; how many there are."""
        nonlocal labels
        met = materialized(pairs)
        found = materialized(_side_by_side(met, texts, width).mapInArrow(_confirmed(percent), met.schema))
        free_unused(docs.sparkSession)
        if links := found.count():
            labels = components(found.union(labels.toDF("a", "b")))
        return links

    def narrow() -> int:
        """Keep the lists that are still open, and free what earlier passes left on disk.

        Returns how many pairs there are to count when these lists are compared whole.
        """
        nonlocal postings
        postings = materialized(_open_lists(postings, labels))
        free_unused(docs.sparkSession)
        return postings.agg(F.sum("others")).first()[0] or 0

    first = links = link(_candidates(postings, 0, percent, min_matches))
    left, turn = narrow(), 1
    saves = left > 0
    while saves and links > FEW_LINKS * first:
        links = link(_candidates(postings, turn, percent, min_matches))
        before, left = left, narrow()
        saves = left < LITTLE_SAVED * before
        turn += 1
    if left:
        link(_all_candidates(postings, named.select("node", "parities"), percent, min_matches))
    own = nodes.select("mark", "node")
    own = own.join(labels, "node", "left").select(
        "mark", F.coalesce("component", "node").alias("group_id"))
    component = F.when(F.col("mark").isNull(), F.col("doc_id")).otherwise(F.col("group_id"))
    return described.join(own, "mark", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (F.col("doc_id").eqNullSafe(component)).alias("kept"))

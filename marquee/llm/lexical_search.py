"""The best documents for each of a set of items by word overlap, with exact scores.

A document is a sparse vector of term weights that depend on the term's frequency and
the document's length; an item is a sparse vector of rare-term weights; the score is
their inner product in whole numbers.

Every task builds a ball tree over each block of documents it reads.  A ball is a
centroid and the radius that holds all its documents, so no inner product inside it
exceeds ``<item, centroid> + |item| * radius``.  Balls are opened best first, and the
search of a tree ends when no bound reaches the item's current last place.  Bounds are
computed in floating point and raised by more than its rounding error; leaves are
scored in integers, so the result is exact.  Best places are carried from tree to tree.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import text_bytes

Batches = Iterator[pa.RecordBatch]

#: Documents under one tree, and under one leaf.
TREE_ROWS = 4096
LEAF_ROWS = 128
#: Term occurrences under one tree; a longer document has a tree of its own.
TREE_TERMS = 1 << 20
#: Text bytes of the items that are searched in one pass over the documents.
ITEM_BYTES = 1 << 20
#: Relative margin by which bounds are raised, far above double rounding.
MARGIN = 1e-9
#: Terms are runs of ASCII letters, digits and bytes of other characters.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
              for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, with only A-Z lower-cased."""
    return text.translate(_FOLD).split()


def _texts(column: pa.Array) -> Iterator[bytes]:
    for value in column.cast(pa.large_binary()).fill_null(b""):
        yield value.as_py()


def _statistics(places: dict[bytes, int]) -> Callable[[Batches], Batches]:
    """Documents that hold each item term; under -1 all with a term, under -2 all terms."""

    def run(batches: Batches) -> Batches:
        holding = np.zeros(len(places) + 2, np.int64)
        for batch in batches:
            for text in _texts(batch.column(0)):
                if found := terms(text):
                    holding[-1] += 1
                    holding[-2] += len(found)
                    held = places.keys() & set(found)
                    holding[[places[term] for term in held]] += 1
        keys = np.append(np.arange(len(places)), [-2, -1])
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(holding)], ["place", "n"])

    return run


class Rows:
    """Sparse rows: ``places`` and ``weights`` of row i lie between ``starts[i]`` and ``starts[i + 1]``."""

    def __init__(self, sizes: np.ndarray, places: np.ndarray, weights: np.ndarray):
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.places, self.weights = places, weights

    def take(self, rows: np.ndarray) -> Rows:
        sizes = self.starts[rows + 1] - self.starts[rows]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes)
        return Rows(sizes, self.places[at], self.weights[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of every row and a dense vector; exact if both are whole numbers."""
        values = self.weights * dense[self.places]
        if values.dtype.kind == "f":  # summed row by row, so no row takes on another's rounding
            rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
            return np.bincount(rows, values, len(self.starts) - 1)
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.starts[1:]] - total[self.starts[:-1]]


class BallTree:
    """Balls over sparse rows; a leaf keeps the numbers of its rows."""

    def __init__(self, rows: Rows, scale: np.ndarray, leaf_rows: int = LEAF_ROWS):
        # Distances are taken after scaling each place by the root of its term weight: an
        # inner product does not change, and frequent terms no longer widen the balls.
        scaled = Rows(np.diff(rows.starts), rows.places, rows.weights * scale[rows.places])
        self.centroids, self.radii, self.children, self.leaves = [], [], [], []
        self._build(scaled, np.arange(len(rows.starts) - 1), len(scale), leaf_rows)
        self.centroids, self.radii = np.array(self.centroids), np.array(self.radii)

    def _build(self, scaled: Rows, members: np.ndarray, width: int, leaf_rows: int) -> int:
        own = scaled.take(members)
        centre = np.bincount(own.places, own.weights, width) / len(members)
        squares = Rows(np.diff(own.starts), own.places, own.weights ** 2).dot(np.ones(width))
        norm = centre @ centre
        away = np.maximum(squares - 2 * own.dot(centre) + norm, 0)
        # The difference of squares loses digits, so its error is added before the root.
        slack = MARGIN * (squares.max() + norm)
        node = len(self.radii)
        self.centroids.append(centre)
        self.radii.append(np.sqrt(away.max() + slack))
        self.children.append(())
        self.leaves.append(members if len(members) <= leaf_rows else None)
        if len(members) > leaf_rows:
            # Cut at the median along the line from the farthest row to the one farthest from it.
            dense = lambda i: np.bincount(own.places[own.starts[i]:own.starts[i + 1]],
                                          own.weights[own.starts[i]:own.starts[i + 1]], width)
            first = dense(away.argmax())
            second = dense((squares - 2 * own.dot(first)).argmax())
            order = np.argsort(own.dot(second - first), kind="stable")
            half = len(order) // 2
            self.children[node] = tuple(self._build(scaled, members[part], width, leaf_rows)
                                        for part in (order[:half], order[half:]))
        return node

    def bounds(self, places: np.ndarray, scaled_item: np.ndarray) -> np.ndarray:
        """For every ball, a number that no inner product with the item inside it exceeds."""
        length = np.sqrt(scaled_item @ scaled_item)
        reach = self.centroids[:, places] @ scaled_item + length * self.radii
        return reach * (1 + MARGIN) + 1


def _search(places: dict[bytes, int], weights: np.ndarray, items: list[tuple[int, np.ndarray, np.ndarray]],
            documents: int, all_terms: int, k: int, tree_rows: int) -> Callable[[Batches], Batches]:
    """The ``k`` best documents of every item among the rows of one task."""
    scale = np.sqrt(weights.astype(float))
    dense = np.zeros(len(places), np.int64)

    def search_tree(ids: list[int], counted: list[dict], lengths: list[int], best: list[list]) -> None:
        sizes = np.array([len(c) for c in counted])
        where = np.fromiter((p for c in counted for p in c), np.int64, sizes.sum())
        tf = np.fromiter((n for c in counted for n in c.values()), np.int64, sizes.sum())
        length = 75 + 25 * np.array(lengths, np.int64) * documents // all_terms
        impact = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(length, sizes))
        rows, ids = Rows(sizes, where, impact), np.array(ids, np.int64)
        tree = BallTree(rows, scale)
        leaves: dict[int, Rows] = {}
        for top, (_, own, counts) in zip(best, items, strict=True):
            reach = tree.bounds(own, counts * scale[own])
            dense[own] = counts * weights[own]
            queue = [(-reach[0], 0)]
            # Places hold (score, -doc_id), worst first; a tie may still win by its id.
            while queue and (len(top) < k or -queue[0][0] >= top[0][0]):
                node = heapq.heappop(queue)[1]
                for child in tree.children[node]:
                    heapq.heappush(queue, (-reach[child], child))
                members = tree.leaves[node]
                if members is None:
                    continue
                if node not in leaves:
                    leaves[node] = rows.take(members)
                scores = leaves[node].dot(dense)
                for i in np.flatnonzero(scores >= max(top[0][0] if len(top) == k else 1, 1)):
                    entry = (int(scores[i]), -int(ids[members[i]]))
                    if len(top) < k:
                        heapq.heappush(top, entry)
                    elif entry > top[0]:
                        heapq.heapreplace(top, entry)
            dense[own] = 0

    def run(batches: Batches) -> Batches:
        best: list[list] = [[] for _ in items]
        ids, counted, lengths, held = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1)), strict=True):
                found = terms(text)
                counts = Counter(found)
                own = {places[term]: counts[term] for term in places.keys() & counts.keys()}
                if own and doc_id is not None:
                    ids.append(doc_id)
                    counted.append(own)
                    lengths.append(len(found))
                    held += len(own)
                if len(ids) == tree_rows or held > TREE_TERMS:
                    search_tree(ids, counted, lengths, best)
                    ids, counted, lengths, held = [], [], [], 0
        if ids:
            search_tree(ids, counted, lengths, best)
        out = [(item, -doc, score) for (item, *_), top in zip(items, best, strict=True)
               for score, doc in top]
        columns = zip(*out, strict=True) if out else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         ["item", "doc_id", "score"])

    return run


def _best(documents: DataFrame, texts: list[tuple[int, bytes]], k: int, tree_rows: int) -> DataFrame:
    """(item, doc_id, score) of the best documents that each task found for one set of items."""
    counted = [(number, Counter(terms(text))) for number, text in texts]
    places = {term: i for i, term in enumerate(sorted(set().union(*[c for _, c in counted])))}
    held = dict(documents.select("text").mapInArrow(_statistics(places), "place long, n long")
                .groupBy("place").agg(F.sum("n")).collect())
    n, all_terms = held.pop(-1, 0), held.pop(-2, 0)
    df = np.array([held.get(i, 0) for i in range(len(places))], np.int64)
    weights = np.floor(1000 * np.log((2 * n + 2) / (2 * df + 1))).astype(np.int64)
    items = [(number, np.array([places[t] for t in c], np.int64), np.array(list(c.values()), np.int64))
             for number, c in counted if c]
    return documents.select("doc_id", "text").mapInArrow(
        _search(places, weights, items, n, max(all_terms, 1), k, tree_rows),
        "item long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                   item_bytes: int = ITEM_BYTES, tree_rows: int = TREE_ROWS) -> DataFrame:
    """The ``k`` highest-scoring documents of every item, with a score above 0.

    Returns the item's id, ``rank`` from 1, ``doc_id`` and ``score``; equal scores are
    ordered by id.  A null or empty text has no terms: such a document is never found
    and such an item finds nothing.  Repeated documents are ranked each on their own.
    Items that agree in id and text count once; an id with several texts is one item
    with all their terms.  Documents without an id count in the term statistics but are
    not listed.  Items are searched in sets of about ``item_bytes`` of text, each in two
    passes over the documents, so the memory for items is bounded.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).where(
        F.col("text").isNotNull()).distinct().groupBy("id").agg(
        F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    sets = max(-(-(asked.agg(F.sum(text_bytes(F.col("text")))).first()[0] or 0) // item_bytes), 1)
    dealt = asked.withColumn("set", F.pmod(F.xxhash64("id"), F.lit(sets)))
    found = None
    for number in range(sets):
        rows = dealt.where(F.col("set") == number).select("id", "text").collect()
        names = asked.sparkSession.createDataFrame(
            [(i, row["id"]) for i, row in enumerate(rows)],
            asked.select(F.lit(0).cast("long").alias("item"), F.col("id").alias(item_col)).schema)
        part = _best(docs, [(i, row["text"].encode()) for i, row in enumerate(rows)], k, tree_rows).join(
            F.broadcast(names), "item").select(item_col, "doc_id", "score")
        found = part if found is None else found.union(part)
    place = Window.partitionBy(item_col).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select(
        item_col, "rank", "doc_id", "score")

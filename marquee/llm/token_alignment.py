"""Alignment of two tokenizers' tokens: a byte-level BPE and a SentencePiece model.

Both report the span of text that a token covers.  The spans are coarse cuts: where a
character is split over several tokens, or spelled as single bytes, they only tell which
character it is, and the token's own decoded bytes tell how much of it the token holds.
Offsets in bytes where tokens of both end cut a text into groups, and the two tokens
that end there are linked.

No token of either vocabulary reaches over a single space between two other characters
into the next word (this is checked when the tokenizers are loaded).  So a text is a row
of words, and every task aligns each different word once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.session import fresh_path

Batches = Iterator[pa.RecordBatch]

#: A single space between characters that are not white space: no token crosses it.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Different words whose alignment a task remembers.
KNOWN_WORDS = 400_000
#: Most frequent token pairs that are sent to every executor; the others are joined by shuffle.
COMMON_PAIRS = 500_000
SPACE = "▁"
_SECOND = (1 << 32) - 1


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Bytes with a visible Latin-1 character are written as it, the others in order from U+0100.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ends(starts: np.ndarray, stops: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes, from its span and the size of its decoded bytes.

    A span's end is exact unless the next token starts inside the same character.  Then
    the bytes are counted on from the last exact end.
    """
    exact = np.append(starts[1:] >= stops[:-1], True) & (stops > np.append(-1, stops[:-1]))
    counted = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(exact, np.arange(len(stops)), -1))
    from_start = last < 0
    return np.where(from_start, counted, stops[last] + counted - counted[last])


class Aligner:
    """Aligns words and remembers them by number."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        self.first = Tokenizer.from_str(byte_bpe)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet = _byte_alphabet()
        entries = {i: entry for entry, i in self.first.get_vocab(with_added_tokens=False).items()}
        # An entry outside the byte alphabet is never produced from plain text.
        self.first_bytes = [bytes(alphabet.get(c, 0) for c in entries.get(i, "")) for i in range(max(entries) + 1)]
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(name[3:5], 16)]) if self.second.is_byte(i)
                             else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        self.first_sizes = np.array([len(x) for x in self.first_bytes])
        self.second_sizes = np.array([len(x) for x in self.second_bytes])
        self.names = [str(i) for i in range(max(len(self.first_bytes), len(names)))]
        split = json.loads(byte_bpe).get("pre_tokenizer") or {}
        self.cut = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not any(
            CUT.search(x.decode("utf-8", "ignore")) for x in [*self.first_bytes, *self.second_bytes])
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.links: list[np.ndarray] = []
        self.sizes: list[tuple[int, int]] = []

    def words(self, text: str) -> np.ndarray:
        """Numbers of the words of a text, in order."""
        parts = CUT.split(text) if self.cut else [text]
        new = set(parts).difference(self.numbers)
        # White space at the ends of a text would run into that of a neighbour.
        for word in {parts[0], parts[-1]} & new:
            if word[0].isspace() or word[-1].isspace():
                self._learn([word])
                new.remove(word)
        if new:
            self._learn(list(new))
        return np.fromiter(map(self.numbers.__getitem__, parts), np.int64, len(parts))

    def _learn(self, new: list[str]) -> None:
        """Align words that were not met before, all in one text."""
        text = " " + " ".join(new)
        raw = text.encode()
        first = self.first.encode(text, add_special_tokens=False)
        pieces = self.second.encode(text[1:], return_type="proto", num_threads=1).pieces
        a, b = first.ids, [piece.id for piece in pieces]
        if not (b"".join(map(self.first_bytes.__getitem__, a)) == raw
                == b"".join(map(self.second_bytes.__getitem__, b))):
            if len(new) > 1:  # find the words that a tokenizer alters
                self._learn(new[:len(new) // 2])
                self._learn(new[len(new) // 2:])
            else:
                self._remember(new[0], None, np.zeros(0, np.int64), (0, 0))
            return
        spans = np.array(first.offsets)
        if len(raw) > len(text):  # from characters to bytes
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
            spans = np.concatenate([[0], np.cumsum(widths)])[spans]
        a_ids, b_ids = np.array(a), np.array(b)
        a_ends = _ends(spans[:, 0], spans[:, 1], self.first_sizes[a_ids])
        # The second tokenizer adds the first space itself and does not count it.
        b_stops = np.array([piece.end for piece in pieces]) + 1
        b_ends = _ends(np.append(0, b_stops[:-1]), b_stops, self.second_sizes[b_ids])
        shared, a_at, b_at = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        links = a_ids[a_at] << 32 | b_ids[b_at]
        a_text, b_text = [self.names[i] for i in a], [self.names[i] for i in b]
        a_cuts, b_cuts = [0, *(a_at + 1).tolist()], [0, *(b_at + 1).tolist()]
        groups = [f"{','.join(a_text[i:k])}|{','.join(b_text[j:m])}"
                  for (i, k), (j, m) in zip(pairwise(a_cuts), pairwise(b_cuts), strict=True)]
        # Both tokenizers end a token at the end of every word.
        stops = np.cumsum([len(word.encode()) + 1 for word in new])
        ends = (np.searchsorted(shared, stops) + 1).tolist()
        for word, (start, stop) in zip(new, pairwise([0, *ends]), strict=True):
            self._remember(word, ";".join(groups[start:stop]), links[start:stop],
                           (a_cuts[stop] - a_cuts[start], b_cuts[stop] - b_cuts[start]))

    def _remember(self, word: str, groups: str | None, links: np.ndarray, sizes: tuple[int, int]) -> None:
        self.numbers[word] = len(self.groups)
        self.groups.append(groups)
        self.links.append(links)
        self.sizes.append(sizes)


@lru_cache(maxsize=1)
def _aligner(byte_bpe: str, pieces: bytes) -> Aligner:
    """The aligner, kept by a Python worker for its next tasks."""
    return Aligner(byte_bpe, pieces)


def _align_texts(byte_bpe: str, pieces: bytes) -> Callable[[Batches], Batches]:
    """Token counts, digest of the groups, and counted links of every text."""

    def aligned(aligner: Aligner, text: str | None) -> tuple:
        nothing = (0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))
        if not text:
            return nothing
        words = aligner.words(text)
        groups = [aligner.groups[i] for i in words]
        if None in groups:
            return nothing
        found, times = np.unique(words, return_counts=True)
        links = [aligner.links[i] for i in found]
        pairs, where = np.unique(np.concatenate(links), return_inverse=True)
        counts = np.bincount(where, np.repeat(times, [len(x) for x in links])).astype(np.int64)
        n_a, n_b = times @ np.array([aligner.sizes[i] for i in found])
        return n_a, n_b, counts.sum(), hashlib.sha256(";".join(groups).encode()).hexdigest(), pairs, counts

    def run(batches: Batches) -> Batches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
        aligner = _aligner(byte_bpe, pieces)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # bounds the links held at once
                part = batch.slice(start, 500)
                rows = []
                for text in part.column(2):
                    if len(aligner.groups) > KNOWN_WORDS:
                        aligner.forget()
                    rows.append(aligned(aligner, text.as_py()))
                n_a, n_b, n_groups, digest, pairs, counts = zip(*rows, strict=True)
                links = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32()),
                    pa.StructArray.from_arrays([np.concatenate(pairs), np.concatenate(counts)], ["pair", "n"]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *[pa.array(c, pa.int64()) for c in (n_a, n_b, n_groups)],
                     pa.array(digest), links],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return run


def _pair_counts(links: DataFrame) -> DataFrame:
    """(pair, count, best): links of each token pair, and whether its second token has no commoner one."""
    same = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(_SECOND)))
    return links.groupBy("pair").agg(F.sum("n").alias("count")).withColumn(
        "best", (F.col("count") == F.max("count").over(same)).cast("long"))


def _common_from(pairs: DataFrame, most: int) -> int:
    """The lowest power of two that at most ``most`` pairs reach with their count."""
    sizes = dict(pairs.groupBy(F.floor(F.log2("count")).cast("int")).count().collect())
    total, power = 0, max(sizes, default=-1) + 1
    while power and total + sizes.get(power - 1, 0) <= most:
        power -= 1
        total += sizes.get(power, 0)
    return 1 << power


def align_tokens(docs: DataFrame, byte_bpe_path: str, pieces_path: str, id_col: str = "doc_id",
                 text_col: str = "text", common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How two tokenizers' tokens line up in every text, and how usual their links are.

    ``byte_bpe_path`` is a byte-level BPE of the ``tokenizers`` library, ``pieces_path`` a
    SentencePiece model.  Both encode a space and the text, strings of special tokens as
    plain text.  One row per input row: ``doc_id``; tokens ``n_a`` and ``n_b``; ``n_groups``
    between shared ends; ``n_links``; ``n_best``, links whose pair is the most frequent of
    all that hold its second token; ``count_sum``, the pairs' corpus counts summed over the
    links; ``groups_sha256``, digest of the token ids by group.  A text that is null,
    empty, or altered by a tokenizer has no tokens: zeros and an empty digest.  Repeated
    rows count each time; an empty table gives an empty result.
    """
    with open(byte_bpe_path, encoding="utf-8") as first, open(pieces_path, "rb") as second:
        align = _align_texts(first.read(), second.read())
    spark = docs.sparkSession
    path = fresh_path(spark, "token-alignment")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    rows.mapInArrow(align, f"row long, doc_id {id_type}, n_a long, n_b long, n_groups long, groups_sha256 string, "
                           "links array<struct<pair: long, n: long>>").write.parquet(path)
    stored = spark.read.parquet(path)
    links = stored.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counts_path = f"{path}-pairs"
    _pair_counts(links).write.parquet(counts_path)
    pairs = spark.read.parquet(counts_path)
    # Few pairs make up most links; they are looked up where the links are, so that no
    # frequent pair gathers its links in one task.  Only links of rare pairs are moved.
    common_from = _common_from(pairs, common_pairs)
    common = F.broadcast(pairs.where(F.col("count") >= common_from))
    known = links.join(common, "pair")
    if common_from > 1:
        rare = links.join(common, "pair", "left_anti").join(
            pairs.where(F.col("count") < common_from), "pair")
        known = known.unionByName(rare)
    sums = known.groupBy("row").agg(F.sum(F.col("n") * F.col("best")).alias("n_best"),
                                    F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    number = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return stored.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), number("n_best"),
        number("count_sum"), "groups_sha256")

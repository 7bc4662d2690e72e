"""Log-probabilities of texts under a smoothed n-gram backoff automaton.

The automaton's states are the contexts seen in the training texts.  From a
state, a word either follows an arc of its own or the failure arc to the next
shorter context, whose weight is what smoothing leaves for unseen words.  The
automaton is not stored as a graph: a state is the count of a context, and the arcs
of all words of a block are weighed together, those of the shortest contexts first.
This gives the sums of a walk from left to right.

The model of a large corpus fits no single machine, so it is never gathered.
Texts are dealt into blocks of bounded size.  Each block asks for the counts of
its own distinct n-grams, the requests meet by n-gram hash, where they are
summed over the whole corpus, and each block gets back the part of the automaton
that its texts can visit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import materialized, text_bytes
from marquee.llm.words import join_hash, word_hashes

#: Text bytes a task holds at once.
BLOCK_BYTES = 16 << 20
#: Counts that the shorter context's estimate is worth, by context length.
SMOOTHING = (1000.0,)
END = np.uint64(0x2545F4914F6CDD1D)

REQUESTS = "level int, bucket long, block long, n long, grams binary, counts binary"
REPLIES = "block long, level int, bucket long, n long, counts binary, types long, tokens long"


def _pack(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane; high planes are mostly zero."""
    planes = values.view(np.uint8).reshape(len(values), -1).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end token after each text, and each token's row."""
    parts, rows, base = [], [], 0
    for chunk in texts.chunks:
        for first, offsets, hashes in word_hashes(chunk):
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            parts.append(np.insert(hashes, offsets[1:], END))
            rows.append(np.insert(row, offsets[1:], np.arange(len(offsets) - 1)) + base + first)
        base += len(chunk)
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(parts), np.concatenate(rows)


def _levels(tokens: np.ndarray, rows: np.ndarray, order: int):
    """For each n-gram length: hashes of the n-grams inside a text, and where they end."""
    grams, ends = tokens, np.arange(len(tokens))
    for level in range(1, order + 1):
        yield level, grams, ends
        inside = ends[1:][rows[ends[1:]] == rows[ends[1:] - level]] if len(ends) else ends
        last = np.zeros(len(tokens), np.uint64)
        last[ends] = grams
        grams, ends = join_hash(last[inside - 1], tokens[inside]), inside


def _asks(order: int, bits: int):
    """Distinct n-grams of a block with their training counts, cut by hash range."""

    def run(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        tokens, rows = _tokens(table.column("text"))
        train = table.column("train").to_numpy()
        out = []
        for level, grams, ends in _levels(tokens, rows, order):
            found, where = np.unique(grams, return_inverse=True)
            counts = np.bincount(where, weights=train[rows[ends]], minlength=len(found))
            bucket = (found >> np.uint64(64 - bits)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=1 << bits))
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                steps = np.diff(found[start:stop], prepend=np.uint64(0))
                out.append((level, int(bucket[start]), block, int(stop - start), _pack(steps),
                            _pack(counts[start:stop].astype(np.uint32))))
        names = ["level", "bucket", "block", "n", "grams", "counts"]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        columns = zip(*out, strict=True) if out else [[]] * 6
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run


def _sums(table: pa.Table) -> pa.Table:
    """Corpus counts for every block's request in one hash range."""
    rows = table.sort_by("block").to_pylist()
    grams = np.concatenate([np.cumsum(_unpack(r["grams"], r["n"], np.uint64), dtype=np.uint64)
                            for r in rows])
    counts = np.concatenate([_unpack(r["counts"], r["n"], np.uint32) for r in rows])
    _, where = np.unique(grams, return_inverse=True)
    total = np.bincount(where, weights=counts).astype(np.int64)
    out, start = [], 0
    for i, r in enumerate(rows):
        answer = total[where[start:start + r["n"]]]
        out.append({"block": r["block"], "level": r["level"], "bucket": r["bucket"], "n": r["n"],
                    "counts": _pack(answer), "types": int((total > 0).sum()) if i == 0 else 0,
                    "tokens": int(total.sum()) if i == 0 else 0})
        start += r["n"]
    return pa.Table.from_pylist(out, pa.schema([
        ("block", pa.int64()), ("level", pa.int32()), ("bucket", pa.int64()), ("n", pa.int64()),
        ("counts", pa.binary()), ("types", pa.int64()), ("tokens", pa.int64())]))


def _walk(smoothing: tuple[float, ...], corpus_tokens: int, corpus_types: int):
    """Score the texts of a block with the counts it got back."""

    def run(texts: pa.Table, replies: pa.Table) -> pa.Table:
        tokens, rows = _tokens(texts.column("text"))
        answers: dict[int, list] = {}
        for r in replies.sort_by([("level", "ascending"), ("bucket", "ascending")]).to_pylist():
            answers.setdefault(r["level"], []).append(_unpack(r["counts"], r["n"], np.int64))
        chance = known = base = None
        context = np.zeros(len(tokens))
        for level, grams, ends in _levels(tokens, rows, len(smoothing) + 1):
            where = np.unique(grams, return_inverse=True)[1]
            counts = np.concatenate(answers[level])[where] if len(grams) else np.zeros(0)
            if level == 1:
                known = counts > 0
                chance = (counts + 0.5) / (corpus_tokens + 0.5 * (corpus_types + 1))
                base = np.log10(chance)
            else:
                # The state before a word is the context that ends one word earlier; its
                # failure arc weighs held / (seen + held) and leads to the shorter context.
                held, seen = smoothing[level - 2], context[ends - 1]
                chance[ends] = (counts + held * chance[ends]) / (seen + held)
            context = np.zeros(len(tokens))
            context[ends] = counts
        n = texts.num_rows
        total = lambda values: np.bincount(rows, weights=values, minlength=n)
        return pa.table({
            "doc_id": texts.column("doc_id"), "train": texts.column("train"),
            "n_tokens": np.bincount(rows, minlength=n).astype(np.int64),
            "n_known": total(known).astype(np.int64),
            "train_tokens": np.full(n, corpus_tokens, np.int64),
            "base_score": total(base), "score": total(np.log10(chance))})

    return run


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
                smoothing: tuple[float, ...] = SMOOTHING,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``train`` holds.

    Tokens are words between ASCII white space with A-Z lower-cased, then one end
    token.  The model looks back ``len(smoothing)`` words.  Returns one row per
    input row: ``doc_id``, ``train``, ``n_tokens``, ``n_known`` (tokens that occur
    in training), ``train_tokens``, ``base_score`` (single-word model) and
    ``score``.  A null or blank text is its end token alone; a null ``train`` means
    false; an empty table gives an empty result; other columns are ignored.
    """
    size = docs.agg(F.sum(text_bytes(F.col(text_col)))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    dealt = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
        F.coalesce(train, F.lit(False)).alias("train"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).alias("block"))
    asks = dealt.groupBy("block").applyInArrow(
        _asks(len(smoothing) + 1, (blocks - 1).bit_length() or 1), REQUESTS)
    replies = materialized(asks.groupBy("level", "bucket").applyInArrow(_sums, REPLIES))
    tokens, types = replies.where("level = 1").agg(F.sum("tokens"), F.sum("types")).first()
    scored = dealt.select("doc_id", "train", *[F.lit(0).cast("long").alias(c) for c in (
        "n_tokens", "n_known", "train_tokens")], F.lit(0.0).alias("base_score"),
        F.lit(0.0).alias("score"))
    return dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        _walk(smoothing, tokens or 0, types or 0), scored.schema)

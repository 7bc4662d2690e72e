"""Vector search, lexical search and token alignment against brute force. All rows are made up."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import jobs
from marquee.llm.lexical_search import rank_documents, terms
from marquee.llm.token_alignment import align_tokens
from marquee.llm.vector_search import nearest_vectors


def _cosine_ranking(rows, query, k):
    usable = {i: np.array(v, float) for i, v in rows if v and all(
        x is not None and math.isfinite(x) for x in v) and any(v)}
    own = usable[query]
    near = [(-round(float(own @ v / math.sqrt((own @ own) * (v @ v))), 12), i)
            for i, v in usable.items() if i != query and len(v) == len(own)]
    return [(i, -s) for s, i in sorted(near)[:k]]


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.standard_normal(24)]) for i in range(700)]
    rows += [(1000 + i, rows[5][1]) for i in range(60)]  # copies of one vector
    rows += [(2000, [2 * x for x in rows[5][1]]), (2050, None), (2100, [0.0] * 24), (2150, []),
             (2200, [float("nan")] * 24), (2250, [None] * 24), (2300, [1.0, 0.0]), (2350, [1.0, 1.0]),
             (2400, [float("inf")] + [1.0] * 23)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, score int")
    rows = [(r.vec_id, r.embedding) for r in frame.collect()]  # as stored, in single precision
    found: dict[int, list] = {}
    for r in nearest_vectors(frame, F.col("vec_id") % 50 == 0, block=100).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == {*range(0, 700, 50), 1000, 1050, 2000, 2300, 2350}
    for query, near in found.items():
        want = _cosine_ranking(rows, query, 5)
        near.sort()
        assert [n for n, *_ in near] == list(range(1, len(want) + 1))
        assert [(i, pytest.approx(s)) for _, i, s in near] == want
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def _lexical_ranking(docs, item, k):
    counted = [(i, Counter(terms((t or "").encode()))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n, size = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(word for _, c in counted for word in c)
    scores = []
    for i, c in counted:
        m = 75 + 25 * sum(c.values()) * n // size
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                    * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m)) for w in terms(item.encode()))
        if score > 0:
            scores.append((-score, i))
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_ranked_documents_equal_brute_force(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(80)] + ["Été", "日本", "x_y", "a'b"]
    docs = [(i, " ".join(draw.choices(words, range(1, 85), k=draw.randint(1, 60)))) for i in range(600)]
    docs += [(600 + i, docs[7][1]) for i in range(40)] + [(900, None), (901, ""), (902, "--"), (903, "w3 " * 5000)]
    items = [(1, docs[7][1]), (2, "W3 w3 w4"), (3, None), (4, "?"), (5, "nowhere"), (6, "été ÉTÉ x"), (1, docs[7][1])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, doc_id int")
    for item_bytes in (1 << 20, 20):  # one set of items, then several
        found: dict[int, list] = {}
        for r in rank_documents(frame, asked, item_bytes=item_bytes, tree_rows=300).collect():
            found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
        assert set(found) == {1, 2, 6}
        for item, best in found.items():
            best.sort()
            assert [n for n, *_ in best] == list(range(1, len(best) + 1))
            assert [(i, s) for _, i, s in best] == _lexical_ranking(docs, dict(items)[item], 20)
    assert rank_documents(frame.limit(0), asked).count() == rank_documents(frame, asked.limit(0)).count() == 0


def _token_bytes(folder):
    """Both tokenizers, each as a function from a text to (ids, bytes of the tokens)."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    single = {}  # a byte's character, learned from encoding all characters that hold it
    for point in [*range(0x80), *range(0x80, 0x800), *range(0x800, 0x11000, 64), *range(0x10000, 0x110000, 4096)]:
        if 0xD800 <= point < 0xE000:
            continue
        shown = "".join(first.encode(chr(point), add_special_tokens=False).tokens)
        single.update(zip(shown, chr(point).encode(), strict=True))

    def one(text):
        found = first.encode(" " + text, add_special_tokens=False)
        return found.ids, [bytes(map(single.__getitem__, token)) for token in found.tokens]

    def two(text):
        ids = second.encode(text)
        return ids, [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                     else second.id_to_piece(i).replace("▁", " ").encode() for i in ids]

    return one, two


def test_token_alignment_equals_whole_text_encoding(spark):
    folder = os.environ["TOKENIZER_DIR"]
    one, two = _token_bytes(folder)
    draw = random.Random(5)
    letters = list("aeinrst  \n\t'.,0é日😀ß 　ﬁ") + ["<s>", "<|endoftext|>", " the", " of"]
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 40))) for _ in range(300)]
    texts += [None, "", " ", "\x00", "good words here", "good words here", "▁ is altered", "x " * 3000, "y" * 3000]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    want, counts = {}, Counter()
    for i, text in enumerate(texts):
        (a, a_bytes), (b, b_bytes) = (one(text), two(text)) if text else (([], []), ([], []))
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            want[i] = (0, 0, [], "")
            continue
        a_ends = {int(e): k for k, e in enumerate(np.cumsum([len(x) for x in a_bytes]))}
        links, groups, done = [], [], (0, 0)
        for k, end in enumerate(np.cumsum([len(x) for x in b_bytes])):
            if int(end) in a_ends:
                at = a_ends[int(end)]
                links.append((a[at], b[k]))
                groups.append(",".join(map(str, a[done[0]:at + 1])) + "|" + ",".join(map(str, b[done[1]:k + 1])))
                done = at + 1, k + 1
        counts.update(links)
        want[i] = (len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
    most = Counter()
    for (_, second), n in counts.items():
        most[second] = max(most[second], n)
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    for common_pairs in (500_000, 5):  # all pairs sent along, then nearly all joined
        found = {r.doc_id: r for r in align_tokens(frame, *paths, common_pairs=common_pairs).collect()}
        assert len(found) == len(texts)
        for i, (n_a, n_b, links, digest) in want.items():
            assert tuple(found[i]) == (
                i, n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links),
                sum(counts[x] for x in links), digest), texts[i]
    assert align_tokens(frame.limit(0), *paths).count() == 0


def test_searches_run_over_stored_tables(spark, odd):
    assert set(jobs.vector_neighbours(spark, odd).columns) == {"query_id", "rank", "vec_id", "score"}
    assert jobs.benchmark_sources(spark, odd).where("rank = 1").count() == 40
    assert jobs.tokenizer_alignment(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()

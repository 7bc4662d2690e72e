"""Exact and near duplicates against brute force. All texts are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from marquee.llm import near_dedup
from marquee.llm.decontamination import find_contamination, without_contaminated
from marquee.llm.exact_dedup import exact_duplicates
from marquee.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, border string, node long, token string"


def docs(spark, rows):
    """Documents with extra columns named like ones the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7, None) for i, t in rows], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


ODD = [(1, None), (2, ""), (3, " \n"), (4, "word"), (5, "word"), (None, "word"), (None, None)]


def test_exact_duplicates_match_brute_force(spark):
    rows = [(i, f"text\t{i % 7}  end" if i % 2 else f"text {i % 7}\nend") for i in range(400)]
    rows += [(1000 + i, x) for i, x in enumerate(("a b", "a  b", "a b ", "A b", "ä" * 50_000, None, ""))]
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(i)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates(docs(spark, rows)).collect()} == want


def test_exact_duplicates_keep_one_row_of_repeated_and_missing_ids(spark):
    found = exact_duplicates(docs(spark, [*ODD, (4, "word")])).collect()
    assert len(found) == 8
    assert [(r.doc_id, r.group_size) for r in found if r.kept and r.keep_id == 4] == [(4, 4)]
    assert exact_duplicates(docs(spark, [])).count() == 0


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_brute_force(spark, width):
    rows = []
    for group in range(12):
        base = prose(group, 150)
        for copy in range(group % 4 + 1):
            words = list(base)
            for k in range(copy * 2):
                words[(k * 37 + copy * 11) % 150] = f"new{copy}{k}"
            rows.append((len(rows), " ".join(words)))
    rows += [(900, "Only two"), (901, "only TWO"), (902, "only"), (903, ""), (904, None)]

    def shingles(text):
        words = (text or "").lower().split()
        if len(words) < width:
            return {tuple(words)} if words else set()
        return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i, _ in rows}
    for _ in rows:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates(docs(spark, rows), width=width).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def one_passage(pairs):
    """Texts that share one long passage, each linked with a single other text only."""
    passage, rows = prose(1, 101), []
    for pair in range(pairs):
        both = [f"both{pair}x{k}" for k in range(3)]
        rows += [(2 * pair + i, " ".join(passage + both + [f"own{pair}x{i}x{k}" for k in range(11)]))
                 for i in range(2)]
    sets = [set(itertools.pairwise(text.split())) for _, text in rows]
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            assert (100 * len(x & y) >= 80 * len(x | y)) == (i // 2 == j // 2)
    return rows


def test_near_duplicates_find_the_one_partner_among_many_similar_texts(spark):
    found = near_duplicates(docs(spark, one_passage(150)), width=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(300)}


def test_leaders_stop_when_they_save_no_comparisons(spark, monkeypatch):
    # Copies of one text with a few words of their own: nearly all pairs stay just below the threshold.
    base, rng, texts = prose(3, 140), random.Random(4), []
    for i in range(250):
        words = list(base)
        for place in rng.sample(range(140), 3):
            words[place] = f"own{i}x{place}"
        texts.append(" ".join(words))
    turns, candidates = [], near_dedup._candidates

    def counted(postings, turn, *rest):
        turns.append(turn)
        found = candidates(postings, turn, *rest)
        # A posting that meets several leaders is not copied for each of them.
        assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
        return found

    monkeypatch.setattr(near_dedup, "_candidates", counted)
    found = near_duplicates(docs(spark, list(enumerate(texts)))).collect()
    sets = [set(zip(*[t.split()[k:] for k in range(5)])) for t in texts]
    group = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert 100 < len(set(group)) < 250
    assert turns == [0, 1]


def test_long_lists_are_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    # One list: a group of 20 texts, and 40 texts of which 33 and 58 agree; 5 and 40 agree across.
    rows = [(i, 50, 0 if i < 20 else i, [k * 256 + (33 if i == 58 else i) for k in range(32)], 1)
            for i in range(60)]
    rows[5][3][:] = rows[40][3]
    postings = spark.createDataFrame(
        rows, "node long, n_shingles long, part long, digest array<int>, token long")
    sets = postings.select("node", F.array(*[F.lit(0).cast("long")] * 16).alias("parities"))
    found = near_dedup._all_candidates(postings, sets, 80, 15).collect()
    assert sorted(map(tuple, found)) == [(5, 40), (33, 58)]


def signatures(spark, rows):
    """Nodes whose signatures hold the given values, as the search stores them."""
    return spark.createDataFrame(
        [(i, 100, [(k << 32) + v for k, v in enumerate(values)]) for i, values in enumerate(rows)],
        "node long, n_shingles long, signature array<long>")


def test_unrelated_texts_that_share_single_values_are_not_posted(spark):
    # Any two nodes agree in at most one coordinate, yet each value is shared by 37 nodes.
    lines = [[(a * k + b) % 37 for k in range(32)] for a in range(37) for b in range(37)]
    assert near_dedup._postings(signatures(spark, lines), 32, 15).count() == 0


def test_signatures_that_agree_often_enough_meet_in_a_list(spark):
    rng = random.Random(3)
    for matches in (1, 2, 15, 32):
        rows = []
        for pair in range(50):
            same = set(rng.sample(range(32), matches))
            rows += [[2 * pair + (0 if k in same else i) for k in range(32)] for i in range(2)]
        found = near_dedup._postings(signatures(spark, rows), 32, matches)
        assert found.select("node").distinct().count() == 100


def test_near_duplicates_take_odd_rows(spark):
    found = near_duplicates(docs(spark, ODD)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id) == [
        (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
    assert near_duplicates(docs(spark, [])).count() == 0


def test_contamination_matches_brute_force(spark):
    items = [(1, " ".join(prose(1, 30))), (2, " ".join(prose(2, 12))), (3, "Short item"), (4, None),
             (5, ""), (6, " ".join(prose(1, 30)[5:25]))]
    rows = [(i, " ".join(prose(50 + i, 40))) for i in range(6)]
    rows += [(10, " ".join(prose(80, 9) + prose(1, 30)[4:19] + prose(81, 9))),
             (11, " ".join(prose(1, 30)[4:13])), (12, "A short, ITEM? short item!"),
             (13, " ".join(prose(2, 12) * 3)), (14, None), (15, ""), (15, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall((t or "").lower())
    for row in find_contamination(docs(spark, rows), benchmark).collect():
        words, hit, named = split(dict(rows)[row.doc_id]), set(), set()
        for item, text in items:
            passage = split(text)
            n = min(10, len(passage))
            windows = {tuple(passage[i:i + n]) for i in range(len(passage) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    named.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(named))
        assert sum(s.n for s in row.spans or []) == len(hit)
    clean = without_contaminated(docs(spark, rows), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [0, 1, 2, 3, 4, 5, 11, 14, 15, 15]
    assert find_contamination(docs(spark, []), benchmark).count() == 0
    assert find_contamination(docs(spark, rows), benchmark.limit(0)).where("contaminated").count() == 0

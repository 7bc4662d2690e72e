"""Scores, page texts and URL verdicts. All texts are made up for the tests."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.llm.language_model import score_texts
from marquee.llm.levenshtein import FuzzyTrie
from marquee.llm.main_text import extract_main_text
from marquee.llm.toxicity import score_toxicity
from marquee.llm.url_filter import Rule, judge_urls


def test_language_model_matches_brute_force(spark):
    texts = ["a b a c", "a b", "A  b\nc", None, "", "new words", "a b a c"] * 3
    rows = [(i, t, i % 5 != 1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, block boolean")
    found = score_texts(frame, F.col("block"), smoothing=(2.0,), block_bytes=8).collect()
    words = {i: (t or "").lower().split() + [None] for i, t, _ in rows}
    single, pairs = Counter(), Counter()
    for i, _, train in rows:
        if train:
            single.update(words[i])
            pairs.update(zip(words[i], words[i][1:], strict=False))
    total = sum(single.values())
    assert len(found) == len(rows)
    for row in found:
        own, score = words[row.doc_id], 0.0
        base = [(single[w] + 0.5) / (total + 0.5 * (len(single) + 1)) for w in own]
        for k, (w, p) in enumerate(zip(own, base, strict=True)):
            if k:
                p = (pairs[own[k - 1], w] + 2 * p) / (single[own[k - 1]] + 2)
            score += math.log10(p)
        assert row.base_score == pytest.approx(sum(map(math.log10, base)))
        assert row.score == pytest.approx(score)
        assert (row.n_tokens, row.n_known) == (len(own), sum(single[w] > 0 for w in own))
    assert score_texts(frame.limit(0), F.col("block")).count() == 0


def test_fuzzy_trie_finds_terms_within_their_edits():
    trie = FuzzyTrie(["worthless", "moron"])
    assert trie.nearest("worthles") == ("worthless", 1)
    assert trie.nearest("worthless") == ("worthless", 0)
    assert trie.nearest("wortles") is None
    assert trie.nearest("morons") is None  # too short a term to allow an edit
    assert trie.nearest("mroon") == ("moron", 1)  # but for swapped neighbours
    trie = FuzzyTrie(["idiot", "fat"])
    assert (trie.nearest("idoit"), trie.nearest("idiot"), trie.nearest("aft")) == (("idiot", 1), ("idiot", 0), None)
    assert trie.slips["idoit"] == "idiot"


def test_toxicity_learns_terms_and_their_misspellings(spark):
    plain = [(float(i % 3 == 0), f"some talk number{i} about gardens" + (
        " you are worthless" if i % 3 == 0 else " and the weather")) for i in range(300)]
    labelled = spark.createDataFrame([*plain, (None, "x"), (1.0, None)], "label double, text string")
    rows = [(1, "he is so worthless today"), (2, "he is so worthles today"), (3, "roses in may"),
            (4, None), (5, ""), (None, "roses in may")]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in rows], "doc_id long, text string, hits double")
    score = {r.doc_id: r.score for r in score_toxicity(docs, labelled, ["doc_id", "hits"]).collect()}
    assert len(score) == 6
    assert score[1] > 0.5 and score[2] > score[3]
    assert max(score[3], score[4], score[5]) < 0.3
    assert score_toxicity(docs, labelled.limit(0), ["doc_id"]).where("score = 0").count() == 6
    assert score_toxicity(docs.limit(0), labelled, ["doc_id"]).count() == 0


def test_toxicity_sends_only_texts_to_python(spark, capsys):
    labelled = spark.createDataFrame(
        [(float(i % 2), f"talk number{i} " + ("you are worthless" if i % 2 else "and the weather"))
         for i in range(40)], "label double, text string")
    docs = spark.createDataFrame([(1, "roses", "x")], "doc_id long, text string, other string")
    score_toxicity(docs, labelled, docs.columns).explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "Python" in line or "InArrow" in line]
    assert len(steps) == 1 and "(text#" in steps[0]


def test_main_text_leaves_out_everything_around_the_article(spark):
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>Big &amp; small</h1><script>x="<p>"</script>
      <p>One <b>two<br>three <p>Four&nbsp;five<aside>Ad</aside><section class="comments"><p>First!</section>
      </article><div class=sidebar>More</div><form>Search</form><footer>End</footer>"""
    bare = "<div id='top'>Menu of {0}</div><div><p>Story {0} goes here</p></div><div class=x>All rights</div>"
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "x", ""), (3, "x", ""), (4, "", "a < b")]
    rows += [(10 + i, f"http://b.example/{i}", bare.format(i)) for i in range(12)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    text = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(frame).collect()}
    assert text[1][0] == "Big & small\nOne two three\nFour five"
    assert text[2] == text[3] == ("", 0)
    assert text[12][0] == "Menu of 2\nStory 2 goes here"  # the line all pages share is template
    assert extract_main_text(frame.limit(0)).count() == 0


def test_url_rules_decide_first_and_trees_judge_the_rest(spark):
    rules = [Rule("org", "/", "allow"), Rule("a.org", "/es/", "block"), Rule("com", "/de/", "block")]
    urls = ["http://x.A.org/es/1", "http://a.org/en", "https://org", "http://b.com/de/2?q=1", None, "plain"]
    urls += [f"http://h{i}.com/{'de' if i % 2 else 'en'}/{i}" for i in range(60)]
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, fit string")
    found = {r.page_id: r for r in judge_urls(frame, rules).collect()}
    assert [found[i].rule for i in range(6)] == ["a.org/es/", "org/", None, "com/de/", None, None]
    assert [found[i].verdict for i in (0, 1, 3)] == ["block", "allow", "block"]
    assert (found[0].host, found[3].path, found[4].host, found[5].path) == ("x.a.org", "/de/2", "", "")
    assert {r.verdict for r in found.values()} <= {"allow", "block"}
    assert judge_urls(frame, []).where("verdict = 'allow'").count() == len(urls)
    assert judge_urls(frame.limit(0), rules).count() == 0

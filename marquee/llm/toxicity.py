"""Toxicity scores from a learned lexicon that also catches misspelled terms.

1. The lexicon is learned from labelled texts: words and word stems that are much
   more frequent in toxic texts than in others.
2. Every word of a text is looked up.  Words the lexicon lacks are matched against
   its trie by a Levenshtein automaton, so misspelled terms count too.
3. Each hit is weighed by its context window: inside quotation marks or next to
   words that report speech it counts as quoted, otherwise as abuse.
4. A logistic regression over a text's abuse, quoted and misspelled hits gives the
   score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import bound, materialized
from marquee.llm.levenshtein import FuzzyTrie

#: Most labelled texts that lexicon and regression are fitted on, chosen by hash.
TRAINING_ROWS = 10_000
#: Stem lengths considered, share of toxic texts a term must occur in, and how many times
#: more frequent it must be there.
STEMS = range(4, 13)
SUPPORT = 0.01
LIFT = 6.0
#: Log of that factor times the root of the texts with the term: at least.
EVIDENCE = 8.0
#: How many times more frequent a word must be for misspellings of it to count.
SPELLING_LIFT = 50.0
#: Words on either side of a hit that decide whether it is quoted.
WINDOW = 5
QUOTES = "\"'“”„«»‘’"
# Words that report what someone said, in English, German, French and Spanish.
REPORTING = ("said", "says", "called", "quote", "quoted", "wrote", "word", "term",
             "sagte", "nannte", "schrieb", "zitat", "wort",
             "dit", "écrit", "appelé", "mot", "terme",
             "dijo", "llamó", "escribió", "cita", "palabra")
FEATURES = ("abuse", "quoted", "misspelled", "hits", "density", "peak")
PUNCTUATION = ".,;:!?()[]{}<>|*_-/\\%#&$" + QUOTES


class Lexicon(NamedTuple):
    """Weights of terms: ``stems`` match any word they begin, ``words`` only whole words."""

    stems: dict[str, float]
    words: dict[str, float]


def _terms(text: str) -> set[tuple[str, bool]]:
    """All words of a text and all their stems, as (term, is a whole word)."""
    words = {w for w in re.findall(r"[^\W\d_]+", text.lower()) if len(w) >= STEMS[0]}
    return {(w, True) for w in words} | {
        (w[:n], False) for w in words for n in STEMS if n <= len(w)}


def _counts(df: DataFrame, wanted: set | None = None) -> DataFrame:
    """In how many texts each term occurs; only ``wanted`` terms if given."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.text:
                found = _terms(text)
                seen.update(found if wanted is None else found & wanted)
        yield pd.DataFrame([(t, w, n) for (t, w), n in seen.items()], columns=["term", "whole", "n"])

    return df.select("text").mapInPandas(count, "term string, whole boolean, n long").groupBy(
        "term", "whole").agg(F.sum("n").alias("n"))


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Terms typical of the toxic rows of ``labelled`` (text, label).

    What comes to the driver is bounded by the rows of ``labelled`` and ``SUPPORT``.
    """
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    bad, good = sizes.get(1.0, 0), sizes.get(0.0, 0)
    toxic = {(r.term, r.whole): r.n for r in _counts(labelled.where("label = 1")).where(
        F.col("n") >= max(3, SUPPORT * bad)).collect()}
    clean = {(r.term, r.whole): r.n for r in _counts(
        labelled.where("label = 0"), set(toxic)).collect()}
    weights = {key: float(np.log((n + 0.5) / (bad + 1)) - np.log(
        (clean.get(key, 0) + 0.5) / (good + 1))) for key, n in toxic.items()}
    stems: dict[str, float] = {}
    sure = {key: w * toxic[key] ** 0.5 for key, w in weights.items() if w >= np.log(LIFT)}
    words = {term: weights[term, True] for (term, whole), z in sure.items()
             if whole and z >= EVIDENCE and weights[term, True] >= np.log(SPELLING_LIFT)}
    for (term, whole), weight in sorted(weights.items()):
        if not whole and sure.get((term, whole), 0.0) >= EVIDENCE:
            shorter = [stems[term[:n]] for n in range(STEMS[0], len(term)) if term[:n] in stems]
            if not shorter or weight > max(shorter) + np.log(2):
                stems[term] = weight
    return Lexicon(stems, words)


def _any_part(words: pa.Array, patterns: list[str]) -> np.ndarray:
    """Which words match a pattern: letters, after ``^`` at the start, before ``$`` at the end.

    Starts and ends are looked up in sets, as one expression of hundreds of them is slow.
    """
    found = np.zeros(len(words), bool)
    for parts, at_end in (([p[1:] for p in patterns if p[0] == "^"], False),
                          ([p[:-1] for p in patterns if p[-1] == "$"], True)):
        for size in {len(part) for part in parts}:
            cut = pc.utf8_slice_codeunits(words, -size) if at_end else pc.utf8_slice_codeunits(words, 0, size)
            found |= pc.is_in(cut, pa.array(parts, pa.string())).to_numpy(zero_copy_only=False)
    if inside := [p for p in patterns if p[0] != "^" and p[-1] != "$"]:
        found |= pc.match_substring_regex(words, "|".join(inside)).to_numpy(zero_copy_only=False)
    return found


def _hits(lexicon: Lexicon) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Weight of every distinct word, and whether it is a misspelled term."""
    trie = FuzzyTrie(lexicon.words)
    near_terms, slips = trie.patterns(), pa.array(list(trie.slips), pa.string())
    starts = [f"^{stem}" for stem in lexicon.stems]

    def look_up(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        weights, wrong = np.zeros(len(words)), np.zeros(len(words), bool)
        if starts:
            for i in np.flatnonzero(_any_part(words, starts)):
                word = words[int(i)].as_py()
                weights[i] = max(lexicon.stems.get(word[:n], 0.0) for n in STEMS)
        if near_terms:
            slipped = pc.is_in(words, slips).to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(_any_part(words, near_terms) | slipped):
                word = words[int(i)].as_py()
                if not weights[i] and word in lexicon.words:
                    weights[i] = lexicon.words[word]
                elif not weights[i] and (found := trie.nearest(word)):
                    weights[i], wrong[i] = lexicon.words[found[0]], True
        return weights, wrong

    return look_up


def _quoted(words: list[str]) -> bool:
    """Whether the middle word of a window is quoted or reported rather than said."""
    middle = len(words) // 2
    opened = any(w[:1] in QUOTES for w in words[:middle + 1] if w)
    closed = any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in words[middle:] if w.rstrip(".,;:!?"))
    return opened and closed or any(w.strip(PUNCTUATION) in REPORTING for w in words)


def _measured(text: Column, lexicon: Lexicon) -> Column:
    """A struct of the features of ``text``.

    Only the text itself is sent to Python; a row's other columns stay with Spark.
    """
    look_up = _hits(lexicon)

    def features(texts: pa.Array) -> np.ndarray:
        lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        raw = pc.list_flatten(lists)
        coded = pc.utf8_trim(raw, PUNCTUATION).dictionary_encode()
        weights, wrong = look_up(coded.dictionary)
        codes = coded.indices.to_numpy()
        rows = np.repeat(np.arange(len(texts)), sizes)
        starts = np.cumsum(sizes) - sizes
        out = np.zeros((len(texts), len(FEATURES)))
        for at in np.flatnonzero(weights[codes] > 0) if len(codes) else []:
            row, code = rows[at], codes[at]
            before, after = at - WINDOW, at + WINDOW + 1
            window = [raw[int(i)].as_py() if starts[row] <= i < starts[row] + sizes[row] else ""
                      for i in range(before, after)]
            kind = 1 if _quoted(window) else 0
            out[row, kind] += weights[code]
            out[row, 2] += weights[code] * wrong[code]
            out[row, 3] += 1
            out[row, 5] = max(out[row, 5], weights[code] * (not wrong[code]))
        out[:, 4] = out[:, 3] / np.maximum(sizes, 20)
        out[:, :4] = np.log1p(out[:, :4])
        return out

    @F.arrow_udf(", ".join(f"{name} double" for name in FEATURES))
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = texts.fill_null("")
            # Slices bound the words held at once.
            parts = [features(texts.slice(start, 1000)) for start in range(0, len(texts), 1000)]
            values = np.concatenate([np.zeros((0, len(FEATURES))), *parts])
            yield pa.StructArray.from_arrays([pa.array(v) for v in values.T], list(FEATURES))

    return run(text)


def _passage(text: Column) -> Column:
    """Hash of one run of five words that near copies of a text most often share.

    It is the run with the lowest hash, so a changed word elsewhere does not move it.
    """
    return bound(F.split(F.lower(text), r"\s+"), lambda words: F.array_min(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1))),
        lambda i: F.xxhash64(F.slice(words, i, 5)))))


def score_toxicity(docs: DataFrame, labelled: DataFrame, keep: list[str], text_col: str = "text",
                   training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, and ``score`` from 0 to 1.

    ``labelled`` has columns ``text`` and ``label`` (1 toxic, 0 not); rows where
    either is null are left out.  A null or empty text has no hits and gets the low
    score of such texts.  If the labels are all alike or missing, every row gets
    their mean, or 0.  Repeated rows are scored each time.  Of labelled near copies most
    are left out, or every word of a much copied toxic text would pass for a toxic term.
    """
    draw = F.xxhash64("text")
    sample = materialized(labelled.where("text IS NOT NULL AND label IS NOT NULL").select(
        F.col("label").cast("double").alias("label"), "text").orderBy(draw, "text").limit(
        training_rows).withColumn("passage", _passage(F.col("text"))).dropDuplicates(["passage", "label"]).drop(
        "passage").repartition(labelled.sparkSession.sparkContext.defaultParallelism))
    rate = sample.agg(F.avg("label")).first()[0]
    if rate in (None, 0.0, 1.0):
        return docs.select(*keep, F.lit(rate or 0.0).alias("score"))
    lexicon = learn_lexicon(sample)
    fitted = LogisticRegression(regParam=0.001).fit(VectorAssembler(
        inputCols=list(FEATURES), outputCol="features").transform(sample.select(
            "label", _measured(F.col("text"), lexicon).alias("measured")).select("label", "measured.*")))
    measured = _measured(F.col(text_col), lexicon)
    line = F.lit(float(fitted.intercept))
    for name, factor in zip(FEATURES, fitted.coefficients, strict=True):
        line = line + F.lit(float(factor)) * measured[name]
    return docs.select(*keep, (1 / (1 + F.exp(-line))).alias("score"))

"""Allow or block pages by URL: explicit rules, and boosted trees for all other URLs.

URLs that a rule decides are the labelled examples.  Gradient-boosted trees learn
from their lexical features and judge the URLs that no rule fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import ascii_lower, materialized

#: Most labelled URLs that the trees are fitted on, chosen by hash.
TRAINING_ROWS = 20_000
TREES = 20
DEPTH = 4
#: Weight of the overall block rate in the rate of a host suffix.
PRIOR_ROWS = 20.0
BLOCK_ABOVE = 0.5
#: Parts of a URL whose block rates among the examples are features: the last two labels of
#: the host, the last one, and the first folder of the path.
RATED = ("suffix", "top", "section")


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and for paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty without a ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(ascii_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null."""
    fitting = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                      F.struct(F.lit(len(r.host + r.path)).alias("length"),
                               F.lit(r.host + r.path).alias("rule"),
                               F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast(
        "struct<length:int,rule:string,verdict:string>")


def _entropy(text: Column) -> Column:
    """Bits per character of ``text``."""
    size = F.greatest(F.length(text), F.lit(1))

    def share(char: Column) -> Column:
        return (F.length(text) - F.length(F.replace(text, char, F.lit("")))) / size

    chars = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    return F.aggregate(F.transform(chars, lambda c: -share(c) * F.log2(share(c))),
                       F.lit(0.0), lambda total, bits: total + bits)


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    text = F.coalesce(url, F.lit(""))
    count = lambda column, pattern: F.regexp_count(column, F.lit(pattern)).cast("double")
    size = F.greatest(F.length(text), F.lit(1))
    return {
        "length": F.length(text).cast("double"), "host_length": F.length(host).cast("double"),
        "depth": count(path, "/+[^/]"), "labels": count(host, "[^.]+"),
        "digits": count(text, "[0-9]") / size, "marks": count(text, "[^0-9A-Za-z]") / size,
        "params": count(text, "[?&][^?&#=]+="), "fragment": count(text, "#"),
        "entropy": _entropy(text)}


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id",
               url_col: str = "url", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """A verdict, ``allow`` or ``block``, for every row of ``pages``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the longest
    fitting rule, else null), ``verdict`` and ``block_score`` (the trees' probability,
    null where a rule decides).  A null URL has an empty host and path and is judged
    by the trees like any other.  If the rules give examples of one verdict only,
    that verdict holds for the rest, and without any example all is allowed.
    """
    host, path = url_parts(F.col(url_col))
    split = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         host.alias("host"), path.alias("path"))
    ruled = split.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    featured = ruled.select(
        "page_id", "host", "path", "fit",
        F.concat_ws(".", F.slice(F.reverse(F.split("host", r"\.")), 1, 2)).alias("suffix"),
        F.substring_index("host", ".", -1).alias("top"),
        F.regexp_extract("path", "^/*([^/]*)", 1).alias("section"), F.xxhash64("url").alias("draw"),
        *[c.alias(k) for k, c in _lexical(F.col("url"), F.col("host"), F.col("path")).items()])
    lexical = list(_lexical(F.col("url"), F.col("host"), F.col("path")))

    chosen = materialized(featured.where("fit IS NOT NULL").withColumn(
        "label", (F.col("fit.verdict") == "block").cast("double")).orderBy(
        "draw", "page_id").limit(training_rows))
    rate = chosen.agg(F.avg("label")).first()[0]
    answers = [F.col("fit.rule").alias("rule")]
    if rate in (None, 0.0, 1.0):
        rest = F.lit("block" if rate else "allow")
        return featured.select("page_id", "host", "path", *answers,
                               F.coalesce("fit.verdict", rest).alias("verdict"),
                               F.lit(None).cast("double").alias("block_score"))

    def with_rates(rows: DataFrame, own: bool) -> DataFrame:
        """Add each suffix's block rate, without the row's own label while fitting."""
        for name in RATED:
            # No more rows than training examples.
            stats = chosen.groupBy(F.col(name).alias("of")).agg(
                F.sum("label").alias("bad"), F.count(F.lit(1)).alias("seen"))
            mine, one = (F.col("label"), 1) if own else (F.lit(0.0), 0)
            rows = rows.join(F.broadcast(stats), F.col(name) == F.col("of"), "left").withColumn(
                f"{name}_rate", (F.coalesce("bad", F.lit(0.0)) - mine + PRIOR_ROWS * rate)
                / (F.coalesce("seen", F.lit(0)) - one + PRIOR_ROWS)).withColumn(
                f"{name}_seen", F.log1p(F.coalesce("seen", F.lit(0)).cast("double"))).drop(
                "of", "bad", "seen")
        return VectorAssembler(inputCols=[*lexical, *[f"{name}_{kind}" for name in RATED for kind in (
            "rate", "seen")]], outputCol="features").transform(rows)

    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, featuresCol="features",
                          labelCol="label").fit(with_rates(chosen, own=True))
    score = vector_to_array("probability")[1]
    return trees.transform(with_rates(featured, own=False)).select(
        "page_id", "host", "path", *answers,
        F.coalesce("fit.verdict", F.when(score > BLOCK_ABOVE, "block").otherwise("allow"))
        .alias("verdict"), F.when(F.col("fit").isNull(), score).alias("block_score"))

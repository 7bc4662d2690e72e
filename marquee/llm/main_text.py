"""Main text of web pages, with wrappers inferred from pages of the same host.

A wrapper is a regular expression without alternatives that describes the pages of
a host.  It starts as the token stream of one page, a token being a block of text
and the path of elements around it, and is aligned with one page after another:

* Tokens that both have in the same order hold the streams together.
* A token that only one side has becomes optional.
* Texts that recur on too few pages give way to a slot for any text on their path.
* A path that occurs several times on a page is a repeated group.

Two wrappers are aligned like a wrapper and a page.  So pages are aligned where they
are read, and only partial wrappers are merged by host, in two steps, so that no task
has to merge all those of a very large host.

Text that stays the same on most pages, and slots made of links, belong to the
template.  What stands in an ``article`` or ``main`` element does not, however many
pages agree on it.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.html_blocks import Block, blocks
from marquee.llm.url_filter import url_parts

#: Pages a wrapper must have been aligned over before it tells template from text.
MIN_PAGES = 3
#: A text stays in a growing wrapper while at least one page in so many has it.
RARE = 10
#: Share of linked characters from which a slot is a menu.
LINKED = 0.8
#: A page without an article element keeps its template if less than this share of its
#: text would be left, headings aside.
LEAST_LEFT = 0.1
#: Parts in which the partial wrappers of one host are merged first.
PARTS = 1000
HEADINGS = ("h1", "h2", "h3")

WRAPPERS = "host string, pages long, tokens string"

# A token's path and text digest (empty for a slot), and what is known of it: pages that
# have it, whether it is repeated on a page, its linked and all its characters.
Key = tuple[str, str]
Wrapper = dict[Key, tuple[int, bool, int, int]]


def _digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def page_tokens(page: str) -> Wrapper:
    """The wrapper that fits one page alone."""
    found = list(blocks(page))
    often = Counter(b.path for b in found)
    return {(b.path, _digest(b.text)): (1, often[b.path] > 1, b.linked, len(b.text)) for b in found}


def _common(left: Wrapper, right: Wrapper) -> list[Key]:
    """The longest run of tokens that both sides have in the same order."""
    place = {key: i for i, key in enumerate(left)}
    shared = [key for key in right if key in place]
    ends: list[int] = []  # lowest last place of a run of each length
    last: list[Key] = []
    before: dict[Key, Key | None] = {}
    for key in shared:
        at = bisect_left(ends, place[key])
        before[key] = last[at - 1] if at else None
        ends[at:at + 1], last[at:at + 1] = [place[key]], [key]
    run: list[Key] = []
    key = last[-1] if last else None
    while key is not None:
        run.append(key)
        key = before[key]
    return run[::-1]


def align(left: Wrapper, right: Wrapper, pages: int) -> Wrapper:
    """One wrapper for the ``pages`` pages that both sides describe together."""
    order: dict[Key, None] = {}
    sides = iter(left), iter(right)
    for stop in [*_common(left, right), None]:
        for side in sides:
            for key in side:
                if key == stop:
                    break
                order.setdefault(key)
        if stop is not None:
            order.setdefault(stop)
    merged: Wrapper = {}
    for path, text in order:
        for side in (left, right):
            if (path, text) in side:
                _add(merged, (path, text), side[path, text], pages)
    return _with_slots(merged, pages, RARE)


def _add(wrapper: Wrapper, key: Key, token: tuple[int, bool, int, int], pages: int) -> None:
    n, repeated, linked, chars = wrapper.get(key, (0, False, 0, 0))
    wrapper[key] = (min(n + token[0], pages), repeated or token[1], linked + token[2], chars + token[3])


def _with_slots(wrapper: Wrapper, pages: int, rare: int) -> Wrapper:
    """``wrapper`` with a slot for all texts of a path that fewer than one page in ``rare`` has."""
    if all(n * rare >= pages for n, *_ in wrapper.values()):
        return wrapper
    out: Wrapper = {}
    for (path, text), token in wrapper.items():
        _add(out, (path, text if token[0] * rare >= pages else ""), token, pages)
    return out


def _rows(wrappers: dict[str, tuple[int, Wrapper]]) -> pd.DataFrame:
    return pd.DataFrame([(host, pages, json.dumps([[*key, *token] for key, token in wrapper.items()]))
                         for host, (pages, wrapper) in wrappers.items()],
                        columns=["host", "pages", "tokens"])


def _read(tokens: str) -> Wrapper:
    return {(path, text): tuple(token) for path, text, *token in json.loads(tokens)}


def _align_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial wrappers of the hosts of each batch of pages."""
    for batch in batches:
        found: dict[str, tuple[int, Wrapper]] = {}
        for host, page in zip(batch.host, batch.html, strict=True):
            pages, wrapper = found.get(host, (0, {}))
            found[host] = pages + 1, align(wrapper, page_tokens(page), pages + 1)
        yield _rows(found)


def _align_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for each run of rows with the same host; one is held at a time."""
    current, pages, wrapper = None, 0, {}
    for batch in batches:
        for host, more, tokens in zip(batch.host, batch.pages, batch.tokens, strict=True):
            if host != current and current is not None:
                yield _rows({current: (pages, wrapper)})
            if host != current:
                current, pages, wrapper = host, 0, {}
            pages += int(more)
            wrapper = align(wrapper, _read(tokens), pages)
    if current is not None:
        yield _rows({current: (pages, wrapper)})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host, from (host, html): ``host``, ``pages`` and ``tokens``.

    ``tokens`` is a JSON list in page order of [path, text digest, pages, repeated, linked
    characters, characters].  An empty digest marks a slot, and a token that fewer than
    all pages have is optional.  Pages without html are left out.
    """
    partial = pages.where("html IS NOT NULL").select("host", "html").mapInPandas(_align_pages, WRAPPERS)
    part = F.pmod(F.xxhash64("tokens"), F.lit(PARTS))
    parts = partial.withColumn("part", part).repartition("host", "part").sortWithinPartitions(
        "host", "part").select("host", "pages", "tokens").mapInPandas(_align_wrappers, WRAPPERS)
    return parts.repartition("host").sortWithinPartitions("host").mapInPandas(_align_wrappers, WRAPPERS)


def _is_heading(path: str) -> bool:
    return path.rsplit("/", 1)[-1].split(".")[0] in HEADINGS


@lru_cache(maxsize=1024)
def _template(pages: int, tokens: str) -> frozenset[Key]:
    """The texts that most pages of a host share, and its slots made of links."""
    if pages < MIN_PAGES:
        return frozenset()
    return frozenset(
        key for key, (n, _, linked, chars) in _with_slots(_read(tokens), pages, 2).items()
        if not _is_heading(key[0]) and (key[1] or linked >= LINKED * chars))


def main_blocks(page: str, template: frozenset[Key]) -> list[Block]:
    """Blocks of the article, or of the whole page without its template if it has none."""
    found = list(blocks(page))
    article = [b for b in found if b.main]
    if article:
        return [b for b in article if not b.aside] or [b for b in article if b.around]
    good = [b for b in found if not b.aside]
    left = [b for b in good if (b.path, _digest(b.text)) not in template and (b.path, "") not in template]
    size = lambda some: sum(len(b.text) for b in some if not _is_heading(b.path))
    return left if size(left) >= LEAST_LEFT * size(good) else good


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = ["\n".join(b.text for b in main_blocks(page or "", _template(int(pages), tokens)))
                 for page, pages, tokens in zip(batch.html, batch.pages, batch.tokens, strict=True)]
        yield batch[["page_id", "url"]].assign(text=texts)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """The article of every page, without menus, notices, adverts, forms and comments.

    Returns ``page_id``, ``url``, ``text`` (blocks joined by line breaks, white space
    folded, character references decoded) and ``n_chars``.  A null or blank page has
    an empty text.  Pages without a host share one wrapper.  Headings are never taken
    for template text.
    """
    read = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        url_parts(F.col(url_col))[0].alias("host"), F.col(html_col).alias("html"))
    wrappers = infer_wrappers(read).withColumnRenamed("host", "of")
    schema = read.select("page_id", "url", F.lit("").alias("text")).schema
    return read.join(wrappers, F.col("host") == F.col("of"), "left").select(
        "page_id", "url", "html", F.coalesce("pages", F.lit(0)).alias("pages"),
        F.coalesce("tokens", F.lit("[]")).alias("tokens")).mapInPandas(_extract, schema).withColumn(
        "n_chars", F.length("text").cast("long"))

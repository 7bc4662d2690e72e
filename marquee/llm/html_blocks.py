"""Reading a raw page as text blocks, each with the path of elements it stands in."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

MARKUP = re.compile(r"<(?:!--|[!?]|/?[A-Za-z])")
NAME = re.compile(r"</?([A-Za-z][A-Za-z0-9:-]*)")
#: Everything in a tag up to its end; quoted values may hold the sign that ends it.
INSIDE = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""")
ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

# Elements whose content is no markup, with what ends it.
RAW = {tag: re.compile(rf"</{tag}\b[^>]*(?:>|$)", re.I) for tag in (
    "iframe", "noembed", "noframes", "script", "style", "textarea", "title", "xmp")}
# Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose borders end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav "
    "ol option p pre section select summary table tbody td tfoot th thead tr ul".split())
# Elements that an equal sibling, or a new block inside a paragraph, ends.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements and roles outside a page's main text.
ASIDE_TAGS = frozenset(
    "aside button dialog footer form head menu nav noscript object select svg template".split())
ASIDE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form navigation search".split())
# Words in class and id names of elements outside a page's main text.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies discussion disqus footer login masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promoted promotion related replies "
    "reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words by which a class name says what an element has, lacks or stands beside, not what it is.
ABOUT_WORDS = frozenset("has hide no with without".split())
MAIN_TAGS = frozenset(("article", "main"))


#: Characters of a path that are kept, from its inner end; deep nesting adds no more.
PATH_CHARS = 400


class Block(NamedTuple):
    path: str
    text: str
    linked: int  # characters inside links
    aside: bool  # stands in a menu, notice, advert or the like
    main: bool  # stands in the page's article
    around: bool  # is aside only by the class name of an element around the article


def _kind(tag: str, raw: str, in_main: bool) -> tuple[str, bool, bool]:
    """An element's name with its classes, and whether it is aside by itself or by class name."""
    firm = tag in ASIDE_TAGS or tag == "header" and not in_main
    if not raw.strip():
        return tag, firm, False
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(raw)}
    names = [re.findall(r"[^\W\d_]+", name)
             for name in f"{found.get('class', '')} {found.get('id', '')}".split()]
    firm = (firm or found.get("role") in ASIDE_ROLES or "hidden" in found
            or found.get("aria-hidden") == "true"
            or re.search(r"display\s*:\s*none", found.get("style", "")) is not None)
    named = tag not in ("html", "body", "main") and any(
        not ASIDE_WORDS.isdisjoint(words) and ABOUT_WORDS.isdisjoint(words) for words in names)
    return ".".join([tag, *sorted({word for words in names for word in words})]), firm, named


def _pieces(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Texts and tags in order: (text before a tag, its name, whether it closes, its attributes).

    Comments, declarations and the content of scripts and the like are left out.  A tag with
    an unclosed quote ends at the next ``>``, and one that never ends takes the rest of the
    page with it.  Every character is read a fixed number of times at most.
    """
    at = text_from = broken_until = 0
    while start := MARKUP.search(page, at):
        opens = start.start()
        before = page[text_from:opens]
        if start[0] == "<!--":
            end = page.find("-->", opens + 2)
            at = text_from = len(page) if end < 0 else end + 3
            yield before, "", False, ""
            continue
        name = NAME.match(page, opens)
        end = -1
        if name and opens >= broken_until:
            end = INSIDE.match(page, name.end()).end()
            if end == len(page) or page[end] != ">":
                broken_until, end = end, -1
        if end < 0:
            end = page.find(">", opens)
        if end < 0:
            yield before, "", False, ""
            return
        at = text_from = end + 1
        if not name:
            yield before, "", False, ""
            continue
        tag, closes = name[1].lower(), page[opens + 1] == "/"
        if tag in RAW and not closes:
            last = RAW[tag].search(page, at)
            at = text_from = last.end() if last else len(page)
            yield before, "", False, ""
            continue
        yield before, tag, closes, page[name.end():end]
    yield page[text_from:], "", False, ""


def blocks(page: str) -> Iterator[Block]:
    """The blocks of a page in order, with white space folded and references decoded."""
    root = ("", "", False, False, False)
    stack: list[tuple[str, str, bool, bool, bool]] = []  # tag, then a block's path, aside, main, around
    pieces: list[str] = []
    opened: Counter[str] = Counter()
    linked = 0

    def flush() -> Iterator[Block]:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            _, path, aside, main, around = stack[-1] if stack else root
            yield Block(path, text, linked, aside or around, main, around and not aside)
        linked = 0

    def pop_to(depth: int) -> None:
        opened.subtract(tag for tag, *_ in stack[depth:])
        del stack[depth:]

    for text, tag, closes, raw in _pieces(page):
        if text:
            text = html.unescape(text)
            pieces.append(text)
            linked += len(text) if opened["a"] else 0
        if not tag:
            continue
        if tag in BLOCKS:
            yield from flush()
        elif tag == "br":
            pieces.append(" ")
        if closes:
            if opened[tag]:
                pop_to(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
            continue
        if tag in VOID:
            continue
        if tag in BLOCKS:
            for i in range(len(stack) - 1, -1, -1):
                open_tag = stack[i][0]
                if open_tag == "p" or tag in CLOSED_BY_NEXT.get(open_tag, ()):
                    pop_to(i)
                    break
                if open_tag in BLOCKS:
                    break
        _, path, aside, main, around = stack[-1] if stack else root
        name, firm, named = _kind(tag, raw, main)
        # Inside the article, or on the article itself, a class name speaks for the element alone.
        within = main or tag in MAIN_TAGS
        inner = f"{path}/{name}"[-PATH_CHARS:] if tag in BLOCKS else path
        stack.append((tag, inner, aside or firm or named and within, within, around or named and not within))
        opened[tag] += 1
    yield from flush()

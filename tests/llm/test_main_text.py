"""Page wrappers and broken markup. All pages are made up for the tests."""

import time

import pytest

from marquee.llm.html_blocks import blocks
from marquee.llm.main_text import align, extract_main_text, infer_wrappers, main_blocks, page_tokens


def texts(spark, pages, host="a.example"):
    rows = [(i, f"http://{host}/{i}", page) for i, page in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in extract_main_text(frame).orderBy("page_id").collect()]


def test_alignment_finds_constants_slots_options_and_repeats():
    wrapper = {}
    for i in range(30):
        notice = "<h4>Only today</h4>" if i % 2 else ""
        page = f"<p>Welcome</p>{notice}<ul>{''.join(f'<li>item {i} {k}' for k in range(i % 3 + 1))}</ul><div>{i}</div>"
        wrapper = align(wrapper, page_tokens(page), i + 1)
    found = [(path, bool(text), n, repeated) for (path, text), (n, repeated, *_) in wrapper.items()]
    assert found[0] == ("/p", True, 30, False) and ("/h4", True, 15, False) in found
    slots = {path: (n, repeated) for path, constant, n, repeated in found if not constant}
    assert slots["/ul/li"] == (30, True) and slots["/div"][1] is False
    assert len(wrapper) < 12  # a wrapper does not grow with the number of pages


def test_template_lines_beside_the_article_are_left_out(spark):
    page = "<p>Read our rules first</p><p>Story {0} has its own words</p><p>and goes on in part {0}</p><p>All rights kept</p>"
    found = texts(spark, [page.format(i) for i in range(9)])
    assert found == [f"Story {i} has its own words\nand goes on in part {i}" for i in range(9)]


def test_articles_stay_whole_however_much_pages_agree(spark):
    page = "<article><h1>Title {0}</h1><p>Dear readers</p><p>Middle {0}</p><p>Yours, the editor</p></article>"
    assert texts(spark, [page.format(i) for i in range(9)]) == [
        f"Title {i}\nDear readers\nMiddle {i}\nYours, the editor" for i in range(9)]
    assert set(texts(spark, ["<h1>One</h1><p>Same story</p>"] * 9)) == {"One\nSame story"}


@pytest.mark.parametrize("opening", [
    '<div class="layout has-sidebar"><article>', '<div class="page sidebar"><article>',
    '<article class="post has-comments">', '<div id="content-no-sidebar"><article>'])
def test_class_names_around_the_article_do_not_remove_it(opening):
    page = f'{opening}<p>Words</p><div class="comments"><article><p>First!</p></article></div></article>'
    assert [b.text for b in main_blocks(page, frozenset())] == ["Words"]


@pytest.mark.parametrize(("page", "found"), [
    ('<p title="x>One</p><p>Two > 1</p>', ["One", "Two > 1"]),
    ('<!-- a > b <p>no</p> --><p title="a > b">Three</p> 3 < 4 <b', ["Three", "3 < 4"]),
    ("<script>x = '</p>'</script >One<br>two<style>p{}", ["One two"])])
def test_no_markup_is_taken_for_text(page, found):
    assert [b.text for b in blocks(page)] == found


@pytest.mark.parametrize("piece", ["<a ", '<a "', "<div>", '<p title="x>', "<p '\"", "<script>", "<", "<!--", "<b>"])
def test_a_megabyte_of_broken_tags_takes_seconds(piece):
    start = time.monotonic()
    assert sum(len(b.text) for b in blocks(piece * (1_000_000 // len(piece)))) <= 1_000_000
    assert time.monotonic() - start < 20


def test_wrappers_of_odd_tables(spark):
    frame = spark.createDataFrame([("", None), ("h", ""), ("h", "<p>x"), ("h", "<p>x")], "host string, html string")
    assert [(r.host, r.pages) for r in infer_wrappers(frame).collect()] == [("h", 3)]
    assert infer_wrappers(frame.limit(0)).count() == 0

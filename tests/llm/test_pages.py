"""Main text and language of odd pages: names in links, wrappers, broken and nested markup, many languages."""

import random
import time

import pytest

from connlens.llm import extraction, language
from connlens.llm.session import prepare_text_session


@pytest.fixture(scope="module")
def model():
    return extraction.learn([])


def test_links_that_look_like_labels(model):
    page = """<article><h1>Tide</h1><p>The <a href="/story?part=2">second part</a> of this long story follows soon.
    <p part=7>Read <a href="?part=two">more</a> about the tide tomorrow, when the moon is full.</article>"""
    assert extraction.main_text(page, model).count("\n\n") == 2
    extraction.learn([page] * 3)


def test_form_around_the_whole_page(model):
    page = """<body><form action=/page><h1>Big news</h1><p>The council met on Monday for a long talk about rain.
    <p>It rained all night.<div class="discussion"><p>I was there and it was great fun.</div>
    <div class=gdpr>We use data about you.</div></form></body>"""
    assert extraction.main_text(page, model) == (
        "Big news\n\nThe council met on Monday for a long talk about rain.\n\nIt rained all night.")


@pytest.mark.parametrize("page", [
    "<b " * 300_000, "<div>" * 100_000 + "deep", "<ul>" + "<li><i>a" * 40_000, '<a href="x>' * 80_000, "<td><b>a<p>" * 40_000,
    "<!--" * 200_000, "<p>" + "word " * 200_000])
def test_time_is_linear_in_a_broken_page(model, page):
    """A megabyte takes a few seconds even on a slow machine; quadratic work would take minutes."""
    start = time.process_time()
    extraction.main_text(page, model)
    assert time.process_time() - start < 20


def test_a_hundred_languages(spark):
    prepare_text_session(spark)

    def said(lang, seed):
        rng = random.Random(seed)
        return " ".join(f"{lang}word{rng.randrange(30)}" for _ in range(20))

    languages = [f"l{k:02d}" for k in range(100)]
    known = spark.createDataFrame([(said(lang, k), lang) for lang in languages for k in range(5)], "text string, lang string")
    pages = spark.createDataFrame([(n, f"http://h{n % 7}.example/{n}", f"<p>{said(lang, 99)}</p>", "t", "b")
                                   for n, lang in enumerate(languages)],
                                  "page_id long, url string, html string, text string, belief string")
    got = {r.page_id: r.lang for r in language.page_languages(pages, known).collect()}
    assert got == dict(enumerate(languages))

"""Article text of made-up pages: what must stay, what must go, and the time that broken markup takes."""

import time

import pytest
from pyspark.sql import functions as F

from tallyfold.llm import main_text

LONG = "Words of the article that the page is about and that go on for a while"
FRAME = "<html><head><title>T</title></head><body><nav>Menu one two</nav>{}<footer>Foot words</footer></body></html>"


def text_of(body, weights=None):
    return main_text.main_text(FRAME.format(body), weights or {})


@pytest.mark.parametrize("tag", ['section class="social policy"', 'section id="notice-period"', 'div data-id="sidebar"', "section class=related-work"])
def test_sections_about_such_subjects_stay(tag):
    end = tag.split()[0]
    assert text_of(f"<article><p>{LONG}</p><{tag}><p>More on it</p></{end}><p>Last</p></article>") == f"{LONG}\nMore on it\nLast"


@pytest.mark.parametrize("name", ["share-buttons", "cookie-notice", "ad ad-300", "comments-area", "related posts", "newsletter_signup", "site-footer"])
def test_boxes_go(name):
    assert text_of(f'<article><p>{LONG}</p><div class="{name}">Not this</div><p>Last</p></article>') == f"{LONG}\nLast"


def test_headline_in_the_header_of_main():
    assert text_of(f"<header>Site name</header><main><header><h1>The headline</h1></header><p>{LONG}</p></main>") == f"The headline\n{LONG}"


@pytest.mark.parametrize("tag", ['<p title="a < b">', '<p title="a > b">', "<p data-x=it's>", "<p title='say \"x\"'>", '<P\nCLASS = "x" hidden>', "<p =>"])
def test_no_markup_is_left(tag):
    assert text_of(f"<article><p>{LONG}</p>{tag}Next 1 < 2 one</p><!-- > no --><!doctype x></article>") == f"{LONG}\nNext 1 < 2 one"


def test_a_page_cut_within_a_tag():
    assert main_text.main_text(f'<article><p>{LONG} <a href="/x', {}) == LONG
    assert main_text.main_text(f"<article><p>{LONG} a <b", {}) == f"{LONG} a <b"


@pytest.mark.parametrize("piece", ["<a ", "<a x=", '<a x="', "<a x='\"", "<!--", "<script ", "<script>", "</", "<p", "<div>", "</div>", "<a x=\">\"", "&", "< "])
def test_time_grows_with_the_page(piece):
    page = "<article>" + piece * (1_000_000 // len(piece))
    start = time.process_time()
    main_text.main_text(page, {})
    assert time.process_time() - start < 15


def test_learned_names_decide(spark):
    """Only labelled pages tell that "teaser" parts are no article text."""
    labelled = [
        (i, "u", f'<body><div class="teaser">Read our other stories about things today</div><article><div class="story">{LONG}</div></article></body>')
        for i in range(40)
    ]
    pages = spark.createDataFrame([*labelled, (None, None, None), (50, "v", "")], "page_id BIGINT, url STRING, html STRING")
    weights = main_text.learn_weights(pages)
    assert set(weights) == {"teaser"} and weights["teaser"] < 0
    plain = f'<div><h1>Headline</h1><p>{LONG}</p><div class="teaser">Other stories</div><p>Last words here</p></div>'
    assert text_of(plain, weights) == f"Headline\n{LONG}\nLast words here" != text_of(plain)
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages, weights).collect()}
    assert got == {**{i: LONG for i in range(40)}, None: "", 50: ""}
    none = pages.filter(F.lit(False))
    assert main_text.learn_weights(none) == {} and main_text.extract_main_text(none, {}).count() == 0

"""Main texts of small made-up pages."""

from __future__ import annotations

import pytest

from stylepulse.llm import main_text
from tests.llm.rows import prose

SCHEMA = "page_id long, url string, html string, host string, paths string"
LONG, OTHER = prose(1, 40), prose(2, 60)
MENU = '<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>'


def alone(html: str) -> str:
    return main_text.text_within(list(main_text.blocks(html)), [])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain  words", "plain words"),
        (f"<html><head><title>T</title><style>p{{}}</style></head><body>{MENU}<article><h1>A &amp; B</h1><p>{LONG}</p></article><footer>&copy; x</footer></body></html>", f"A & B {LONG}"),
        # A script that writes tags, a comment with tags, open and unclosed tags, and a line break.
        (f'<body><script>var t="<p>no</p>";</script><!-- <p>no</p> --><article><p><b>{LONG}<br><p>one\n two</article><p>after', f"{LONG} one two"),
        # Inline tags don't part words, block tags do.
        (f"<article><p>{LONG}</p><p>w<b>or</b>d</p><ul><li>a<li>b</ul></article>", f"{LONG} word a b"),
        # Side matter inside the article goes, its own heading stays.
        (f'<article><header><h1>Title</h1></header><p>{LONG}</p><div class="share-buttons ad">x</div><p>{LONG}</p><section id="comments"><p>{OTHER} {OTHER}</p></section></article>', f"Title {LONG} {LONG}"),
        (f'<body class="has-sidebar"><div class="site-header"><p>{OTHER}</p></div><div class="cookie-notice">{OTHER}</div><div class="story"><h1>T</h1><div class="text"><p>{LONG}</p></div></div>'
         f'<div role="complementary">{OTHER}</div><form><label>{OTHER}</label></form></body>', f"T {LONG}"),
        (f'<div title="a > b"><p class="x" y">{LONG}</p></div>', LONG),
        ("<p>a < b and c", "a < b and c"),
        (f"<article><p>{LONG}</p></article><p class=", LONG),
    ],
)
def test_article_of_a_single_page(html, text):
    assert alone(html) == text


def test_pages_of_a_host_agree_on_the_place_of_the_article(spark):
    # On two pages the talk below the article is longer than the article; one of them has no others to learn from.
    page = lambda article, talk: f'<body>{MENU}<div class="c1"><h1>T</h1><p>{article}</p></div><div class="c2x"><p>{talk}</p></div></body>'
    rows = [(n, f"http://one.example/{n}", page(f"{LONG} {OTHER}", LONG)) for n in range(5)]
    rows += [(10, "http://one.example/10", page(LONG, f"{OTHER} {OTHER}")), (11, "http://two.example/", page(LONG, f"{OTHER} {OTHER}"))]
    rows += [(12, None, None), (12, None, None), (13, "http://one.example/13", ""), (14, "http://one.example/14", f"<main><p>{OTHER}</p></main>")]
    table = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    found = [(row.page_id, row.url, row.text) for row in main_text.extract(table).collect()]
    expected = {10: f"T {LONG}", 11: f"T {LONG} {OTHER} {OTHER}", 12: "", 13: "", 14: OTHER} | {n: f"T {LONG} {OTHER}" for n in range(5)}
    assert sorted(found, key=str) == sorted([(page_id, url, expected[page_id]) for page_id, url, _ in rows], key=str)
    assert main_text.extract(table.limit(0)).count() == 0


def test_hosts_joined_by_key_give_the_same_texts(spark, tiny_dir, monkeypatch):
    usual = sorted(map(tuple, main_text.main_texts(spark, tiny_dir).collect()))
    monkeypatch.setattr(main_text, "BROADCAST_CHARS", -1)
    assert sorted(map(tuple, main_text.main_texts(spark, tiny_dir).collect())) == usual


def test_a_very_long_page_is_read_whole():
    html = "<body>" + MENU + "<div>" * 300 + f"<p>{LONG}</p>" * 20000 + "</div>" * 300
    assert alone(html) == " ".join([LONG] * 20000)

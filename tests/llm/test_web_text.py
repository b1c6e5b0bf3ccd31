"""Main text extraction on web pages made up for the tests."""

import pytest

from ledgerforge.llm.web_text import extract_main_text, main_text

LONG = "A sentence that goes on for a while, so that the paragraph has far more text than tags. " * 3
LONG = LONG.strip()
MENU = "<ul><li><a href=/a>Start</a><li><a href=/b>Archive</a><li><a href=/c>About us</a></ul>"


def article(*blocks):
    return "\n\n".join(blocks)


PAGES = {
    "article element": (
        f"<head><title>T</title><style>p{{}}</style></head><body><nav>{MENU}</nav><article><h1>Title</h1><p><b>{LONG}<br><p>Yes.</p>"
        f"<script>var t='</p>'</script><p>Fish &amp; chips&nbsp;&copy; \n twice</article><footer>{LONG}</footer>",
        article("Title", LONG, "Yes.", "Fish & chips © twice"),
    ),
    "only classes": (
        f"<body class='has-sidebar'><div id=topNav>{MENU}</div><div class=content><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>"
        f"<div class='sideBar sidebar'>{LONG}</div><div id=comments><p>{LONG}</p></div><div class=cookie-notice>{LONG}</div>",
        article("Title", LONG, "Short.", LONG),
    ),
    "no names at all": (
        f"<table><tr><td>{MENU}</td><td><h2>Title</h2><p>{LONG}</p><p>Short.</p><p>{LONG} <a href=/x>More</a></p></td></tr></table>{MENU}",
        article("Title", LONG, "Short.", LONG + " More"),
    ),
    "form around the page": (
        f"<form id=page><div class=header>{LONG}</div><main><p>{LONG}</p><form>Name <input> <button>Send</button></form></main></form>",
        LONG,
    ),
    "readers' articles": (
        f"<article class=post><header><h1>Title</h1></header><p>{LONG}</p></article>"
        f"<section id=comments><article class=comment>{LONG} {LONG}</article></section>",
        article("Title", LONG),
    ),
    "hidden text": (f"<article><p>{LONG}</p><p style='display: none'>{LONG}</p><p hidden>no</p><p>in<i>side</i></p></article>", article(LONG, "inside")),
    "advert in a line": (f"<article><p>Before <span class=ad>Buy!</span> after.</p><p>{LONG}</p></article>", article("Before after.", LONG)),
    "cut off": (f"<article><p>{LONG}</p><p>Last <a href='/ne", article(LONG, "Last")),
    "unended comment": (f"<article><p>{LONG}</p><!-- {LONG}", LONG),
    "odd declaration": (f"<![if IE]><article><p>{LONG}</p></article><![foo", LONG),
    "empty": ("", ""),
    "tags only": ("<p></p><br>", ""),
    "menu only": (f"<nav>{MENU}</nav>", ""),
    "plain text": (" just \n text ", "just text"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert main_text(html) == expected


def test_long_and_broken_pages_end_soon():
    for html in ("<div>" * 30_000 + "x" + "</p>" * 30_000, '<a b="' * 30_000, "<!--" * 30_000, "<" * 30_000 + ">", "<b>" * 9_000 + "<li>x" * 9_000):
        main_text(html)
    paragraphs = [f"{i} {LONG}" for i in range(5_000)]
    assert main_text("<p>" + "<p>".join(paragraphs)) == article(*paragraphs)


def test_table_keeps_rows_and_columns(spark):
    rows = [(1, f"<p>{LONG}", "old", 0), (1, f"<p>{LONG}", "old", 0), (2, None, None, None), (None, "", "old", 1)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, tags int")
    found = extract_main_text(pages)
    assert found.columns == pages.columns
    expected = [(1, LONG, 0), (1, LONG, 0), (2, "", None), (None, "", 1)]
    assert sorted(map(tuple, found.select("page_id", "text", "tags").collect()), key=repr) == sorted(expected, key=repr)
    assert extract_main_text(pages.limit(0)).count() == 0

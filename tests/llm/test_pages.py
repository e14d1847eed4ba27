"""Malformed, nested and odd web pages; all are made up."""

import time

import pytest

from driftwood.llm.html_text import main_text, main_texts

ARTICLE = "<h1>A title</h1>" + "".join(f"<p>Paragraph {k} says enough to count as text.</p>" for k in range(5))
TEXT = "A title\n\n" + "\n\n".join(f"Paragraph {k} says enough to count as text." for k in range(5))


@pytest.mark.parametrize("page", [
    f"<![foo[bar]]>{ARTICLE}", f"<div>{ARTICLE}</div><![x]>", f"<![if !IE]>{ARTICLE}<![endif]>", f"<!x y>{ARTICLE}",
    f"<form id='aspnetForm'><nav>Menu</nav><div>{ARTICLE}</div><input type='submit'></form>",
    f"<article>{ARTICLE}<form><p>Search this site for more</p><button>Go</button></form></article>",
    f"<main>{ARTICLE}</main><form>Write to us</form>",
])
def test_declarations_and_forms(page):
    assert main_text(page) == TEXT


@pytest.mark.parametrize("tag", ["div", "span", "x-part", "b", "li", "a"])
def test_deep_nesting_takes_linear_time(tag):
    start = time.monotonic()
    assert main_text("<p>first" + f"<{tag} class='t'>" * 80_000 + "inner text").endswith("inner text")
    assert time.monotonic() - start < 20


def test_odd_rows_of_a_table(spark):
    rows = [(1, "u", f"<p>{ARTICLE}", 5), (1, "u", f"<p>{ARTICLE}", 5), (None, None, None, None), (2, "v", "", 1),
            (3, "w", "<p>" + "long words " * 200_000, 1), (4, "x", "<![a[b]]>", 1)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted(((r.page_id or 0), r.url, len(r.text)) for r in main_texts(df).collect())
    assert got == sorted([(1, "u", len(TEXT))] * 2 + [(0, None, 0), (2, "v", 0), (3, "w", 2_199_999), (4, "x", 0)])
    assert main_texts(df.limit(0)).collect() == []

"""Main text of web pages, on pages made up for the tests."""

from __future__ import annotations

import pytest

from crashlens.llm.markup import MAX_DEPTH, read_page
from crashlens.llm.wrappers import article, extract_articles, infer, reading_plan

FRAME = (
    "<!DOCTYPE html><html><head><title>T {0}</title><style>p{{}}</style><script>var a='</p>';</script></head><body>"
    "<nav><ul><li><a href='/'>Home</a></ul></nav><!-- x --><div class='ad'>Buy {0}</div>{1}"
    "<aside>More</aside><form>Name<input></form><footer>&copy; {0}</footer></body></html>"
)
PLAIN = "<div class='top'>The daily page</div><ul><li><a>One</a><li><a>Two</a></ul><div class='story'><h2>{0}</h2><p>{1}<p>{2}</div><div id='comments'>Nice!</div>"


def _story(n: int) -> str:
    return FRAME.format(n, f"<article><h1>Head {n} &amp; &lt;b&gt;</h1><p><b>first\n line {n}<br><p>a<i>b</i>c&nbsp; d</p>" + f"<p>more {n}</p>" * n + "</article>")


def _want(n: int) -> str:
    return "\n".join([f"Head {n} & <b>", f"first line {n}", "abc d", *[f"more {n}"] * n])


def test_articles_of_a_host(spark):
    rows = [(n, f"https://a.example.org:80/{n}", _story(n), "own", n) for n in range(6)] * 2
    rows += [(10, None, None, "own", 1), (11, "not a url", "", "own", 2), (12, "http://A.example.org", "only text & more", None, 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, doc int").repartition(4)
    found = extract_articles(pages)
    assert found.columns == ["page_id", "url", "html", "doc", "text", "n_chars"]
    got = sorted((r.page_id, r.text, r.n_chars) for r in found.collect())
    want = [(n, _want(n)) for n in range(6)] * 2 + [(10, ""), (11, ""), (12, "only text & more")]
    assert got == sorted((n, t, len(t)) for n, t in want)


def test_empty_table(spark):
    assert extract_articles(spark.createDataFrame([], "url string, html string")).count() == 0


def test_wrapper_finds_unmarked_articles():
    words = ["alpha", "beta gamma", "delta epsilon zeta", "eta"]
    pages = [FRAME.format(i, PLAIN.format(f"Title {w}", f"The story of {w} is long.", f"It ends with {w}.")) for i, w in enumerate(words)]
    plan = reading_plan(infer(pages))
    assert [article(p, plan) for p in pages] == [f"Title {w}\nThe story of {w} is long.\nIt ends with {w}." for w in words]


def test_alignment_makes_slots_optional_and_repeated_groups():
    wrapper = infer(["<h1>A</h1><p>x</p><p>y</p>", "<h1>A</h1><div>new</div><p>z</p>"])
    (head,), (div,), (text,) = (list(g.items()) for g in wrapper.groups)
    assert [k for k, _ in (head, div, text)] == ["h1", "div", "p"]
    assert head[1].groups[0]["#"].fixed is not None and text[1].groups[0]["#"].fixed is None  # a fixed string and a slot
    assert div[1].seen < wrapper.seen < text[1].seen  # an optional and a repeated group
    wrapper = infer(["<dl><dt>a<dd>b<dt>c<dd>d</dl>"])
    assert [sorted(g) for g in wrapper.groups[0]["dl"].groups] == [["dd", "dt"]]


@pytest.mark.parametrize(
    "page", ["<", "a < b", "<p", "<p class='x", "<!-- open", "<script>never closed", "</p></div>", "<div>" * 5000 + "deep", "<a b=\"" * 3000, "&#0;&#xD800;&amp"]
)
def test_broken_pages_are_read(page):
    text = article(page, reading_plan(infer([page])))
    text.encode()
    assert ("deep" in page) == (text == "deep") and len(read_page(page).children) <= 1


def test_depth_limit_keeps_text():
    page = "<article>" + "<div>" * (2 * MAX_DEPTH) + "in" + "</div>" * (2 * MAX_DEPTH) + "<p>after</p></article>"
    assert article(page, reading_plan(infer([page]))).split("\n") == ["in", "after"]

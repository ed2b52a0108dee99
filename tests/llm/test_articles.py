"""Article extraction on pages made up for the tests."""

import pytest

from tessel.llm.articles import extract_articles, main_text
from tests.llm.samples import prose

STORY = [prose(k, 40) for k in range(4)]
NOISE = "Buy now, pay later, all sizes, all colours, free returns, today only."


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>Other title</title><style>p{{a:b}}</style></head><body class='has-sidebar'>{body}</body></html>"


PARTS = "".join(f"<p>{p}</p>" for p in STORY)


@pytest.mark.parametrize("before, after", [
    ("<article>", "</article>"), ("<div id=content>", "</div>"), ("<main><div class='post-body'>", "</div></main>"),
    ("<form action=/><div><article>", "</article></div></form>"), ("", ""), ("<table><tr><td><div>", "</div></table>")])
@pytest.mark.parametrize("noise", [
    "<nav><ul><li><a href=/>{}</a></ul></nav>", "<header><p>{}</p></header>", "<footer>{}</footer>", "<aside><p>{}</aside>",
    "<div class='sidebar'><p>{}</p></div>", "<div class='ad'>{}</div>", "<div id='cookie-notice'><p>{}</p></div>",
    "<form><label>{}</label><input></form>", "<section class='comments'><p>{}</p><p>{}</p></section>",
    "<script>var t = '<p>{}</p>';</script>", "<!-- <p>{}</p> -->", "<div role=alert>{}</div>", "<p hidden>{}</p>"])
def test_the_article_is_found_whole_and_alone(before, after, noise):
    noise = noise.replace("{}", NOISE)
    html = page(f"{noise}{before}<h1>A title</h1>{PARTS}{after}{noise}")
    assert main_text(html) == "\n\n".join(["A title", *STORY])


def test_noise_inside_the_article_goes():
    html = page(f"<article><h1>A title</h1><div class=share>{NOISE}</div>{PARTS}<div class='ad'><p>{NOISE}</p></div></article>")
    assert main_text(html) == "\n\n".join(["A title", *STORY])


def test_blocks_white_space_and_references():
    html = "<article><h2>Tea &amp; more</h2><p>a\n <b>b</b>c&nbsp;&#x20AC;<br>d<ul><li>one<li>two</ul><p><i>x<p>y</i> z</article>"
    assert main_text(html) == "Tea & more\n\na bc € d\n\none\n\ntwo\n\nx\n\ny z"


def test_parts_side_by_side_belong_together():
    html = page(f"<div id=all><div><h1>A title</h1><p>{STORY[0]}</p><p>{STORY[1]}</p></div><div><p>{STORY[2]}</p></div></div>")
    assert main_text(html) == "\n\n".join(["A title", *STORY[:3]])


@pytest.mark.parametrize("html", [None, "", " ", "<", "<p", "<nav>a, b</nav>", "<script>a", "<a href=/>only links</a>"])
def test_pages_without_an_article(html):
    assert main_text(html) in ("", "<", "<p")


def test_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + "deep, text") == "deep, text"
    assert main_text("<p>word, word" * 50_000).count("\n\n") == 49_999


def test_rows_clashing_names_and_no_rows(spark):
    rows = [(1, "u", page(PARTS), "old", 3), (1, "u", page(PARTS), "old", 3), (None, None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = sorted(extract_articles(pages).collect(), key=lambda r: r.n_chars)
    want = "\n\n".join(STORY)
    assert [tuple(r) for r in found] == [(None, None, "", 0)] + [(1, "u", want, len(want))] * 2
    assert extract_articles(pages.limit(0)).count() == 0

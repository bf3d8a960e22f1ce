"""Main text of pages with known articles."""

import re
import time
from html import unescape

import pytest
from pyspark.sql import functions as F

from vinlake.llm.html_text import extract_main_text, main_text

BODY = "The first sentence, with a comma. It goes on; and on."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain words.", "plain words."), ("<p>a &amp; b&nbsp;&lt;c&#233;", "a & b <cé"),
    ("<body><nav><a href='/'>Home</a></nav><header>Site</header><article><header><h1>T</h1></header><p>One <b>t</b>wo."
     "<br>Three<p>Four</article><aside>More</aside><footer>(c)</footer>", "T One two. Three Four"),
    ("<div class='menu'>x</div><div id=cookie-notice>y</div><div><p>" + BODY + "</p><p>Yes.</p></div>"
     "<ul><li><a href=1>Link one</a></li><li><a href=2>Link two</a></li></ul><div class='comments'><p>" + BODY + "</p></div>",
     BODY + " Yes."),
    ("<main><p>a<script>if (a<b) '</p>'</script>b</p><style>p{}</style><!-- <p>no --><form>f</form><p>c</main>", "ab c"),
    ("<article><p>" + "long text. " * 100_000 + "<!-- never closed <p>x", ("long text. " * 100_000).strip()),
    ("<p title='a>b'>kept</p>" + "<div>" * 3000, "kept"), ("a < b and <3", "a < b and <3"),
])
def test_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("tag", ["article", "main"])
def test_short_cells_and_items_of_an_article_stay(tag):
    long = "<p>" + "A sentence, as long as this. " * 10 + "</p>"
    table = "<table><tr>" + "<td>cell value</td>" * 12 + "</tr></table>"
    nested = "<ul><li>one<ul><li>two<ul><li>three</li></ul></li></ul></li></ul><ol><li><a href=x>source</a></li></ol>"
    text = main_text(f"<div>Menu</div><{tag}>{long * 10}{table}{nested}</{tag}>")
    assert text.endswith("this. " + "cell value " * 12 + "one two three source") and text.startswith("A sentence")


ARTICLE = "<p>" + BODY + "</p><p>Yes.</p>"


@pytest.mark.parametrize("html", [
    "<div class='site has-sidebar'><article class='post no-comments'>{}</article></div>",
    "<div class='layout sidebar'><div class=sidebar>Side note.</div><article>{}</article></div>",
    "<div id=search><main class='share'>{}</main></div>",
    "<div class='page sidebar'><div>{}</div><div class='related-posts'>More.</div></div>",
    "<article>{}</article><div class='sidebar'><article>Teaser.</article></div>",
    "<article>{0}</article><section id=comments><article class='comment-body'>{0}{0}{0}</article></section>",
    "<div>{0}</div><div class='post-comments'>{0}{0}{0}</div>",
])
def test_names_of_wrappers_do_not_cut_the_article(html):
    assert main_text("<body class='sidebar'>" + html.format(ARTICLE)) == BODY + " Yes."


def test_links_beside_an_article_are_left_out():
    assert main_text("<main><article><p>Text.</p></article><p>Note.</p><ul><li><a href=x>Other page</a></li></ul></main>") == "Text. Note."


def test_articles_of_the_page_table(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("html", extract_main_text(F.col("html")).alias("text")).collect()
    for page in pages:
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        blocks = re.sub("</?b>", "", article)
        assert page.text == " ".join(unescape(re.sub("<[a-z/][^>]*>", " ", blocks)).split())


def test_scores_find_articles_that_are_not_marked(spark, sf001):
    pages = [r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").select("html").collect()]
    for html in pages:
        assert main_text(re.sub("(</?)article>", r"\1div>", html)) == main_text(html)


@pytest.mark.parametrize("html", [
    "<a" * 500_000, "<!" * 500_000, "<div>" * 200_000, "<div class=menu>x" * 60_000, '<a "' * 250_001 + ">",
    "<div>" * 100_000 + "</p>" * 100_000, "<script>" + "</script" * 100_000])
def test_broken_markup_takes_linear_time(html):
    started = time.perf_counter()
    main_text(html)
    assert time.perf_counter() - started < 5

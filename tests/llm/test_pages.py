"""The main text of pages that are made up for these tests."""

import pytest

from starmart.llm.pages import main_text, with_main_text

ARTICLE = """<!DOCTYPE html><html><head><title>Bread</title><style>p{margin:0}</style><script>var t="</p><p>no</p>";</script></head>
<body><header><h1>Kitchen news</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">Bread</a></ul></nav>
<div class="cookie-notice"><p>We store small files on your device to remember what you like to read here.</p></div>
<article class="post"><h1>Bread &amp; butter</h1><p>Mix  flour
and&nbsp;water &lt;slowly&gt;.<br>Wait.<p><b>Bake</b>.</p><form><p>Your name</p></form><ul><li>Salt<li>Water</ul>
<section id="comments"><p>I tried this and it was far too salty, never again, says a reader.</p></section></article>
<aside><p>More about bread from around the world, and the people who bake it.</p></aside>
<footer>&copy; Kitchen news</footer>"""


def test_article():
    assert main_text(ARTICLE) == "Bread & butter\nMix flour and water <slowly>. Wait.\nBake.\nSalt\nWater"


def test_page_without_article():
    menu = "".join(f'<div><a href="/{i}">Link number {i}</a> | <a href="/x{i}">More</a></div>' for i in range(12))
    text = "<h2>Rain</h2><p>" + "Rain fell on the hills all week. " * 9 + "</p><p>It stopped.</p><p>" + "Then rivers rose again. " * 9 + "</p>"
    page = f"<body><div>{menu}</div><div>{text}</div><div>{menu}</div></body>"
    assert main_text(page) == "Rain\n" + ("Rain fell on the hills all week. " * 9).strip() + "\nIt stopped.\n" + (
        "Then rivers rose again. " * 9).strip()


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), (" \n ", ""), ("plain", "plain"), ("<p>a<script>b", "a"), ("<nav>only a menu</nav>", ""),
    ("<article>a<!-- b", "a b"), ("<article>a<p>b<a href='x", "a\nb"), ("</div></p>a</b>", "a"), ("1 < 2 &amp 3", "1 < 2 & 3")])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_long_pages_take_time_in_proportion():
    for piece in ("<a ", "<!--", "<b>", "</", "<a x=\"", "<p>x"):
        main_text(piece * 100_000)


def test_all_rows_and_columns_stay(spark):
    pages = spark.createDataFrame([(1, ARTICLE, "own"), (1, ARTICLE, "own"), (2, None, None)], "page_id int, html string, n_chars string")
    found = with_main_text(pages, into="main")
    assert found.columns == ["page_id", "html", "n_chars", "main"]
    assert sorted((r.page_id, r.main) for r in found.collect()) == [(1, main_text(ARTICLE))] * 2 + [(2, "")]
    assert with_main_text(pages.limit(0)).count() == 0

"""Main text of pages whose layout is written out here."""

from __future__ import annotations

from geopulse.llm import html_text

ARTICLE = "<h1>A &amp; B</h1><p>First  <b>bold<br>line</p><p>Second\n&eacute;.<ul><li>one<li>two</ul>"
SHELL = (
    "<!DOCTYPE html><html><head><title>T</title><script>var t='</p><p>no';</script></head><body><header>Site</header><nav><a>Menu</a></nav>"
    "<div class='cookie-notice'>We use cookies</div><div class=post-{n}>{body}<div id=comments><p>Nice!</p></div></div>"
    "<aside>Side</aside><form>Search</form><footer>&copy; me</footer></body></html>"
)
EXPECTED = "A & B\n\nFirst bold line\n\nSecond é.\n\none\n\ntwo"


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 as host", "2 as path")
    return {r.page_id: r.text for r in html_text.page_texts(pages).collect()}


def test_only_the_article_remains(spark):
    rows = [(i, f"http://a.example/{i}", SHELL.replace("{n}", str(i)).replace("{body}", ARTICLE)) for i in range(4)]
    assert texts(spark, rows) == dict.fromkeys(range(4), EXPECTED)


def test_the_host_decides_where_a_page_misleads(spark):
    two = "<body><main><p>{a}</p></main><section class=teaser><p>{b}</p></section></body>"
    rows = [(i, "https://B.example:80/x", two.replace("{a}", "long story " * 9).replace("{b}", "teaser")) for i in range(5)]
    rows.append((9, "https://b.example/y", two.replace("{a}", "short").replace("{b}", "teaser words " * 30)))
    assert texts(spark, rows)[9] == "short"


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "", ""), (3, "nowhere", "just text &lt;3"), (4, "http://c.example", "<p>un<closed"), (None, "http://c.example", "<div><p>x</div>y")]
    got = texts(spark, rows)
    assert got[1] == got[2] == ""
    assert got[3] == "just text <3"
    assert got[4] == "un<closed"
    assert got[None] == "x"
    assert texts(spark, [(7, "http://d.example", "<article>" + "<p>word</p>" * 20_000)])[7].count("word") == 20_000
    assert texts(spark, [(8, "http://d.example", "<!-- no --><style>p{}</style>")])[8] == ""


LONG = "<p>" + "a long story " * 30 + "</p>"


def test_layout_words_around_an_article_do_not_hide_it(spark):
    side = "<div class=sidebar><p>Side</p></div><div id=comments><article class=comment><p>Nice!</p></article></div>"
    wrappers = ["<div class='content-sidebar-wrap'>", "<div class='post comments-open'>", "<form action=/x>", "<div class=has-sidebar><section>"]
    rows = []
    for i, wrapper in enumerate(wrappers):
        for j, inner in enumerate((f"<article><h1>T</h1>{LONG}</article>", f"<main><h1>T</h1>{LONG}</main>", f"<div class=entry><h1>T</h1>{LONG}</div>")):
            rows.append((i * 3 + j, f"http://{i}-{j}.example/", f"<body><nav>Menu</nav>{wrapper}{inner}{side}</body>"))
    assert texts(spark, rows) == dict.fromkeys(range(12), "T\n\n" + ("a long story " * 30).strip())


def test_title_and_siblings_belong_to_a_page_without_an_article(spark):
    story = ("a long story " * 30).strip()
    pages = {
        1: f"<div class=top>Call us</div><div class=post><h1>Title</h1><p>Intro</p><div class=entry>{LONG}{LONG}</div></div>",
        2: f"<div class=page><div class=part-one>{LONG}</div><div class=part-two>{LONG}</div></div>",
    }
    got = texts(spark, [(i, f"http://{i}.example/", f"<html><body>{page}<footer>Us</footer></body></html>") for i, page in pages.items()])
    assert got == {1: f"Title\n\nIntro\n\n{story}\n\n{story}", 2: f"{story}\n\n{story}"}


def test_no_pages(spark):
    assert html_text.page_texts(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0

import pytest

from graph_overlap.llm.main_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var x = "</p><p>no";</script></head>
<body class="no-sidebar"><header><h1>Site name</h1><a href="/">Home</a></header>
<nav><ul><li><a href="/a">Menu entry, first</a><li><a href="/b">Menu entry, second</a></ul></nav>
<div id="cookie-notice">We use cookies, lots of them, on every page that we have.</div>
<div class="wrap"><div class="content"><h2>Title &amp; more</h2>
<p>First   paragraph, with some text, and commas, that goes on &eacute;.
<p>Second <b>para</b>graph<br>here, longer than a few characters, yes.<ul><li>one item<li>two</ul>
<form><p>Enter your name, please, and your address, too.</p></form></div>
<div class="sidebar"><p>Sidebar text, long enough, to be counted, here.</p></div></div>
<section id="comments"><p>Great article, thanks, I liked it, a lot, really.</p></section>
<footer>&copy; somebody</footer><!-- <p>hidden</p> --></body></html>"""


def test_only_the_article_is_left():
    assert main_text(PAGE) == (
        "Title & more First paragraph, with some text, and commas, that goes on é."
        " Second paragraph here, longer than a few characters, yes. one item two"
    )


def test_broken_markup():
    assert main_text("<p>Some text that is long enough, with a tag cut <a hre") == "Some text that is long enough, with a tag cut"
    assert main_text("a < b and c > d") == "a < b and c > d"
    assert main_text("<article><p>One.<div><p>Two.</article>") == "One. Two."
    for page in (None, "", "<", "<div>" * 30_000, "<a '<" * 30_000, "<nav>only a menu</nav>"):
        assert main_text(page) in ("", "<")


LONG = "A paragraph, long enough, to count as text of the article, with commas, and then some more."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<body><form action=x><nav>Menu</nav><div><p>{LONG}<p>Short.</div></form>", f"{LONG} Short."),
        (f'<article class="category-social-science"><p>{LONG}</article>', LONG),
        (f'<div class="category-social-science"><p>{LONG}</div><div class=ad>Buy.</div>', LONG),
        (f'<div><p>{LONG}<p title="the hidden gem">Gem.<p data-id="share-1">One.<p>{LONG}</div>', f"{LONG} Gem. One. {LONG}"),
        (
            f"<body><div><p>{LONG}</div><p>Short.</p><blockquote>Quote.</blockquote><div><p>Small.</div>loose<div><p>{LONG}</div>",
            f"{LONG} Short. Quote. Small. loose {LONG}",
        ),
        (f"<div><p>{LONG}<ul><li><a href=a>First source</a><li><a href=b>Second source</a></ul><p>{LONG}</div>", f"{LONG} First source Second source {LONG}"),
        (f"<article><p>{LONG}<ul><li><a href=a>Source</a></ul></article>", f"{LONG} Source"),
        (f"<div><ul><li><a href=a>Menu</a></ul><p>{LONG}<ul><li><a href=a>Next</a></ul></div>", LONG),
    ],
)
def test_text_of_the_article_is_never_lost(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["div class=comments", "article class=comment", "div hidden", "div style='display: none'", "div class='cookie-notice'", "form"])
def test_other_parts_are_left_out_even_when_long(part):
    tag = part.split()[0]
    assert main_text(f"<body><article><p>Short article.</article><{part}><p>{LONG}<p>{LONG}</{tag}></body>") == "Short article."


def test_odd_and_empty_tables(spark):
    rows = [(1, None, PAGE, 1), (1, None, PAGE, 1), (None, "u", None, 2), (2, "u", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = extract_main_text(pages)
    assert sorted(r.n_chars for r in found.collect()) == [0, 0, len(main_text(PAGE)), len(main_text(PAGE))]
    assert extract_main_text(pages.limit(0)).isEmpty()

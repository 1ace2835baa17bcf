"""Main text of pages made up for the test: marked articles, unmarked ones, and broken markup."""

import pytest

from outreach.llm.page_text import extract_text, main_text, surges

LONG = "This sentence stands for the body of an article and is therefore longer than any menu or notice on the page."

PAGES = {
    "article": (f"""<html><head><title>T</title><style>p {{}}</style><script>var a = "<p>no</p>";</script></head><body>
        <header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy!</div>
        <article><header><h1>Head &amp; line</h1></header><p>{LONG}<p>Short  <b>bold</b>&nbsp;text.<aside>More</aside>
        <p>End&lt;<form><input name=q></form><!-- <p>gone</p> --></article><footer>&copy; me</footer></body></html>""",
                f"Head & line\n{LONG}\nShort bold text.\nEnd<"),
    "names only": (f"""<body class="has-sidebar"><div id="topMenu"><a href=a>Home</a></div><div class="page"><h1>Head</h1>
        <p>{LONG}</p><div class="newsletter-box">Sign up</div><p>Short.</p></div><div id="sidebar"><p>{LONG} Side.</p></div>
        <div class='cookie-notice'>{LONG}</div><section class="comments"><p>{LONG} Said a reader.</p></section>""",
                   f"Head\n{LONG}\nShort."),
    "no names": (f"""<div><a href=1>One</a></div><div><a href=2>Two</a></div><div><a href=3>Three</a></div>
        <div><div><p>{LONG}</p><p>Short.</p></div></div><div><div><p>Small print</p></div></div>""", f"{LONG}\nShort."),
    "page in a form": (f"<form id=f><nav>Menu</nav><div><p>{LONG}</p></div><select><option>x</select></form>", LONG),
    "comments as articles": (f"<article><p>Tiny</p><div id=comments><article class=comment>{LONG}</article></div></article>",
                             "Tiny"),
    "cut off": (f"<article><p><b>{LONG}<br><p>And the la", f"{LONG}\nAnd the la"),
    "hidden": (f"<p>{LONG}</p><p hidden>secret</p><p style='display: none'>secret</p>", LONG),
    "plain text": ("a < b &am c", "a < b &am c"),
    "only a menu": ("<nav>Menu</nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_surges_end_where_a_window_is_empty():
    assert surges([0, 9, 100, 0, 0, 5, 0, 0, 0, 7, 0, 0, 0, 0, 50, 50]) == [(1, 6), (14, 16)]
    assert surges([]) == surges([0, 0]) == [] and surges([0, 3]) == [(1, 2)]


def test_every_page_gives_a_row(spark):
    rows = [(i, "u", html, "old") for i, (html, _) in enumerate(PAGES.values())] + [(None, None, "<p>x" + "<div>" * 5000, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r for r in extract_text(pages).collect()}
    assert {i: found[i]["text"] for i in range(len(PAGES))} == dict(enumerate(text for _, text in PAGES.values()))
    assert found[None]["text"] == "x" and found[0]["n_chars"] == len(found[0]["text"])
    assert extract_text(pages.limit(0)).count() == 0

import random
from itertools import combinations

from gatehouse.llm.page_text import BESIDE, INSIDE, common_lines, extract_text, page_lines

#: A page made up for these tests, with each kind of thing beside the article.
FULL = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p><p>x</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">A</a></ul></nav><!-- <p>hidden</p> --><div class="ad">Buy</div>
<article><h1>Head &amp; <b>li</b>ne</h1><p title="a>b">One<br>two &lt;3 &eacute;<p>Three  <i>four</i>
five</p><aside>Side</aside><form><input><button>Go</button></form><div id="comments"><p>First!</p></div><p>if a < b then</p></article>
<div class="cookie-notice">We use</div><footer>&copy; 2030</footer></body><div cla"""


def open_page(*lines):
    return "<html><body>" + "".join(f"<div>{x}</div>" for x in lines) + "</body></html>"


def rows(spark, pages):
    df = spark.createDataFrame([(i, u, h, "k") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, k string")
    return df, {r.page_id: r.text for r in extract_text(df).collect()}


def test_marked_pages(spark):
    pages = [("http://a/1", FULL), ("http://a/2", FULL), (None, None), ("http://[bad", ""), ("http://a/3", "no marks at all")]
    df, got = rows(spark, pages)
    text = "Head & line One two <3 é Three four five if a < b then"
    assert got == {0: text, 1: text, 2: "", 3: "", 4: "no marks at all"}
    assert extract_text(df.union(df)).where("page_id = 0").count() == 2
    assert extract_text(df.where("false")).collect() == []


def main_text(html):
    lines = page_lines(html)
    wanted = min((s for _, s in lines), default=INSIDE)
    return " ".join(t for t, s in lines if s == wanted and s != BESIDE)


def test_marks_take_nothing_of_the_article():
    """Markup made up after common page templates."""
    cases = {
        '<div class="content has-sidebar"><article><p>One</p></article></div>': "One",
        '<form id="f"><div>Menu</div><article><p>The whole text</p></article></form>': "The whole text",
        '<div class="page sidebar"><article><p>One</p><aside>Two</aside></article></div>': "One",
        '<article><div class="article-header"><h1>Head</h1></div><div class="header"><h2>Sub</h2></div><p>One</article>': "Head Sub One",
        '<p class="notice">Ad<p>One<p>Two': "One Two",
        '<ul><li class="ad">Ad<li>One<ul><li>Two</ul><li>Three</ul>': "One Two Three",
        '<table><tr><td class="ad">Ad<td>One<tr><td>Two</table>': "One Two",
        '<article><p>One <span class="ad">buy <span>this</span> now</span> two <i class="x">three</i></p></article>': "One two three",
        '<article><p>One <span class="ad">buy<p>Two</article>': "One Two",
        '<article>One</article><div id="comments"><article>First!</article></div>': "One",
        '<div>The text of the page</div><div class="sidebar"><article>Teaser</article></div>': "The text of the page",
        '<div class="comment-list"><article>First!</article></div><p>One': "One",
        '<div class="site-footer">Imprint</div><p>One<img class="ad">two<br>three': "One two three",
    }
    assert {html: main_text(html) for html in cases} == cases


def test_lines_shared_with_the_nearest_page_go(spark):
    """Pages without marks: one site repeats its menu and footer, another shares them with nobody."""
    site = [("http://s/%s/%d" % (part, i), open_page("Menu", part, f"Text {part} {i}", "More", f"End {i}", "Imprint")) for part in "xy" for i in range(4)]
    copy = ("http://s/x/0?copy", site[0][1])
    _, got = rows(spark, [*site, copy, ("http://t/x/0", open_page("Menu", "Only"))])
    assert [got[i] for i in range(8)] == [f"Text {part} {i} End {i}" for part in "xy" for i in range(4)]
    assert got[8] == got[0]
    assert got[9] == "Menu Only"


def test_common_lines_is_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.sample(range(9), rng.randrange(9)) for _ in "ab")
        got = common_lines(a, b)
        best = max(n for n in range(len(a) + 1) if any(_inside(c, b) for c in combinations(a, n)))
        assert len(got) == best and _inside([a[i] for i in got], b) and got == sorted(got)
    assert common_lines([1] * 5, [1] * 3) == [0, 1, 2]


def _inside(part, whole):
    rest = iter(whole)
    return all(x in rest for x in part)


def test_broken_markup_ends():
    for html in ("<", "<a", "<p class='x", "<!--", "<script>", "</p></p>", '<a b="' * 3000, "<div>" * 3000 + "x"):
        page_lines(html)

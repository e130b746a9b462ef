"""Page text from inferred wrappers, on made-up pages."""

import random
import time
from functools import reduce

import pyarrow as pa
import pytest

from riverbed.llm.page_text import _trees, aligned, article, extract, loaded, template_slots, texts, tree, wrappers

HEAD = '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
PAGE = HEAD + '<div class="ad">Buy</div><article><h1>One &amp; two</h1><p>a <b>b</b>c<br>d\n  e</p>{}</article><footer>f</footer></body></html>'
PAGES = [
    (1, "http://a.org/1", PAGE.format(""), "One & two a bc d e"),
    (2, "http://A.org/2", PAGE.format('<p>x<p>y &lt;z&gt;<section id="comments"><p>no!</p></section><form><input>n</form>'), "One & two a bc d e x y <z>"),
    (3, "https://a.org", None, ""),
    (4, "no host", "plain 1 < 2 text", "plain 1 < 2 text"),
    (5, None, "<p>cut <b>off &am", "cut off &am"),
    (6, "http://b.org", HEAD + "<div><p>body text</p></div><aside>side</aside>", "body text"),
    (6, "http://b.org", HEAD, ""),
]


def test_article_text_only(spark):
    frame = spark.createDataFrame([(i, u, h, 0) for i, u, h, _ in PAGES], "page_id long, url string, html string, host int")
    found = sorted([(r.page_id, r.url or "", r.text, r.n_chars) for r in extract(frame.repartition(3)).collect()])
    assert found == sorted((i, u or "", t, len(t)) for i, u, _, t in PAGES)
    assert extract(frame.where("page_id > 9")).count() == 0


def test_each_page_has_its_own_root(spark):
    pages = [
        "<nav>n</nav><article><p>one</p></article><div>side</div>",
        "<nav>n</nav><main><p>two</p></main><div>side</div>",
        "<nav>n</nav><div><p>three</p></div>",
    ]
    for address in ("http://c.org/{}", "no host {}"):
        rows = [(i, address.format(i), html) for i, html in enumerate(pages)]
        found = extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
        assert [r.text for r in sorted(found)] == ["one", "two", "three"]


def elements(wrapper):
    """name and occurrence of each element, with its parents' names."""
    path = {0: ""}
    for key, e in wrapper.items():
        path[key] = f"{path[e.parent]}/{e.name}" if key else ""
    return {path[key]: e.occurrence for key, e in wrapper.items() if key}


def test_wrapper_marks_repeated_and_optional_parts(spark):
    one, two = tree("<article><p>a</p><p>b</p></article>"), tree("<article><h1>t</h1><p>a</p></article><div>x</div>")
    expected = {"/article": "1", "/article/p": "+", "/article/h1": "?", "/div": "?"}
    assert elements(aligned(one, two)) == elements(aligned(two, one)) == expected
    assert elements(tree("<ul><li>a<div>b</div></li><li>c</li></ul>")) == {"/ul": "1", "/ul/li": "+", "/ul/li/div": "?"}
    row = wrappers(spark.createDataFrame([("h", "<article><p>a</p></article>")], "host string, html string")).first()
    assert row.template == [] and elements(loaded(row.wrapper)) == {"/article": "1", "/article/p": "1"}


def test_text_that_all_pages_share_is_the_template(spark):
    page = (
        '<div class="site-header"><p>My site</p></div><div class="entry-header"><h1>Title {0}</h1></div><p>Story {0}.</p>'
        '<div class="related-work"><p>Work {0}</p></div><div class="related-posts"><ul><li><a href="/">Other {0}</a></ul></div>'
        "<section><p>All rights reserved</p></section>"
    )
    rows = [(i, f"http://d.org/{i}", page.format(i)) for i in range(5)]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(found)] == [f"Title {i} Story {i}. Work {i}" for i in range(5)]
    assert "All rights reserved" in article(rows[0][2])


def test_pages_that_differ_only_outside_the_text_keep_it(spark):
    rows = [(i, "http://e.org", f"<nav>{i}</nav><div><p>Same story</p></div>") for i in range(5)]
    rows += [(i, "http://f.org", f"<nav>{i}</nav><article><h2>Summary</h2><p>Story {i}</article>") for i in range(5, 9)]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(found)] == ["Same story"] * 5 + [f"Summary Story {i}" for i in range(5, 9)]


@pytest.mark.parametrize(
    "html, text",
    [
        ('<div class="content with-sidebar"><p>The story.</p></div>', "The story."),
        ('<article><p>a</p><section class="related-work">b</section><div class="comment-list">no</div></article>', "a b"),
        ('<div class="entry-header"><h1>Title</h1></div><p>x', "Title x"),
        ("AT&<b>amp;</b>", "AT&amp;"),
        ("<p title=don't>it's</p><p class=\"x>open", "it's open"),
        ("<p>whole</p><p cla", "whole"),
    ],
)
def test_odd_markup(html, text):
    assert article(html, template_slots(tree(html))) == text


@pytest.mark.parametrize(
    "html, size",
    [
        ("<div>" * 100_000 + "x" + "</div>" * 100_000, 1),
        ("<div>" * 100_000 + "x" + "</section>" * 100_000, 1),
        ('<p class="x>t' * 50_001, None),
        ("<a '" * 100_000, 0),
        ("<p>" + "word " * 1_000_000, 4_999_999),
    ],
)
def test_very_long_pages_take_linear_time(html, size):
    start = time.process_time()
    found = article(html, template_slots(aligned(tree(html), tree(html))))
    assert size is None or len(found) == size
    assert time.process_time() - start < 60


def test_wrapper_does_not_depend_on_the_order_of_pages():
    rng = random.Random(4)

    def block(depth):
        names = rng.choices(["div", "section", "ul", 'div class="page-header"', "h2"], k=rng.randint(1, 3))
        return "".join(f"<{n}>{block(depth - 1) if depth and n != 'h2' else rng.choice('ab')}</{n.split()[0]}>" for n in names)

    for _ in range(100):
        pages = [block(2) for _ in range(6)]
        trees = [tree(p) for p in pages]
        one = reduce(aligned, trees)
        other = aligned(reduce(aligned, trees[3:]), reduce(aligned, trees[:4]))
        assert one == other
        assert {k for k, e in one.items() if e.text is not None} == {p.key for page in pages for p, text, _ in texts(page) if text}


def test_a_task_hands_on_one_wrapper_for_each_host():
    pages = [f"<article>{'<div>' * (i % 50)}t{'</div>' * (i % 50)}<h{i % 6 + 1}>t" for i in range(300)]
    batches = [pa.record_batch({"host": ["h"] * 100, "html": pages[k : k + 100]}) for k in (0, 100, 200)]
    (found,) = _trees(iter(batches))
    assert found.column("host").to_pylist() == ["h"]
    assert loaded(found.column("tree")[0].as_py()) == reduce(aligned, map(tree, pages))

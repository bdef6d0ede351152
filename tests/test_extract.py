"""Lenient HTML parsing, selectors and the extraction UDF on broken markup."""

from pyspark.sql import functions as F

from trawl.functions import dom
from trawl.functions.dom import step
from trawl.operators.extract import Extraction, Field, explode_cards, extract, links

# Made-up markup for the test: unclosed li/p, a script holding tags, no </html>.
BROKEN = """<html><body>
<ul><li class="card a"><a href="/v/1?from=x">One</a><span class="pay">10</span>
<li class="card"><a href="https://other.example/v/2">Two</a>
</ul>
<p>para <b>bold</b> tail<p>second
<script>var s = "<li class='card'><a href='/fake'>no</a></li>";</script>
<dl><dt>Цвет<dd>красный<dt>Вес<dd>1.5</dl>
<div class="wrap"><a href="a.html">x</a><span>s</span><a href="b.html">last</a></div>
"""


def test_tree_closes_implied_tags():
    root = dom.parse_html(BROKEN)
    cards = dom.select(root, (step("li", cls="card"),))
    assert len(cards) == 2  # the script body is raw text, not markup
    assert [c.full_text().strip() for c in cards] == ["One10", "Two"]
    assert [e.own_text() for e in dom.select(root, (step("dt"),))] == ["Цвет", "Вес"]
    assert [e.own_text() for e in dom.select(root, (step("dd"),))] == ["красный", "1.5"]
    paras = dom.select(root, (step("p"),))
    assert [p.own_text() for p in paras] == ["para  tail", "second\n\n"]  # a script does not close a p
    last = dom.select(root, (step("div", cls="wrap"), step("a", child=True, last_of_type=True)))
    assert [e.attrs["href"] for e in last] == ["b.html"]


def test_hrefs_ignore_script_text():
    assert dom.scan_hrefs(BROKEN) == ["/v/1?from=x", "https://other.example/v/2", "a.html", "b.html"]
    assert dom.scan_hrefs(None) == [] and dom.scan_hrefs("<a href") == []


def test_extract_cards_and_fields(spark):
    spec = Extraction(
        card=(step("li", cls="card"),),
        fields={
            "title": Field((step("a"),)),
            "link": Field((step("a"),), "@href", resolve=True),
            "pay": Field((step("span", cls="pay"),), "own"),
        },
    )
    pages = spark.createDataFrame(
        [(1, "https://jobs.example/list?p=1", BROKEN), (2, "https://jobs.example/", None), (3, "https://jobs.example/x", "<p>")],
        "page_id bigint, url string, html string",
    )
    cards = explode_cards(pages.select("page_id", extract({"x": spec}, F.col("html"), F.col("url")).alias("c")), "c")
    rows = [tuple(r) for r in cards.orderBy("page_id", "pos").collect()]
    assert rows == [
        (1, 1, "One", "https://jobs.example/v/1?from=x", "10"),
        (1, 2, "Two", "https://other.example/v/2", None),
    ]
    fields = Extraction(fields={"second_a": Field((step("a"),), "@href", pick=2), "all_dd": Field((step("dd"),), "own", pick=None)})
    one = pages.where("page_id = 1").select(extract({"x": fields}, F.col("html"), F.col("url")).alias("f")).first().f
    assert one.second_a == "https://other.example/v/2" and one.all_dd == ["красный", "1.5"]


def test_links_resolve_against_page(spark):
    pages = spark.createDataFrame([(1, " https://news.example/a/ ", '<a href="../b#x">b</a><link href="/s.css">')],
                                  "page_id bigint, url string, html string")
    got = pages.select(links(F.col("html"), F.col("url")).alias("l")).first().l
    assert [(x.href, x.url) for x in got] == [("../b#x", "https://news.example/b#x"), ("/s.css", "https://news.example/s.css")]


def test_nested_cards_in_one_parse(spark):
    spec = Extraction(fields={
        "next": Field((step("a", equals={"rel": "next"}),), "@href", resolve=True),
        "cards": Extraction(card=(step("li", cls="card"),), fields={"title": Field((step("a"),))}),
    })
    html = BROKEN + '<a rel="next" href="?p=2">next</a>'
    pages = spark.createDataFrame([(1, "https://jobs.example/list?p=1", html), (2, "https://jobs.example/x", None)],
                                  "page_id bigint, url string, html string")
    got = {r.page_id: r.x for r in pages.select("page_id", extract({"x": spec}, F.col("html"), F.col("url")).alias("x")).collect()}
    assert got[1].next == "https://jobs.example/list?p=2"
    assert [c.title for c in got[1].cards] == ["One", "Two"]
    assert got[2].next is None and got[2].cards == []


def test_indexed_select_equals_tree_walk():
    import random

    rng = random.Random(9)
    tags = ["div", "li", "p", "a", "span", "ul", "dt", "dd", "br"]
    for _ in range(40):
        parts = []
        for _ in range(rng.randint(5, 60)):
            t = rng.choice(tags)
            r = rng.random()
            if r < 0.55:
                parts.append(f'<{t} class="{rng.choice(["c", "d", "c d"])}">x')
            elif r < 0.85:
                parts.append(f"</{t}>")
            else:
                parts.append(f"<{t}/>y")
        root = dom.parse_html("".join(parts))  # made-up, deliberately unbalanced markup
        selectors = [(step("a"),), (step("div", cls="c"), step("span")), (step("li"), step("a", child=True)),
                     (step("div"), step("p"), step("a", last_of_type=True)), (step(cls="d"),)]
        scopes = [root] + dom.select(root, (step("div"),))[:3] + dom.select(root, (step("ul"),))[:2]
        for scope in scopes:
            for sel in selectors:
                walked = [el for el in scope.iter_elements() if dom._matches_chain(el, sel, len(sel) - 1)]
                assert dom.select(scope, sel) == walked


def test_gate_never_skips_a_page_that_can_match(spark):
    from trawl.operators.extract import _extract_one

    spec = Extraction(fields={
        "next": Field((step("a", cls="bloko-button", equals={"data-qa": "pager-next"}),), "@href"),
        "cards": Extraction(card=(step("div", cls="row_header"),), fields={"t": Field((step("a"),))}),
    })
    # made-up pages; some spell attribute values with character references
    pages = [
        '<a class="bloko-button" data-qa="pager-next" href="/2">n</a>',
        '<a class="&#98;loko-button" data-qa="pager&#x2d;next" href="/3">n</a>',
        '<div class="row&lowbar;header"><a>named</a></div>',
        '<div class="row_header"><a>plain</a></div>',
        '<p>nothing to find</p>',
        None,
    ]
    df = spark.createDataFrame([(i, "https://x.example/", h) for i, h in enumerate(pages)], "i int, url string, html string")
    got = {r.i: r.x.asDict(recursive=True) for r in df.select("i", extract({"s": spec}, F.col("html"), F.col("url")).alias("x")).collect()}
    for i, h in enumerate(pages):
        want = _extract_one(h, "https://x.example/", spec)
        assert got[i] == want, h
    assert got[1]["next"] == "/3" and got[2]["cards"] == [{"t": "named"}]


def test_deepest_match_wins():
    """Made-up nests of elements: neither a later sibling nor an outer element is taken."""
    from trawl.functions import dom
    from trawl.operators.extract import DEEPEST, Field, _read_field

    body = Field((dom.step("div", cls="m"), dom.step("div")), pick=DEEPEST)
    read = lambda html: _read_field(dom.parse_html(html), body, None)
    assert read('<div class="m"><div>x<div>A</div></div><div>B</div></div>') == "A"
    assert read('<div class="m"><div>A</div><div>B</div></div>') == "A"
    assert read('<div class="m"></div>') is None


def test_pages_do_not_pile_up_in_memory():
    """Parsed pages are freed one by one, without the garbage collector."""
    import gc

    from trawl.operators.extract import _extract_one

    alive = lambda: sum(isinstance(o, dom.Element) for o in gc.get_objects())
    spec = Extraction(fields={"first": Field((step("a"),))})
    gc.collect()
    before = alive()
    gc.disable()
    try:
        got = [_extract_one(BROKEN, "https://x.example/", spec) for _ in range(20)]
        assert alive() == before
    finally:
        gc.enable()
    assert got == [{"first": "One"}] * 20


def test_results_leave_in_small_parts():
    """A batch of made-up pages gives many small batches of results, each computed when asked for."""
    import pyarrow as pa

    from trawl.operators.extract import RESULTS_HELD, _in_parts

    read = []
    pages = pa.array([str(i) for i in range(1000)])
    parts = _in_parts(lambda html, url: read.append(html) or html, pa.string())(iter([(pages, pages)]))
    first = next(parts)
    assert len(first) == len(read) == RESULTS_HELD
    assert [v for part in (first, *parts) for v in part.to_pylist()] == pages.to_pylist()

"""Url rules and main texts of pages (all pages and rules made up for the tests)."""

import random

from pyspark.sql import functions as F

from shelfscope.llm import queries
from shelfscope.llm.main_text import extract_pages, extract_text
from shelfscope.llm.url_rules import judge_urls, split_url


def brute_rule(url, rules, default="allow"):
    host, path = split_url(url)
    fits = [(len(rule), len(own_host), verdict, rule) for rule, verdict in rules
            for own_host, slash, rest in [rule.partition("/")]
            if (host == own_host or host.endswith("." + own_host)) and path.startswith(slash + rest)]
    return max(fits)[3:1:-1] if fits else (None, default)


def test_split_url():
    assert split_url("https://User@A.B:80/c/D?e/f#g") == ("user@a.b:80", "/c/D")
    assert split_url("x://É.A#b?c") == ("É.a", "") and split_url("x://?a://b/c") == ("", "")
    assert split_url(None) == split_url("a/b") == ("", "")


def test_url_rules_equal_brute_force(spark):
    draw = random.Random(9)
    label = lambda: draw.choice(["a", "b", "com", "xn--a", "a-b"])
    host = lambda: ".".join(label() for _ in range(draw.randint(1, 4)))
    path = lambda: "".join("/" + draw.choice(["", "a", "ab", "b"]) for _ in range(draw.randint(0, 3)))
    rules = [*{(host() + (path() or "/"), draw.choice(["allow", "block"])) for _ in range(120)}]
    urls = [None, "", "no mark", "http://"] + [f"http://{host()}{path()}{draw.choice(['', '?q=/a', '#x'])}"
                                               for _ in range(3_000)] + ["http://hot.a.com/a"] * 2_000
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert len(found) == len(urls)
    for r in found:
        assert (r.rule, r.verdict) == tuple(brute_rule(urls[r.page_id], rules)), urls[r.page_id]


def test_equal_urls_are_dealt_over_several_tasks(spark):
    pages = spark.range(6_000).selectExpr("id AS page_id", "if(id % 3 = 0, null, concat('http://h', id, '.com/')) AS url")
    rules = spark.createDataFrame([("com/", "block")], "rule string, verdict string")
    found = judge_urls(pages, rules).withColumn("task", F.spark_partition_id()).where("host = ''")
    sizes = [r["count"] for r in found.groupBy("task").count().collect()]
    assert sum(sizes) == 2_000 and max(sizes) < 1_000


def test_url_rules_on_whole_table_and_without_rows(spark, data_dir):
    found = queries.url_verdicts(spark, f"{data_dir}/sf0.01").collect()
    assert {r.verdict for r in found} == {"allow", "block"}
    pages = spark.createDataFrame([], "page_id long, url string")
    rules = spark.createDataFrame([], "rule string, verdict string")
    assert judge_urls(pages, rules).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=a>Menu</a></li></ul></nav><div class="cookie-notice">Cookies!</div>
<article class="post"><h1>Title &amp; more</h1><p><b>First   line<br>goes on.<p>Ok.</p><div class="ad">Buy</div>
<p>A longer paragraph with a <a href=b>link</a> in it, so that it has text enough to be content.</p>
<form><button>Send</button></form><ul><li>One</li><li>Two</li></ul><section id="comments"><p>Nice!</p></section></article>
<aside><p>Related</p></aside><footer>&copy; Site</footer>"""


def test_main_text_of_a_page():
    assert extract_text(PAGE) == "\n".join([
        "Title & more", "First line goes on.", "Ok.",
        "A longer paragraph with a link in it, so that it has text enough to be content.", "One", "Two"])


def test_main_text_without_article_element():
    body = "".join(f"<p>Paragraph {i} tells a story that is long enough to stand out from menus.</p>" for i in range(5))
    links = "".join(f"<span><a href='{i}'>L{i}</a></span>" for i in range(30))
    page = f"<body><div>{links}</div><div id=x><h2>Head</h2>{body}<p>End.</p></div><div>{links}</div></body>"
    text = extract_text(page)
    assert text.startswith("Head\nParagraph 0") and text.endswith("menus.\nEnd.") and "L1" not in text


def test_main_text_in_marked_wrappers_and_forms():
    story = "".join(f"<p>Paragraph {i} tells a story that is long enough to stand out.</p>" for i in range(4))
    expected = "\n".join(f"Paragraph {i} tells a story that is long enough to stand out." for i in range(4))
    side = "<div class=sidebar><p>Other stories that you may want to read as well.</p></div>"
    controls = "<select><option>Day</option></select><textarea>Note</textarea><button>Send</button>"
    replies = "<div id=comments>" + "<article class=comment><p>A reply that goes on for long.</p></article>" * 40 + "</div>"
    for article in (f"<article>{story}</article>", f"<main>{story}</main>", f"<div>{story}</div>"):
        for wrapper in ('form id="form1"', 'div class="layout with-sidebar"', 'div class="no-sidebar"'):
            page = f"<body><{wrapper}>{article}{controls}{side}</{wrapper.split()[0]}></body>"
            assert extract_text(page) == expected, page
    assert extract_text(f"<div class=with-sidebar><article>{story}</article>{side}</div>{replies}") == expected


def test_main_text_without_forms_and_marked_blocks():
    story = [f"Paragraph {i} tells a story that is long enough to stand out." for i in range(4)]
    first, *rest = (f"<p>{line}</p>" for line in story)
    form = "<form><label>Mail</label><p>Sign up here, and we will send you a story like this every day.</p><input></form>"
    for extra in (form, "<p class=advert>Buy a lamp.</p>", "<p class='top notice'>We have moved.</p>", "<p hidden>Draft.</p>",
                  "<p class=advert>Buy a lamp.", "<div class=commentList><p>I liked it very much indeed.</p></div>",
                  "<ul><li class=promo><p>Buy.</p>Now.</li></ul>"):
        assert extract_text(f"<body><article>{first}{extra}{''.join(rest)}</article></body>").split("\n") == story, extra
    page = f"<header><h1>Shop</h1></header><article><header><h1>Title</h1></header>{first}{''.join(rest)}</article>"
    assert extract_text(f"<body>{page}</body>").split("\n") == ["Title", *story]
    items = "<ul><li class=promo>Buy.<li>One<li>Two</ul>"
    assert extract_text(f"<article>{''.join((first, *rest))}{items}</article>").split("\n") == [*story, "One", "Two"]


def test_main_text_in_parts_around_short_lines():
    part = lambda name: [f"Part {name}{i} tells a story that is long enough to stand out from menus." for i in range(5)]
    steps = [f"Step {i}" for i in range(14)]
    block = lambda tag, lines: "".join(f"<{tag}>{line}</{tag}>" for line in lines)
    links = "<div>" + "".join(f"<span><a href='{i}'>L{i}</a></span>" for i in range(30)) + "</div>"
    for tag in ("section", "div"):
        parts = [block("p", part("a")), f"<ul>{block('li', steps)}</ul>", block("p", part("b"))]
        page = f"<body>{links}<div>{block(tag, parts)}</div>{links}</body>"
        assert extract_text(page).split("\n") == [*part("a"), *steps, *part("b")]


def test_odd_pages(spark):
    odd = [None, "", "<", "plain text", "<p>", "<script>x", "&#0;&bogus;&lt", "<div>" * 3_000 + "deep", "<p>a</p>" * 20_000]
    pages = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(odd)],
                                  "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in extract_pages(pages).collect()}
    assert [found[i].text for i in (0, 1, 3, 4, 5, 7)] == ["", "", "plain text", "", "", "deep"]
    assert found[8].text.count("a") == 20_000 and all(r.n_chars == len(r.text) for r in found.values())


def test_articles_of_whole_table(spark, data_dir):
    """The made-up tables' pages hold one article element each; its blocks are the expected text."""
    import re
    from html import unescape

    from shelfscope.sources.tables import read_table

    folder = f"{data_dir}/sf0.01"
    html = {r.page_id: r.html for r in read_table(spark, folder, "pages").collect()}
    for r in queries.page_texts(spark, folder).collect():
        article = re.search(r"<article>(.*)</article>", html[r.page_id], re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", article)
        lines = [" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks]
        assert r.text == "\n".join(filter(None, lines))

import re
from html import unescape

import pytest

from paylake.llm.wrappers import extract, extract_main_text, generalised, infer_wrappers, merge, parse, to_json


def page(body, title="A title"):
    return (
        f"<html><head><title>{title}</title><script>var a = '</p>';</script></head><body><header>Site name</header>"
        f"<div class='cookie-notice'>We use cookies, as every site does.</div><nav><ul><li><a href=/>Home</a><li><a href=/b>B</a></ul></nav>"
        f"<div id=wrap><div class=content>{body}</div><div class='sidebar'><p>Other stories of the day</p></div></div>"
        f"<div id=comments><p>A reader says something here</p></div><form>Search <input></form><footer>Imprint</footer></body></html>"
    )


def test_article_of_a_host(spark):
    texts = [[f"Paragraph {k} of page {i}, with&nbsp;some <b>bold</b> words &amp; more." for k in range(i % 4 + 1)] for i in range(12)]
    pages = [(i, f"https://news.example.org/{i}", page(f"<h1>Page\n {i}</h1>" + "".join(f"<p>{t}" for t in ts))) for i, ts in enumerate(texts)]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    clean = lambda t: " ".join(unescape(re.sub("<.*?>", "", t)).split())
    assert {r.page_id: r.text for r in rows} == {i: "\n\n".join([f"Page {i}", *map(clean, ts)]) for i, ts in enumerate(texts)}


def alone(html):
    """Text of a page that is the only one of its host."""
    return extract(html, to_json(generalised(parse(html)))).split("\n\n")


LONG = "A long paragraph that has most of the text of this page, as the main part of an article does."


@pytest.mark.parametrize("outer", ["article", "main", "div"])
def test_parts_beside_the_longest_one_stay(outer):
    menu = "<nav>Menu</nav><div class=links><a href=/>Home</a></div>"
    body = f"<h1>Heading</h1><p>Intro</p><div class=entry><p>{LONG}</p><p>End</p></div>"
    assert alone(f"<body>{menu}<{outer}>{body}</{outer}></body>") == ["Heading", "Intro", LONG, "End"]
    for part in (f"<ul><li>{LONG}<li>Two</ul>", f"<table><tr><td>{LONG}<td>Two</table>", f"<blockquote><p>{LONG}</p><p>Two</p></blockquote>"):
        assert alone(f"<body>{menu}<{outer}><p>Before</p>{part}<p>After</p></{outer}></body>") == ["Before", LONG, "Two", "After"]


@pytest.mark.parametrize("name", ["content no-sidebar", "has-sidebar", "with-banner", "sidebar", "site-banner"])
def test_wrappers_around_the_text_are_no_furniture(name):
    rest = "<div class=site-footer>Imprint</div><div class='widget post-comments'>A comment</div>"
    for tag in ("article", "section"):
        assert alone(f"<body><div class='{name}'><{tag}><h1>Heading</h1><p>{LONG}</p></{tag}></div>{rest}</body>") == ["Heading", LONG]
    small = f"<body><article><p>{LONG}</p></article><div class='{name}'><p>Aside</p></div></body>"
    assert ("Aside" in extract(small, to_json(parse("")))) == (name not in ("sidebar", "site-banner"))


def test_given_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    for r in extract_main_text(pages).collect():
        article = re.search(r"<article>(.*?)(</article>|$)", r.html, re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(filter(None, blocks))


def test_differences_become_optional_or_repeated():
    one, two = (generalised(parse(h)) for h in ("<h1>a</h1><p>b</p>", "<h1>a</h1><h2>c</h2><p>b</p><p>d</p>"))
    shape = [(n.name, n.optional, n.repeated) for n in merge(one, two).children]
    assert shape == [("h1", False, False), ("h2", True, False), ("p", False, True)]


def test_odd_pages(spark):
    rows = [
        (1, None, None), (2, "", ""), (3, "no url", "just text < 5 & more"), (4, "//h", "<p>open <b>bold"), (5, "//h", "</div></p><ul><li>"),
        (6, "//h", "<!-- never closed"), (7, None, "<script>x"), (7, None, "<div " + "a" * 50_000), (8, "//h", "<div>" * 5_000 + "deep" + "</div>" * 5_000),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'mine' text", "'mine' host", "'mine' wrapper")
    found = extract_main_text(pages).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    assert (texts[1], texts[2], texts[3], texts[6]) == ("", "", "just text < 5 & more", "")


@pytest.mark.parametrize("url", ["http://a.example/x?y", "HTTP://A.EXAMPLE"])
def test_hosts_ignore_case_and_paths(spark, url):
    pages = spark.createDataFrame([(1, url, "<p>Text</p>")], "page_id long, url string, html string")
    assert extract_main_text(pages).first().text == "Text"


def promoted(i, text=None):
    """A page whose template shows only by being the same on every page; ids and some classes are its own."""
    text = text or f"Story number {i} goes its own way, with words that no other page has: {'x' * (i + 3)}."
    return (
        f"<body class='page-{i}'><div class=b1><ul><li>Start here<li>Our shops</ul></div><div id=post-{i} class='story topic-{i * 7}'><h1>Title {i}</h1>"
        f"<p>{text}</p><p>Read on in our paper, four weeks for free.</p></div><div class=b7>Chairs at half price, only this week!</div></body>"
    )


def test_what_all_pages_say_is_template(spark):
    pages = spark.createDataFrame([(i, "http://shop.example/", promoted(i)) for i in range(20)], "page_id long, url string, html string")
    for r in extract_main_text(pages).collect():
        own = f"Title {r.page_id}\n\nStory number {r.page_id} goes"
        assert r.text.startswith(own) and r.text.count("\n\n") == 1
        assert "half price" in extract(r.html, to_json(parse("")))


def test_copies_of_one_page_are_no_template(spark):
    """Equal pages alone tell nothing about the host's template."""
    rows = [(i, "http://copies.example/", promoted(1)) for i in range(9)] + [(9, "http://copies.example/", promoted(2))]
    for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        assert "Story number" in r.text and "Title" in r.text and "half price" in r.text


def test_wrappers_do_not_grow_with_the_pages(spark):
    rows = [("few" if i < 10 else "many", promoted(i)) for i in range(400)]
    sizes = {r.host: len(r.wrapper) for r in infer_wrappers(spark.createDataFrame(rows, "host string, html string")).collect()}
    assert sizes["many"] < sizes["few"] + 100

"""Main text of pages whose host has other kinds of pages or copies, made up for the test."""

from __future__ import annotations

from quiver.llm import html


def texts(spark, rows) -> dict:
    rows = [(i, url, page) for i, (url, page) in enumerate(rows)]
    found = html.main_text(spark.createDataFrame(rows, "page_id int, url string, html string").repartition(3))
    return {r["page_id"]: r["text"] for r in found.collect()}


def test_pages_with_and_without_article_on_a_host(spark):
    for url in ("http://mixed.example/", "no host"):
        found = texts(spark, [(url, "<div>By</div><article><p>Marked</article>"), (url, "<div>Plain text</div>")])
        assert found == {0: "Marked", 1: "Plain text"}


def test_copies_of_a_page_keep_their_text(spark):
    found = texts(spark, [("http://copies.example/", "<div>The only text</div>")] * 12)
    assert set(found.values()) == {"The only text"}


def test_menus_without_telling_names_are_template(spark):
    menu = "<div class=x1><ul><li>Home<li>News<li>Contact</ul></div>"
    found = texts(spark, [("http://menu.example/", f"{menu}<div class=x2><ul><li>Item {i}<li>More {i}</ul></div>") for i in range(9)])
    assert found == {i: f"Item {i}\nMore {i}" for i in range(9)}


def test_everyday_class_names_cost_no_text(spark):
    pages = ['<body class="single has-sidebar comments-open"><div>Story</div></body>',
             '<body><main class="content no-sidebar"><p>Story</p></main></body>',
             '<div class="elementor-widget-container"><article><p>Story</p></article></div>',
             '<div class="elementor-widget-container"><h1>Story</h1></div><div class="sidebar">Aside</div>',
             '<div class="widget"><p>Story</p></div>']
    assert set(texts(spark, [("http://site.example/", page) for page in pages]).values()) == {"Story"}


def test_story_outside_a_short_article(spark):
    story = "A long story that fills the page. " * 5
    found = texts(spark, [("http://site.example/", f"<div id=story>{story}</div><article>Teaser</article>")])
    assert found == {0: story.strip()}


def test_menu_with_missing_items_and_notices_before_it_is_template(spark):
    rows = []
    for i in range(48):
        items = [item for k, item in enumerate(("Home", "News", "Shop", "Contact")) if i % 6 != k]
        notice = "<section>Note</section>" if i % 3 == 0 else ""
        menu = "<div><ul>" + "".join(f"<li>{item}" for item in items) + "</ul></div>"
        # the state of an item repeats on many pages, but its slot varies
        facts = f"<div><ul><li>Item {i}<li>{'In stock' if i % 2 else f'Ready in {i} days'}</ul></div>"
        rows.append(("http://shop.example/", f"{notice}{menu}<h2>Product {i}</h2>{facts}"))
    assert texts(spark, rows) == {i: f"Product {i}\nItem {i}\n" + ("In stock" if i % 2 else f"Ready in {i} days")
                                  for i in range(48)}


def test_columns_named_like_inner_ones_stay(spark):
    rows = spark.createDataFrame([("http://a.example/", "<p>x", 1, 2, "old")], "url string, html string, site int, host int, text string")
    assert html.main_text(rows).collect() == [("http://a.example/", "<p>x", 1, 2, "x")]

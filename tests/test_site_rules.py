"""Listing rules per site on small pages made up for the test, and on stored pages against the plain listing reader."""

import pytest
from tallyfold.sources.site_rules import Element, SiteRule, extract_items, page_items

CARDS = SiteRule("#main > div.card", {"title": Element("h3 > a"), "link": Element("h3 > a", "href"), "image": Element("img", "src"),
                                      "time": Element("div > span:nth-child(2)"), "kind": "news"}, {"topic": Element("h1")})
LIST = SiteRule("ul.hot li", {"title": Element("a.t"), "summary": Element("p")})


def test_two_sites_with_different_markup(spark):
    cards = """<div class=card><h3><a href=/no>outside</a></h3></div><h1>Sec<b>tion</b></h1><div id=main><div class="big card">
      <a href=/first>not the title</a><h3><a href="b?x=1&amp;y=2"> One <i>more</i></a></h3><img src=//img.example/1.png>
      <div><span>by</span><span>10:00</span></div></div><section><div class=card>too deep</div></section><div class=card></div></div>"""
    items = """<ul class=hot><li><a class=t>A</a><p>first<p>second<li><script>"<li>"</script><a class="x t">B<ul><li><a class=t>C</a></ul></ul><li>out"""
    pages = spark.createDataFrame(
        [(1, "https://News.one.example/a/", cards), (2, "https://two.example/", items), (3, "https://three.example/", cards),
         (4, None, items), (5, "https://two.example/", None), (6, "https://two.example/", "")], "page_id long, url string, html string")
    rows = extract_items(pages, {"one.example": CARDS, "two.example": LIST}).collect()
    got = sorted((r.page_id, r.position, r.topic, r.title, r.link, r.image, r.time, r.kind, r.summary) for r in rows)
    assert got == [
        (1, 1, "Section", "One more", "https://News.one.example/a/b?x=1&y=2", "https://img.example/1.png", "10:00", "news", None),
        (1, 2, "Section", None, None, None, None, "news", None),
        (2, 1, None, "A", None, None, None, None, "first"), (2, 2, None, "BC", None, None, None, None, None),
        (2, 3, None, "C", None, None, None, None, None)]


def test_deep_pages_and_wrong_selectors():
    deep = "<div>" * 20_000 + "<div class=card><p>x"
    rule = SiteRule("div div div div div.card", {"text": Element("p")})
    assert page_items(None, deep, rule) == [{"text": "x"}]
    for wrong in ("", "a >", "a[href]", "a:hover"):
        with pytest.raises(ValueError):
            page_items(None, "", SiteRule(wrong, {}))

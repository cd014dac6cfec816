"""URL verdicts by rule and by group of addresses."""

from __future__ import annotations

from helpers import PAGES, by_id
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.url_rules import Rule, declared_targets, judge_urls

RULES = [Rule("bad.net", "/", "block"), Rule("bad.net", "/ok/", "allow"), Rule("net", "/x", "block")]


def test_rules_and_aliases(spark):
    canonical = '<head><link href="https://bad.net/page" rel=canonical></head>'
    rows = [
        (1, "http://WWW.Bad.net/page?x#y", None, "www.bad.net", "/page", "bad.net/", "block"),
        (2, "https://bad.net/ok/1", None, "bad.net", "/ok/1", "bad.net/ok/", "allow"),
        (3, "https://notbad.net/", "", "notbad.net", "/", None, "allow"),
        (4, "https://other.org/copy", canonical, "other.org", "/copy", None, "block"),
        (5, "https://m.other.org/copy/#top", "", "m.other.org", "/copy/", None, "block"),
        (6, "https://two.org/a", '<meta http-equiv="refresh" content="0; url=https://bad.net/ok/2">' + canonical, "two.org", "/a", None, "allow"),
        (7, None, None, "", "", None, "allow"),
        (8, "no scheme", canonical, "", "", None, "allow"),
        (9, "https://a.net/xyz", '<link rel="canonical" href="/plain">', "a.net", "/xyz", "net/x", "block"),
        (10, "https://a.net/plain", None, "a.net", "/plain", None, "block"),
        (None, "a://b://c", None, "b:", "//c", None, "allow"),
    ]
    got = by_id(judge_urls(spark.createDataFrame([r[:3] for r in rows], PAGES), RULES), "page_id")
    # Page 6 ties the allowed and the blocked address together: allow wins where no rule decides.
    changed = {4: "allow", 5: "allow"}
    for r in rows:
        assert tuple(got[r[0]]) == (r[0], *r[3:6], changed.get(r[0], r[6])), r
    without = by_id(judge_urls(spark.createDataFrame([r[:3] for r in rows if r[0] != 6], PAGES), RULES), "page_id")
    assert [without[i].verdict for i in (4, 5)] == ["block", "block"]
    assert judge_urls(spark.createDataFrame([], PAGES), RULES).count() == 0


def test_links_lead_where_a_browser_goes(spark):
    page = "https://a.net/docs/one/page.html?x=1"
    links = {
        '<link rel="canonical" href="//b.net/x">': "b.net/x",
        "<LINK href='next.html' REL='alternate canonical'>": "a.net/docs/one/next.html",
        '<link rel=canonical href="../two/./three">': "a.net/docs/two/three",
        '<link rel=canonical href="/../..">': "a.net/",
        '<link rel=canonical href="?a=1&amp;b=2">': "a.net/docs/one/page.html?a=1&b=2",
        '<link rel=canonical href="#top">': "a.net/docs/one/page.html?x=1",
        "<link rel=canonical href=mailto:me@b.net>": None,
        '<meta http-equiv="refresh" content="0; url=../moved">': "a.net/docs/moved",
    }
    hidden = ["<!-- <link rel=canonical href=//b.net> -->", "<script>'<link rel=canonical href=//b.net>'</script>", "<link rel=icon href=canonical>", "<!-- <link rel=canonical href=//b.net>", ""]
    rows = spark.createDataFrame([(i, page, h) for i, h in enumerate([*links, *hidden])], PAGES)
    got = rows.select("page_id", declared_targets(F.col("html"), F.col("url")).alias("to")).orderBy("page_id").collect()
    assert [r.to for r in got] == [[t] for t in links.values()] + [[]] * len(hidden)


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(40)]
    edges = [*path, *((100, i) for i in range(101, 160)), (200, 200), (300, None), (7, 3), (3, 7), (301, 300)]
    got = by_id(connected_components(spark.createDataFrame(edges, "a long, b long")), "node")
    want = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {301: 300}
    assert {n: r.component for n, r in got.items() if n != r.component} == want

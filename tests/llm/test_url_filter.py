"""URL verdicts against every rule tried on every URL."""

from __future__ import annotations

from martforge.llm.url_filter import RULES, judge, page_verdicts
from martforge.llm.tables import table
from tests.conftest import data_dir


def direct(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, rest = rest[:cut].translate({c: c + 32 for c in range(65, 91)}), rest[cut:]
        path = rest[: min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if h is not None and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[3] if fits else None, max(fits)[2] if fits else default


URLS = [
    None, "", "no scheme/en/", "http://", "://net/", "http://NET/", "http://net", "http://a.net?x=/en/", "HTTPS://Blog.Example.NET/en/1?q#f", "https://example.net/en",
    "https://badexample.net/en/", "http://example.com/de/", "http://example.com//de/", "http://x.org/fr/a/b/c/d", "http://x.org/fr#/", "http://u:p@x.org:80/fr/", "http://x.ORG./fr/",
    "http://a://b.net/", "http://.net/", "http://é.net/É", "http://" + "a." * 3000 + "net/" + "b/" * 3000, "http://x.org/fr/\nline/", "http://x.example.com/dex",
]


def check(spark, rules):
    pages = spark.createDataFrame([(i % 20, u, "own", 1) for i, u in enumerate(URLS)], "page_id long, url string, rule string, `row` int")
    frame = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = judge(pages, frame)
    assert got.columns == ["page_id", "url", "row", "host", "path", "rule", "verdict"]
    rows = sorted(tuple("~" if x is None else x for x in (r.page_id, r.url, r.host, r.path, r.rule, r.verdict)) for r in got.collect())
    own = [h and (h.lower(), p, v) or (h, p, v) for h, p, v in rules]
    assert rows == sorted(tuple("~" if x is None else x for x in (i % 20, u, *direct(u, own))) for i, u in enumerate(URLS))
    assert judge(pages.limit(0), frame).collect() == []


def test_rules_of_the_crawl(spark):
    check(spark, RULES)


def test_rules_that_end_anywhere(spark):
    check(spark, [("example.com", "/de", "block"), ("example.com", "", "allow"), ("Example.Net", "/en/1", "block"), ("org", "/f", "a"), ("org", "/f", "b"), (None, "/", "block"), ("x.org", None, "block"), ("", "", "empty")])


def test_no_rules(spark):
    check(spark, [])


def test_report_on_the_tables(spark):
    folder = data_dir("sf0.01")
    urls = {r.page_id: r.url for r in table(spark, folder, "pages").select("page_id", "url").collect()}
    rows = page_verdicts(spark, folder).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == direct(urls[r.page_id], RULES)
    assert len({r.rule for r in rows}) > 3

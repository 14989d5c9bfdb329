from __future__ import annotations

from clickpulse.llm.url_filters import judge_pages

RULES = [("bad.org", "/", "block"), ("ok.bad.org", "/", "allow"), ("bad.org", "/fine/", "allow"), ("good.net", "/a", "allow")]


def canonical(address):
    return f'<html><head><LINK href="{address}" rel="canonical"></head>'


def test_decisions_follow_rules_then_aliases(spark):
    pages = [  # addresses and pages are made up for the test
        (1, "http://x.bad.org/p", ""),
        (2, "http://OK.bad.org/p?q", None),
        (3, "http://bad.org/fine/p#top", ""),
        (4, "http://copy.com/1", canonical("http://bad.org/gone")),  # the blocked address has no page
        (5, "http://copy.com/2", canonical("/1")),
        (6, "http://copy.com/3#part", "<meta content='0; url=http://copy.com/2' http-equiv=refresh>"),
        (7, "http://mirror.com/1", canonical("http://bad.org/x")),
        (8, "http://mirror.com/2", canonical("http://mirror.com/1") + canonical("http://good.net/a&amp;b")),
        (9, "http://free.com/", "<!--" + canonical("http://bad.org/") + "--><script>'" + canonical("http://bad.org/") + "'</script>"),
        (10, None, canonical("http://bad.org/")),
        (11, "bad.org/p", ""),
        (12, "http://notbad.org/p", canonical("http://[broken")),
        (13, "", ""),
        (14, "http://bad.org", "x" * 100_000),
        (15, "http://seen.com/r", ""),
        (1, "http://x.bad.org/p", ""),
    ]
    redirects = spark.createDataFrame([("http://seen.com/r", "http://copy.com/1"), (None, "x"), ("x", None)], "url string, alias string")
    frame = spark.createDataFrame([(*p, "n", "v") for p in pages], "page_id bigint, url string, html string, node string, verdict string")
    found = {r.page_id: r for r in judge_pages(frame, RULES, redirects).collect()}
    assert {k for k, r in found.items() if r.verdict == "block"} == {1, 4, 5, 6, 15}
    assert {k: r.rule for k, r in found.items() if r.rule} == {1: "bad.org/", 2: "ok.bad.org/", 3: "bad.org/fine/"}
    assert (found[2].host, found[2].path) == ("ok.bad.org", "/p") and (found[10].host, found[10].path) == ("", "")
    assert judge_pages(frame, RULES).count() == len(pages)
    assert judge_pages(frame.limit(0), RULES).count() == 0


def test_a_crowded_alias_is_joined_whole(spark):
    pages = [(k, f"http://m{k % 3000}.com/", canonical("http://hub.com/") if k % 2 else "") for k in range(4000)]
    pages += [(9999, "http://hub.com/", canonical("http://bad.org/"))]
    found = judge_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), RULES).collect()
    linked = {u for k, u, h in pages if h}
    assert len(found) == len(pages) and {r.page_id for r in found if r.verdict == "block"} == {k for k, u, _ in pages if u in linked}

"""URL verdicts by rule, by alias, and by neither."""

import random
import re
import time

from shelfwise.llm.url_equivalence import judge_pages, page_links

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/bad/")]


def test_rules_and_aliases(spark):
    link = lambda target: f'<html><LINK href="{target}" data-x rel="canonical"></html>'
    rows = [
        (1, "http://A.Example.org/es/1?x#y", None), (2, "https://example.org/en", ""), (3, "https://notexample.org", None), (4, None, None), (5, "no scheme", None),
        (6, "http://mirror.net/p", link("http://shop.com/bad/1")), (7, "https://www.mirror.net/p/?utm_source=a#top", None),
        (8, "http://both.net/q", link("http://shop.com/bad/2")), (9, "http://both.net/q?ref=1", '<meta http-equiv="refresh" content="0; url=https://good.org/q">'),
        (10, "http://else.net/", link("/other")), (11, "http://else.net/other", None), (None, "http://mirror.net/p", None), (1, "http://A.Example.org/es/1?x#y", None),
        (12, "http://shop.com/bad/2", None), (13, "", None), (14, "http://x.com/bad/" + "a" * 100_000, None),
    ]
    got = judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()
    assert len(got) == len(rows)
    found = {row.page_id: (row.host, row.rule, row.verdict) for row in got}
    assert found[1] == ("a.example.org", "example.org/es/", "block") and found[2] == ("example.org", "org/", "allow")
    assert found[3] == ("notexample.org", None, "allow") and found[4] == found[5] == found[13] == ("", None, "allow")
    assert found[6][1:] == found[7][1:] == found[None][1:] == (None, "block")
    assert found[8][1:] == found[9][1:] == (None, "allow") and found[12][1:] == ("com/bad/", "block")
    assert found[10][2] == found[11][2] == "allow" and found[14][2] == "block"
    assert judge_pages(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0


def test_relative_targets(spark):
    page = "http://a.org/x/y/page.html?q=1#top"
    targets = {
        "page2.html": "http://a.org/x/y/page2.html", "?id=3": "http://a.org/x/y/page.html?id=3", "../z": "http://a.org/x/z", "./z?u=http://b.org/../c": "http://a.org/x/y/z?u=http://b.org/../c",
        "../../../../z": "http://a.org/z", "..": "http://a.org/x/", "/k/./l/../m": "http://a.org/k/m", "#end": "http://a.org/x/y/page.html?q=1#end",
        "//b.org/p": "http://b.org/p", "https://b.org/p": "https://b.org/p", "mailto:me": None, ".hidden/a": "http://a.org/x/y/.hidden/a",
    }
    rows = [(page, f'<link rel="canonical" href="{target}">') for target in targets] + [("http://a.org", '<meta http-equiv="refresh" content="0; url=next">')]
    found = [row.target for row in page_links(spark.createDataFrame(rows, "url string, html string")).collect()]
    assert sorted(found) == sorted([target for target in targets.values() if target] + ["http://a.org/next"])


def test_broken_and_encoded_links(spark):
    page = "http://a.org/p"
    rows = [
        (page, '<link rel="canonical" href="/q?a=1&amp;b=2&#38;c=&#x2F;&amp;lt;">', "http://a.org/q?a=1&b=2&c=/&lt;"),
        (page, '<link href="/no" data-rel="canonical"><link rel=canonical data-href="/no" href=\'/yes\'>', "http://a.org/yes"),
        (page, '<link rel="canonical" href="/&#xD800;&#0;&#233;">', "http://a.org/&#xD800;&#0;é"),
        (page, '<link rel="canonical" href="/lost" <link rel="canonical" href="/kept">', "http://a.org/kept"),
        (page, '<link rel="canonical" ' * 45_000, None),
        (page, "<link" + " rel" * 250_000, None),
    ]
    pages = spark.createDataFrame([row[:2] for row in rows], "url string, html string")
    began = time.monotonic()
    assert sorted(row.target for row in page_links(pages).collect()) == sorted(target for *_, target in rows if target)
    assert time.monotonic() - began < 20


def _plain(url):
    """The address without scheme, www., index page, last slash, fragment and tracking parameters."""
    rest, _, _ = url.split("://")[1].partition("#")
    address, _, query = rest.partition("?")
    host, slash, path = address.partition("/")
    path = re.sub(r"(/index\.html|/)$", "", slash + path)
    kept = [part for part in query.split("&") if part and not part.startswith("utm_")]
    return host.removeprefix("www.") + path + ("?" + "&".join(kept) if kept else "")


def test_verdicts_against_a_direct_search(spark):
    rng = random.Random(11)
    hosts = ["a.org", "www.a.org", "example.org", "shop.com", "b.net", "www.b.net", "c.net", "d.net"]
    address = lambda: (f"{rng.choice(['http', 'https'])}://{rng.choice(hosts)}/{rng.choice(['bad/', 'es/', 'ok/'])}{rng.randint(1, 25)}"
                       f"{rng.choice(['', '', '/', '/index.html', '?utm_source=x', '?id=1&utm_a=2', '#top'])}")
    rows = []
    for i in range(400):
        html = rng.choice([None, "text", f'<link rel="canonical" href="{address()}">', f'<meta http-equiv=refresh content="0; url={address()}">'])
        rows.append((i, address(), html))
    aliases = {}
    for _, url, html in rows:
        links = re.findall(r"https?://[^\"]+", html or "")
        for one in [url, *links]:
            aliases.setdefault(one, set()).add(_plain(one))
            aliases.setdefault(_plain(one), set()).add(one)
        for target in links:
            aliases[url].add(target)
            aliases[target].add(url)

    def by_rule(url):
        host, _, path = url.split("://")[1].partition("/")
        fitting = [(len(of + prefix), verdict) for verdict, of, prefix in RULES if ("." + host).endswith("." + of) and ("/" + path).startswith(prefix)]
        return max(fitting)[1] if fitting else None

    def verdict(url):
        if found := by_rule(url):
            return found
        seen, todo = {url}, [url]
        while todo:
            for other in aliases[todo.pop()] - seen:
                seen.add(other)
                todo.append(other)
        decided = {by_rule(other) for other in seen if "://" in other}
        return "block" if "block" in decided and "allow" not in decided else "allow"

    got = {row.page_id: row.verdict for row in judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()}
    want = {page_id: verdict(url) for page_id, url, _ in rows}
    assert got == want and set(want.values()) == {"allow", "block"}
    assert any(by_rule(url) is None and want[page_id] == "block" for page_id, url, _ in rows)

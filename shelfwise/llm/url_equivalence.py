"""Judge URLs by host and path rules, and carry decisions over to other addresses of the same page.

Redirects, canonical links and plain spelling variants (scheme, ``www.``,
tracking parameters, fragments) connect addresses that lead to the same page.
Connected components of these edges are the sets of aliases.  A URL that no rule fits is
blocked when an alias is blocked by a rule, unless another alias is explicitly allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.staging import stored

#: (verdict, host, path prefix)
Rule = tuple[str, str, str]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_TRACKING = r"(?:utm_[^&#=]*|ref|gclid|fbclid|sessionid)=[^&#]*"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def first_rule(url: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule (verdict, rule) whose host is the URL's or a parent of it and whose path starts the URL's, or null."""
    host, path = url_host(url), url_path(url)
    tests = []
    for verdict, rule_host, prefix in sorted(rules, key=lambda rule: -len(rule[1] + rule[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(prefix)
        tests.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + prefix).alias("rule"))))
    return F.coalesce(*tests) if tests else F.lit(None).cast("struct<verdict: string, rule: string>")


def plain_address(url: Column) -> Column:
    """The URL without what does not change the page: scheme, ``www.`` or ``m.``, fragment, tracking parameters, final slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"\?([^#]*)", 1), f"(^|&){_TRACKING}", "")
    host = F.regexp_replace(url_host(url), r"^(?:www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(?:/index\.html?|/)$", "")
    return F.concat(F.lit("//"), host, path, F.when(F.trim(query, F.lit("&")) != "", F.concat(F.lit("?"), query)).otherwise(""))


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` segments resolved."""
    def step(kept: Column, part: Column) -> Column:
        return F.when(part == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))

    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/", -1)
    return F.when(path.contains("/."), F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")).otherwise(path)


def _tag_link(tag: str, marked_by: str, attribute: str) -> Column:
    """The address in the first ``tag`` of the html that the pattern ``marked_by`` fits, or null.

    Tags are cut out first, none reaching past the next ``<``, so long pages with broken tags take linear time.
    """
    tags = F.regexp_extract_all("html", F.lit(rf"(?is)<{tag}\b[^<>]*+>"), F.lit(0))
    first = F.try_element_at(F.filter(tags, lambda own: own.rlike(rf"(?is){marked_by}")), F.lit(1))
    return _without_entities(F.regexp_extract(first, rf"(?is)(?<![\w-]){attribute}\s*+=\s*+[\"']?([^\"'\s>]+)", 1))


def _without_entities(link: Column) -> Column:
    """The link with its HTML character references replaced; those that stand for no character stay."""
    def number(text: Column, entity: Column) -> Column:
        is_hex = F.lower(F.substring(entity, 3, 1)) == "x"
        digits = F.regexp_extract(entity, "([0-9A-Fa-f]+);", 1)
        code = F.when(is_hex, F.conv(digits, 16, 10)).otherwise(F.conv(digits, 10, 10)).cast("long")
        is_character = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        character = F.decode(F.unhex(F.lpad(F.hex(F.when(is_character, code)), 8, "0")), "UTF-32")
        return F.replace(text, entity, F.coalesce(character, entity))

    for name, character in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("apos", "'")):
        link = F.replace(link, F.lit(f"&{name};"), F.lit(character))
    entities = F.array_distinct(F.regexp_extract_all(link, F.lit("&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});"), F.lit(0)))
    return F.replace(F.aggregate(entities, link, number), F.lit("&amp;"), F.lit("&"))


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target): where pages (url, html) redirect by a refresh tag, and the canonical links they declare.

    Relative targets are taken from the page's own address.  Links that lead to no page, like ``mailto:``, are left out,
    as are tags without an end.
    """
    canonical = _tag_link("link", r"(?<![\w-])rel\s*+=\s*+[\"']?canonical\b", "href")
    refresh = _tag_link("meta", r"(?<![\w-])http-equiv\s*+=\s*+[\"']?refresh\b", "url")
    scheme = F.regexp_extract("url", r"^(.*?):", 1)
    path, rest = F.regexp_extract("link", r"^([^?#]*)", 1), F.regexp_extract("link", r"(?s)^[^?#]*(.*)", 1)
    own = F.when(url_path(F.col("url")) == "", "/").otherwise(url_path(F.col("url")))
    own_query = F.when(F.col("link").startswith("#"), F.regexp_extract("url", r"^[^?#]*(\?[^#]*)", 1)).otherwise("")
    full_path = (
        F.when(path == "", F.concat(own, own_query)).when(path.startswith("/"), _without_dots(path))
        .otherwise(_without_dots(F.concat(F.regexp_extract(own, r"(?s)^(.*/)", 1), path))))
    target = (
        F.when(F.col("link").startswith("//"), F.concat(scheme, F.lit(":"), "link"))
        .when(F.col("link").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(F.col("link").contains("://"), F.col("link")))
        .when(F.col("url").contains("://"), F.concat(scheme, F.lit("://"), url_host(F.col("url")), full_path, rest)))
    links = pages.where("url is not null").select("url", F.explode(F.array(canonical, refresh)).alias("link")).where("link != ''")
    return links.select("url", target.alias("target")).where("target is not null")


def judge_urls(urls: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(url, host, path, rule, verdict, component) for each distinct non-null url of ``urls``.

    ``links`` has url and target.  ``rule`` is null where the verdict comes from
    aliases or, without any decision among them, is ``allow``.
    """
    text = lambda name: F.col(name).cast("string")
    known = stored(
        urls.select(text("url").alias("url")).unionByName(links.select(text("url").alias("url"))).unionByName(links.select(text("target").alias("url")))
        .where("url is not null").distinct().select("url", F.xxhash64("url").alias("node"), F.xxhash64(plain_address(F.col("url"))).alias("plain"), first_rule(F.col("url"), rules).alias("found")),
        "known_urls")
    edges = known.select(F.col("node").alias("a"), F.col("plain").alias("b")).unionByName(
        links.where("url is not null and target is not null").select(F.xxhash64(text("url")).alias("a"), F.xxhash64(text("target")).alias("b")))
    placed = known.join(connected_components(edges), "node")
    decided = placed.where("found is not null").groupBy("component").agg(
        F.max(F.col("found.verdict") == "allow").alias("is_allowed"), F.max(F.col("found.verdict") == "block").alias("is_blocked"))
    by_alias = F.when(F.col("is_blocked") & ~F.col("is_allowed"), "block").otherwise("allow")
    return placed.join(decided, "component", "left").select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_alias).alias("verdict"), "component")


def judge_pages(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict), one row per row of ``pages`` (page_id, url, html).

    A null url has an empty host and path and is allowed.
    """
    judged = judge_urls(pages.select("url"), page_links(pages), rules).select(F.col("url").alias("known_url"), "rule", "verdict")
    own = pages.select("page_id", "url")
    return own.join(judged, F.col("url") == F.col("known_url"), "left").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))

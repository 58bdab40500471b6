"""URL filtering that follows redirects and canonical links, using only DataFrame functions.

Rules allow or block a path prefix on a host and its subdomains. Redirects and canonical links group
URLs into connected components of aliases, and a block propagates to the whole component. An
explicit allow takes precedence: a URL it matches is never blocked through an alias. Allows do not
propagate, or any page could bypass the filter by declaring an allowed page as its canonical URL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tallyloom.llm.columns import ascii_lower, valid_utf8_text
from tallyloom.operators.components import connected_components
from tallyloom.operators.skew import lookup_join
from tallyloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)([^#]*)"

# Comments and scripts are matched too, so that tags inside them are skipped.
_LINK_OR_META = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*+))"
)
_CANONICAL = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?\s*([^"'\s]+)"""


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Convert rules like ("block", "example.org/ads/") to rows of `host`, `path` and `verdict`."""
    parts = [(verdict, *pattern.partition("/")) for verdict, pattern in rules]
    rows = [
        struct(lit(h), lit(slash + p), lit(verdict)) for verdict, h, slash, p in parts
    ]
    rule_array = array(*rows).cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between `://` and `/`, `?` or `#`; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`."""
    return _extract_url_part(url, 2)


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refreshes from `html` as (`url`, `target`) rows."""
    tags = array_remove(
        regexp_extract_all(valid_utf8_text("html"), lit(_LINK_OR_META)), ""
    )
    href = concat(
        *[regexp_extract("tag", regex, 1) for regex in (_CANONICAL, _META_REFRESH)]
    )
    return (
        pages.select("url", explode(tags).alias("tag"))
        .select("url", replace(href, lit("&amp;"), lit("&")).alias("href"))
        .filter("href != ''")
        .select("url", _resolve_url(col("href"), col("url")).alias("target"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `blocked_alias` for each page.

    The longest matching rule applies, with ties going to allow. A page with no matching rule is
    allowed unless a rule blocks one of its aliases, in which case `blocked_alias` holds the first
    blocked alias in sort order. Aliases come from the pages' own links and from the crawl's
    `redirects` (`url`, `target`), and need not appear in `pages`. URL comparison ignores the scheme
    and fragment.

    A URL that is null or lacks `://` has an empty host and path, and no rule or alias. Rules with
    a null field are ignored. Duplicate pages are preserved.
    """
    url = valid_utf8_text("url")
    parsed_urls = pages.select("page_id", *_url_columns(url))
    pages_with_rules = _apply_rules(materialize(parsed_urls), rules)

    links = extract_page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    endpoints = [_normalize_url(valid_utf8_text(name)) for name in ("url", "target")]
    edges = links.select(endpoints[0].alias("node"), endpoints[1].alias("neighbour"))
    blocked = _find_blocked_aliases(connected_components(edges), rules)

    joined = lookup_join(
        pages_with_rules, blocked, ["address"], "left", spread_by=["page_id"]
    )
    alias = when(col("rule").isNull(), col("blocked_alias"))
    verdict = coalesce("verdict", when(alias.isNotNull(), BLOCK).otherwise(ALLOW))
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        alias.alias("blocked_alias"),
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL, group_index), lit(""))


def _url_columns(url: Column) -> list[Column]:
    return [
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        _normalize_url(url).alias("address"),
    ]


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to its host, path without dot segments, and query; null if it has no host."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    path = regexp_replace(extract_path(url), r"^$|/\.\.?$", "$0/")
    segments = array_remove(split(path, "/"), ".")
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    path = when(path.contains("./"), resolved).otherwise(path)
    return concat(nullif(extract_host(url), lit("")), path, _extract_url_part(url, 3))


def _resolve_url(href: Column, base: Column) -> Column:
    """Resolve `href` against `base` to an absolute URL."""
    scheme = substring_index(base, "://", 1)
    origin = concat(scheme, lit("://"), _extract_url_part(base, 1))
    base_dir = regexp_extract(
        concat(extract_path(base), lit("/")), r"(?s)^(.*/(?=.)|/)", 1
    )
    prefix = (
        when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(href.startswith("//"), concat(scheme, lit(":")))
        .when(href.startswith("/"), origin)
        .when(href.startswith("?"), concat(origin, extract_path(base)))
        .when(href.startswith("#"), base)
        .otherwise(concat(origin, base_dir))
    )
    return concat(prefix, href)


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` and its `verdict` to materialized rows of `host` and `path`."""
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        ascii_lower(col("host")).alias("domain"), col("path").alias("prefix"), "verdict"
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = [
        substring_index("host", ".", -count) for count in range(1, max_labels + 1)
    ]
    url_domains = urls.select(
        "host", "path", explode(array_distinct(array(*domains))).alias("domain")
    )
    # Truncate paths to each rule prefix length to avoid joining them to every rule for the domain.
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    path_prefixes = array_distinct(
        transform("lengths", lambda length: left("path", length))
    )
    prefixes = lookup_join(
        url_domains, prefix_lengths, ["domain"], spread_by=["host", "path"]
    )
    prefixes = prefixes.select(
        "host", "path", "domain", explode(path_prefixes).alias("prefix")
    )
    rule = concat("domain", "prefix")
    precedence = struct(
        (-F.length(rule)).alias("brevity"), "verdict", rule.alias("rule")
    )
    best_matches = materialize(
        lookup_join(prefixes, rules, ["domain", "prefix"], spread_by=["host", "path"])
        .groupBy("host", "path")
        .agg(F.min(precedence).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return lookup_join(
        urls, best_matches, ["host", "path"], "left", spread_by=urls.columns
    )


def _find_blocked_aliases(components: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each `address` in a component with blocked URLs to the first of them in sort order."""
    members = components.select("component", *_url_columns(concat(lit("://"), "node")))
    blocked_components = (
        _apply_rules(members, rules)
        .filter(col("verdict") == BLOCK)
        .groupBy("component")
        .agg(F.min("address").alias("blocked_alias"))
    )
    propagated = lookup_join(
        members, materialize(blocked_components), ["component"], spread_by=["address"]
    )
    return materialize(propagated.select("address", "blocked_alias"))

from urllib.parse import urljoin

from tallyloom.llm import url_filters
from tests.support import large_scale_session, collect_sorted_tuples

RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "Bad.test"),
    ("allow", "bad.test/fine"),
    ("block", "tie.test/"),
    ("allow", "tie.test/"),
]


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return df.selectExpr("*", "'extra' AS host", "'extra' AS rule", "'extra' AS target")


def make_canonical_link_html(target: str) -> str:
    return f'<head><LINK href="{target}" rel=canonical></head>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?q=/x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
        ("http://example.org?to=http://bad.test/", "example.org", "", None),
        ("x://É.bad.test#top", "É.bad.test", "", "bad.test"),
        ("http://tie.test/", "tie.test", "/", "tie.test/"),
        ("bad.test/no-scheme", "", "", None),
        (None, "", "", None),
    ]
    rows = [(n, case[0], None) for n, case in enumerate(cases)]
    classified_df = url_filters.classify_urls(
        make_pages_df(spark, rows * 2), url_filters.build_rule_table(spark, RULES)
    )
    verdicts = ["block" if n in (0, 4) else "allow" for n in range(len(cases))]
    expected = [(n, *case[1:], verdicts[n], None) for n, case in enumerate(cases)]
    assert collect_sorted_tuples(classified_df) == sorted(expected * 2)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    spark = large_scale_session(spark)
    rows = [
        (1, "http://a.test/1", make_canonical_link_html("https://bad.test/x#part")),
        (2, "https://a.test/deep/2", make_canonical_link_html("../1")),
        (
            3,
            "http://b.test",
            "<meta http-equiv='Refresh' content='0; URL=//a.test/deep/./2'>",
        ),
        (4, "http://bad.test/fine", make_canonical_link_html("/x")),
        (5, "http://hop.test/0", None),
        (
            6,
            "http://c.test/",
            f"{'<p>text' * 50_000}<!-- {make_canonical_link_html('http://bad.test/x')}",
        ),
        (7, "http://a.test/1?other", ""),
        (8, "http://d.test/", make_canonical_link_html("http://e.test/")),
        (9, None, make_canonical_link_html("http://bad.test/x")),
        (None, "ftp://A.test/1#top", None),
    ]
    redirect_chain = [
        (f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(6)
    ]
    redirects = [
        *redirect_chain,
        ("http://hop.test/6", "http://b.test/"),
        (None, "http://d.test/"),
    ]
    classified_df = url_filters.classify_urls(
        make_pages_df(spark, rows),
        url_filters.build_rule_table(spark, RULES),
        spark.createDataFrame(redirects, "url string, target string"),
    )
    verdicts = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            classified_df, "page_id", "verdict", "blocked_alias"
        )
    }
    blocked = dict.fromkeys([1, 2, 3, 5, None], ("block", "bad.test/x"))
    assert verdicts == blocked | dict.fromkeys([4, 6, 7, 8, 9], ("allow", None))


def test_resolves_links_against_page_url(spark):
    base_urls = ["http://a.test", "http://a.test/x/y?q", "https://a.test/x/"]
    hrefs = ["z", "/z", "//b.test/z", "?p=1", "http://c.test/"]
    rows = [
        (1, base, make_canonical_link_html(href))
        for base in base_urls
        for href in hrefs
    ]
    expected = [(base, urljoin(base, href)) for base in base_urls for href in hrefs]
    assert collect_sorted_tuples(
        url_filters.extract_page_links(make_pages_df(spark, rows))
    ) == sorted(expected)


def test_empty_rule_table_allows_all_urls(spark):
    empty_rules = url_filters.build_rule_table(spark, [])
    classified_df = url_filters.classify_urls(
        make_pages_df(spark, [(1, "http://a.test/", "")]), empty_rules
    )
    assert collect_sorted_tuples(classified_df) == [
        (1, "a.test", "/", None, "allow", None)
    ]

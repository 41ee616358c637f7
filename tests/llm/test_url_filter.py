import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    SITE_RULES,
    Rule,
    UrlTrie,
    classify_urls,
    url_verdicts,
)
from curbflow.llm.url_filter_sql import URL_VERDICTS
from tests.helpers import assert_rows, get_executed_plan
from tests.llm.helpers import assert_matches_sql, dataset, with_clashing_columns

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://WWW.Example.com/en/a?x#y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
    "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com?to=http://example.net/es/": ("example.com", "", None, ALLOW),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, ALLOW),
    "://É.example.net/fr/\n/x": ("É.example.net", "/fr/\n/x", "net/fr/", BLOCK),
    "x://net/es/" + "a/" * 50_000: ("net", "/es/" + "a/" * 50_000, "net/es/", BLOCK),
    "example.net/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def pages(spark, urls):
    return with_clashing_columns(
        spark.createDataFrame([(None, url) for url in urls], "page_id long, url string")
    )


def test_classifies_edge_case_and_duplicate_urls_without_a_shuffle(spark, tmp_path):
    verdicts_df = url_verdicts(
        spark, dataset(tmp_path, pages=pages(spark, [*CASES, *CASES]))
    )
    assert_rows(verdicts_df, [(None, *case) for case in CASES.values()] * 2)
    assert_matches_sql(verdicts_df, URL_VERDICTS, tmp_path, "pages")
    assert "Exchange" not in get_executed_plan(verdicts_df)


def test_url_verdicts_match_reference_sql(spark, city):
    assert_matches_sql(url_verdicts(spark, city), URL_VERDICTS, city, "pages")


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(pages(spark, []), UrlTrie(SITE_RULES)).collect() == []


def test_bare_hosts_strips_userinfo_port_and_trailing_dot(spark):
    urls = ["http://someone@example.com.:8080/de/", "http://example.com@example.org/"]
    verdicts_df = classify_urls(
        pages(spark, urls), UrlTrie(SITE_RULES), default=BLOCK, bare_hosts=True
    )
    assert_rows(verdicts_df.select("rule", "verdict"), [("com/", ALLOW), (None, BLOCK)])


hosts = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
paths = st.just("") | st.text("ab/.", max_size=4).map("/".__add__)


@settings(deadline=None)
@given(
    st.lists(
        st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), hosts, paths), max_size=40
    ),
    hosts,
    paths,
)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    expected = max(
        matching_rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
        default=None,
    )
    assert UrlTrie(rules).best_rule(host, path) == expected


def test_rejects_invalid_and_oversized_rules():
    with pytest.raises(ValueError, match="not a valid rule"):
        UrlTrie([Rule("maybe", "com")])
    with pytest.raises(ValueError, match="too large"):
        UrlTrie(SITE_RULES, max_chars=20)

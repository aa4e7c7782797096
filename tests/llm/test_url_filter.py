"""Tests for URL filtering. All hosts are synthetic."""

import random
from collections import Counter

import pytest

from txnrisk.llm import queries
from txnrisk.llm.settings import URL_RULES
from txnrisk.llm.url_filter import UrlRule, apply_rules, fit_url_model, classify_urls

from ..helpers import row_multiset, collect_by_key, records
from .corpus import documents, generate_zipf_text, add_extra_columns

PAGES = "page_id bigint, url string"
LABELLED = "url string, verdict string"

# Maps each URL to its expected (host, path, matching rule, rule verdict).
CASES = {
    "https://Example.COM/en/A?x=/1#y": (
        "example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    "https://blog.example.com/en/": (
        "blog.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "https://a.www.example.com/en/1": (
        "a.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "https://myexample.com/en/1": ("myexample.com", "/en/1", "com/", "allow"),
    "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "https://example.com/en": ("example.com", "/en", "com/", "allow"),
    "https://example.com?/en/": ("example.com", "", None, None),
    "https://example.com:80/en/": ("example.com:80", "/en/", None, None),
    "http://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
    "http://internet/es/": ("internet", "/es/", None, None),
    "a?b#://ÉA.net/es/http://b.com/": (
        "Éa.net",
        "/es/http://b.com/",
        "net/es/",
        "block",
    ),
    "example.com/en/": ("", "", None, None),
    "://": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def generate_labelled_urls(count, seed):
    """Generate (url, verdict) pairs where 'casino' is blocked only in the host and 'login' only in the path."""
    rng = random.Random(seed)
    templates = [
        ("casino", "news", "block"),
        ("news", "login", "block"),
        ("login", "casino", "allow"),
        ("news", "news", "allow"),
    ]
    return [
        (
            f"https://{generate_zipf_text(rng, 1)}{host}.example/{path}/{rng.getrandbits(20)}",
            verdict,
        )
        for host, path, verdict in rng.choices(templates, k=count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        documents(
            spark,
            [*generate_labelled_urls(600, 1), (None, None), ("x", "maybe")],
            LABELLED,
        ),
        400,
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    assert (
        collect_by_key(
            apply_rules(documents(spark, CASES, PAGES), URL_RULES),
            "url",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == CASES
    )


def test_equal_length_rules_are_resolved_by_list_order(spark):
    rules = [UrlRule("block", "org", "/ab"), UrlRule("allow", "x.org")]
    pages_df = documents(spark, ["http://x.org/abc"], PAGES)
    assert [
        apply_rules(pages_df, ordered_rules).first().verdict
        for ordered_rules in (rules, rules[::-1])
    ] == ["block", "allow"]


def test_classifies_unseen_urls_using_separate_host_and_path_features(spark, model):
    expected = dict(generate_labelled_urls(200, 2))
    assert (
        collect_by_key(
            classify_urls(documents(spark, expected, PAGES), [], model),
            "url",
            "verdict",
        )
        == expected
    )


def test_rules_override_model_with_edge_case_rows_and_column_name_collisions(
    spark, model
):
    urls = [
        *CASES,
        *CASES,
        "http://casino.com/login/",
        "http://casino.example/" + "login/" * 200_000,
    ]
    pages_df = add_extra_columns(
        documents(spark, [(None, url) for url in urls], PAGES),
        "host",
        "verdict",
        "address",
    )
    rows = records(classify_urls(pages_df, URL_RULES, model))
    assert Counter(row["url"] for row in rows) == Counter(urls)
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    for row in rows:
        assert row["verdict"] == verdict_by_rule.get(
            row["rule"], "block" if row["block_probability"] > 0.5 else "allow"
        )
        assert row["address"] == "mine" and (
            row["block_probability"] > 0.5 or "casino" not in row["host"]
        )


def test_held_out_accuracy_on_sample_pages(spark, data_root):
    labelled_df = apply_rules(
        spark.read.parquet(f"{data_root}/sf0.1/pages.parquet"), URL_RULES
    ).dropna(subset="rule")
    classified_df = classify_urls(
        labelled_df.filter("page_id % 3 = 0"),
        URL_RULES,
        fit_url_model(labelled_df.filter("page_id % 3 != 0")),
    )
    assert (
        classified_df.selectExpr(
            "avg(int((block_probability > 0.5) = (verdict = 'block')))"
        ).first()[0]
        >= 0.95
    )
    assert set(
        row_multiset(queries.url_verdicts(spark, f"{data_root}/sf0.01"), "verdict")
    ) == {("allow",), ("block",)}


def test_empty_training_set_allows_all_urls_and_empty_input_returns_no_rows(spark):
    model = fit_url_model(documents(spark, [], LABELLED))
    assert set(
        row_multiset(
            classify_urls(documents(spark, CASES, PAGES), [], model), "verdict"
        )
    ) == {("allow",)}
    assert not classify_urls(documents(spark, [], PAGES), URL_RULES, model).collect()

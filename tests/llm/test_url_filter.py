"""Tests for token-indexed URL filter rules. All URLs are made up for the tests."""

import random
import re

import pytest

from stagewarden.llm import queries, recipe
from stagewarden.llm.url_filter import (
    BLOCK,
    Rule,
    index_rules,
    apply_url_rules,
    rule_table,
    site_rule,
)
from tests.llm.corpus import run_duckdb_query, with_conflicting_columns
from tests.support.landing import create_df
from tests.support.results import assert_same_rows, collect_rows, collect_sorted_tuples


def run_url_filter(spark, urls, rules, *columns):
    rows = [(page_id, url, "stale", "stale") for page_id, url in enumerate(urls)]
    pages_df = create_df(
        spark, "page_id long, url string, host string, rule string", rows
    )
    verdicts_df = apply_url_rules(
        with_conflicting_columns(pages_df), rule_table(spark, rules)
    )
    return [
        row[1:] for row in collect_sorted_tuples(verdicts_df, "row.page_id", *columns)
    ]


def test_url_verdicts_match_duckdb_reference(spark, sample_dir):
    expected = run_duckdb_query("url_verdicts", sample_dir, "pages")
    assert_same_rows(collect_rows(queries.url_verdicts(spark, sample_dir)), expected)


def test_longest_site_rule_takes_precedence_and_malformed_urls_parse_as_empty(spark):
    long_path = "/fr/" + "x/" * 50_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/fr/", "", "", None, "allow"),
        (
            "x://WWW.Example.COM/en/?b#c",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "x://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "x://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://casino.com/", "casino.com", "/", "com/", "allow"),
        ("x://É.org/Casino", "É.org", "/Casino", "^casino^", "block"),
        ("x://a.com?next=x://b.net/fr/", "a.com", "", None, "allow"),
        ("x://planet/es/", "planet", "/es/", None, "allow"),
        ("x://a.org/b.net/es/", "a.org", "/b.net/es/", None, "allow"),
        (f"://net{long_path}", "net", long_path, "net/fr/", "block"),
    ]
    urls = [case[0] for case in cases]
    actual = run_url_filter(
        spark, urls, recipe.URL_RULES, "host", "path", "rule", "verdict"
    )
    assert actual == [case[1:] for case in cases]


def test_indexed_rule_lookup_matches_brute_force(spark):
    def matches(pattern, address):
        wildcard_regexes = {"*": ".*", "^": "(?:[^a-zA-Z0-9]|^|$)"}
        body = "".join(
            wildcard_regexes.get(char, re.escape(char))
            for char in pattern.removeprefix("||")
        )
        anchor = r"^(?:[^/?#]*\.)?" if pattern.startswith("||") else ""
        return re.search(anchor + body, address, re.IGNORECASE)

    rng = random.Random(5)
    parts = ["ab", "abc", "B", "c1", ".", ".", "/", "-", "?", "+("]
    addresses = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(600)]
    patterns = [
        rng.choice(["", "||"])
        + "".join(rng.choices([*parts, "*", "^"], k=rng.randrange(2, 6)))
        for _ in range(120)
    ]
    patterns.sort(
        key=lambda pattern: sum(not matches(pattern, address) for address in addresses)
    )
    rules = [
        Rule(pattern, pattern, priority=rank) for rank, pattern in enumerate(patterns)
    ]
    expected = [
        (
            next(
                (pattern for pattern in patterns[::-1] if matches(pattern, address)),
                None,
            ),
        )
        for address in addresses
    ]
    assert len(set(expected)) > 20
    assert (
        run_url_filter(
            spark, [f"x://{address}" for address in addresses], rules, "rule"
        )
        == expected
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = create_df(
        spark, "token string", [("example",)] * 3 + [("com",)] * 2 + [("en",)] * 5
    )
    rules = [
        site_rule(BLOCK, "example.com", "/en/unfinished"),
        Rule("loose", "part*word"),
    ]
    index_df = index_rules(rule_table(spark, rules), tokens_df)
    actual = collect_sorted_tuples(index_df, "rule", "token")
    assert actual == [("example.com/en/unfinished", "com"), ("loose", "")]


def test_handles_empty_inputs_and_rejects_malformed_site_rule(spark):
    assert run_url_filter(spark, [], recipe.URL_RULES, "verdict") == []
    assert run_url_filter(spark, ["x://a.net/fr/"], [], "verdict") == [("allow",)]
    with pytest.raises(ValueError, match="not a plain host"):
        site_rule(BLOCK, "*.net")

"""Tests for filtering URLs with allow and block rules. All URLs are synthetic."""

import random

import pytest

from earlybell.llm.queries import url_verdicts
from earlybell.llm.url_filters import apply_url_rules
from tests.llm.corpus import to_multiset, run_reference_query
from tests.support import assert_same_rows, frame

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"


def test_verdicts_match_reference_query(spark, corpus_dir):
    assert_same_rows(
        url_verdicts(spark, corpus_dir), run_reference_query("url_verdicts", corpus_dir)
    )


def test_large_rule_list_with_colliding_prefixes_matches_brute_force(crowded_spark):
    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randint(0, 4)))

    def get_expected_verdict(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), rule[0], len(rule[1])),
            default=None,
        )
        return (
            (best_rule[1] + best_rule[2], best_rule[0])
            if best_rule
            else (None, "block")
        )

    rng = random.Random(4)
    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    pages = [(i % 400 or None, *generate_host_and_path()) for i in range(600)] + [
        (7, "c", "/")
    ] * 2
    pages_df = frame(
        crowded_spark,
        [(page_id, f"http://{host}{path}") for page_id, host, path in pages],
        PAGES,
    )
    result_df = apply_url_rules(
        pages_df, frame(crowded_spark, rules, RULES), default="block", prefix_bytes=1
    )
    assert to_multiset(result_df.drop("url").collect()) == to_multiset(
        (*page, *get_expected_verdict(*page[1:])) for page in pages
    )


def test_ignores_incomplete_rules_and_rejects_malformed_rules(spark):
    pages_df = frame(
        spark,
        [(1, "http://a.b", "old", "old"), (2, None)],
        f"{PAGES}, verdict string, _ string",
    )
    rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "a.b", ""),
        ("block", "B", None),
    ]
    result_df = apply_url_rules(pages_df, frame(spark, rules, RULES)).select(
        "page_id", "rule", "verdict", "_"
    )
    assert sorted(result_df.collect()) == [
        (1, "b", "block", "old"),
        (2, None, "allow", None),
    ]
    assert to_multiset(
        apply_url_rules(pages_df, frame(spark, [], RULES)).select("verdict").collect()
    ) == {("allow",): 2}
    assert apply_url_rules(pages_df.limit(0), frame(spark, rules, RULES)).isEmpty()
    with pytest.raises(Exception, match="malformed URL rule: deny b"):
        apply_url_rules(pages_df, frame(spark, [("deny", "b", "/")], RULES))

"""Test hash-based URL rule matching against a brute-force check of every rule on every URL."""

import random

import pytest

from tests.comparing import assert_distributed, assert_same_rows
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    assert_matches_corpus_sql,
    run_without_python_udfs,
    with_clashing_columns,
)
from tests.made_up import make_df
from tunemill.llm import jobs, jobs_sql
from tunemill.llm.url_filter import BROADCAST_BYTES, apply_url_rules, create_rule_table

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def test_sample_verdicts_match_reference_sql(spark, sample_dir, checked_writes):
    result = run_without_python_udfs(jobs.url_verdicts, spark, sample_dir)
    assert_distributed(result)
    assert_matches_corpus_sql(result, sample_dir, "pages", jobs_sql.URL_VERDICTS)


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_full_digests_resolve_hash_prefix_collisions(spark, broadcast_bytes):
    rng = random.Random(0)

    def random_host_and_path():
        return ".".join(
            rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))
        ), "/" + "".join(rng.choices("xy/", k=5))

    rules = [
        (
            rng.choice(["allow", "block"]),
            random_host_and_path()[0],
            random_host_and_path()[1][: rng.randint(3, 6)],
        )
        for _ in range(400)
    ]
    url_parts = [random_host_and_path() for _ in range(1_000)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                rule_host + path_prefix,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        _, _, verdict, rule = max(matching_rules, default=(0, 0, "block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        enumerate(f"https://{host}{path}" for host, path in url_parts),
    )
    result = apply_url_rules(
        pages,
        make_df(spark, RULES_SCHEMA, rules),
        "block",
        prefix_bytes=1,
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(result.drop("url"), expected)


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "a." * 50_000 + "example.org"
    cases = [
        (1, None, "", "", None, "allow"),
        (2, "example.org/es/", "", "", None, "allow"),
        (
            None,
            "HTTP://Éa.EXAMPLE.org/en/12?x=/es/#y",
            "Éa.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (3, "x://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (3, "x://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (3, "x://com/de/\nx://org/", "com", "/de/\nx://org/", "com/de/", "block"),
        (4, "x://example.org?/es/", "example.org", "", None, "allow"),
        (5, "x://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (6, "x://example.com/DE/", "example.com", "/DE/", None, "allow"),
        (
            7,
            f"x://{long_host}/es/{'é' * 100_000}",
            long_host,
            f"/es/{'é' * 100_000}",
            "example.org/es/",
            "block",
        ),
        (8, "x://a.net", "a.net", "", "net", "block"),
    ]
    edge_case_rules = [
        ("block", "NET", None),
        ("allow", "net", ""),
        ("block", None, ""),
        ("maybe", "org", "/es/x"),
    ]
    rules = create_rule_table(spark, [*jobs.URL_RULES, *edge_case_rules])
    pages = with_clashing_columns(
        make_df(spark, PAGES_SCHEMA, [case[:2] for case in cases])
    ).selectExpr("*", "1 host", "2 rule")
    result = apply_url_rules(pages, rules)
    assert_conflicting_columns_preserved(result.collect())
    assert_same_rows(
        result.select("page_id", "url", "host", "path", "rule", "verdict"), cases
    )


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        make_df(spark, PAGES_SCHEMA, []), create_rule_table(spark, jobs.URL_RULES)
    ).isEmpty()
    result = apply_url_rules(
        make_df(spark, PAGES_SCHEMA, [(1, "x://org/")]), create_rule_table(spark, [])
    )
    assert result.select("rule", "verdict").collect() == [(None, "allow")]

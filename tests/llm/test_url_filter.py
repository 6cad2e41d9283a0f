"""Tests that URL filtering agrees with brute-force rule matching. All URLs are synthetic."""

import random

import pytest

from holdfast.llm.recipe import build_url_rules
from holdfast.llm.url_filter import drop_blocked, evaluate_urls
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import PAGE_SCHEMA, table

RULES_SCHEMA = "host string, path string, verdict string"
CASES = [
    (
        "http://WWW.Example.NET/en/A?x=/de/#y",
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net?to=/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    (
        "http://ÄB.example.com/de/x\ny",
        "Äb.example.com",
        "/de/x\ny",
        "example.com/de/",
        "block",
    ),
    ("x://a.org/fr/http://b.net/", "a.org", "/fr/http://b.net/", "org/fr/", "allow"),
    (
        "http://" + "a." * 5_000 + "net" + "/b" * 5_000,
        "a." * 5_000 + "net",
        "/b" * 5_000,
        "net/",
        "block",
    ),
    ("file:///en/", "", "/en/", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_known_urls_with_null_and_duplicate_ids(spark):
    cases = [(n % 5 or None, *case) for n, case in enumerate(CASES)] * 2
    pages_df = corpora.with_clashing_columns(
        table(spark, [(*case[:2], None) for case in cases], PAGE_SCHEMA)
    )
    assert_same_rows(
        evaluate_urls(pages_df, build_url_rules(spark)),
        [(case[0], *case[2:]) for case in cases],
    )
    allowed_df = corpora.without_clashing_columns(
        drop_blocked(pages_df, build_url_rules(spark))
    )
    assert_same_rows(
        allowed_df, [(*case[:2], None) for case in cases if case[-1] == "allow"]
    )


@pytest.mark.parametrize(
    ("prefix_bytes", "broadcast_bytes"), [(4, 10_000_000), (1, -1)]
)
def test_matches_brute_force_with_and_without_prefix_collisions(
    spark, configure, prefix_bytes, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = random.Random(6)

    def generate_address() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(2, 3)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    def get_expected_verdict(host: str, path: str) -> tuple:
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == "block"),
            default=None,
        )
        return (best[0] + best[1], best[2]) if best else (None, "block")

    rules = [(*generate_address(), rng.choice(["allow", "block"])) for _ in range(300)]
    invalid_rules = [
        (None, "/", "allow"),
        ("", "/", "allow"),
        ("a", "/", None),
        ("a.a", "b", "allow"),
    ]
    addresses = [generate_address() for _ in range(600)] + [("a.b", "/x/")] * 300
    pages_df = table(
        spark,
        [(n, f"https://{host}{path}", "") for n, (host, path) in enumerate(addresses)],
        PAGE_SCHEMA,
    )
    verdicts_df = evaluate_urls(
        pages_df,
        table(spark, rules + invalid_rules, RULES_SCHEMA),
        default="block",
        prefix_bytes=prefix_bytes,
    )
    assert_same_rows(
        verdicts_df,
        [
            (n, *address, *get_expected_verdict(*address))
            for n, address in enumerate(addresses)
        ],
    )


def test_empty_tables(spark):
    assert (
        evaluate_urls(table(spark, [], PAGE_SCHEMA), build_url_rules(spark)).count()
        == 0
    )
    verdicts_df = evaluate_urls(
        table(spark, [(1, "http://a.net/", "")], PAGE_SCHEMA),
        table(spark, [], RULES_SCHEMA),
    )
    assert_same_rows(verdicts_df, [(1, "a.net", "/", None, "allow")])

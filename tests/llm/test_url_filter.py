"""Tests for URL filtering with allow and block rules."""

import random

from closebook.llm.queries import URL_RULES
from closebook.llm.url_filter import apply_url_rules, create_rules_df
from tests.comparison import assert_rows, physical_plan

RULES_SCHEMA = "verdict STRING, host STRING, path STRING"

# Synthetic URLs with their expected host, path, matching rule and verdict.
CASES = [
    (
        "https://WWW.Example.COM/en/?x/#y",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.b.example.com/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com?u=http://x.net/es/", "example.com", "", None, "allow"),
    ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
    ("://NET/fr/É\n#", "net", "/fr/É\n", "net/fr/", "block"),
    ("http://É.network/es/", "É.network", "/es/", None, "allow"),
    ("file:///es/", "", "/es/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (f"x://{'a.' * 9000}net/es/", f"{'a.' * 9000}net", "/es/", "net/es/", "block"),
]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    indexed_cases = [*enumerate(CASES), (1, CASES[1]), (None, CASES[1])]
    rows = [(page_id, case[0], "x", "x", "x") for page_id, case in indexed_cases]
    pages = spark.createDataFrame(rows, ["page_id", "url", "host", "key", "rule"])
    result_df = apply_url_rules(pages, create_rules_df(spark, URL_RULES))
    assert_rows(result_df, [(page_id, *case[1:]) for page_id, case in indexed_cases])
    assert not [
        operator
        for operator in ("Python", "Arrow", "NestedLoop")
        if operator in physical_plan(result_df)
    ]


def test_handles_incomplete_rules_and_empty_rule_set(spark):
    pages = spark.createDataFrame(
        [(1, "x://a.org"), (2, "x://b/"), (3, None)], ["page_id", "url"]
    )
    rules = [
        ("allow", "ORG", None),
        ("allow", None, ""),
        ("allow", "", ""),
        (None, "b", "/"),
    ]
    result_df = apply_url_rules(
        pages, spark.createDataFrame(rules, RULES_SCHEMA), default="block"
    )
    assert_rows(
        result_df.select("rule", "verdict"), [("org", "allow"), *[(None, "block")] * 2]
    )
    assert_rows(
        apply_url_rules(pages, create_rules_df(spark, [])).select("verdict"),
        [("allow",)] * 3,
    )


def test_deeply_nested_rules_and_skewed_urls_match_brute_force(strained):
    rng = random.Random(0)

    def generate_host_and_path(min_path_chars: int) -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(
            rng.choices("/x.é", k=rng.randint(min_path_chars, 4))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(0)) for _ in range(300)
    ]
    urls = [generate_host_and_path(1) for _ in range(600)] + [("a.a.a", "/xx")] * 300

    def evaluate_rules(host: str, path: str) -> tuple:
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        return host, path, rule, verdict

    rows = [
        (page_id, f"http://{host}{path}") for page_id, (host, path) in enumerate(urls)
    ]
    pages = strained.createDataFrame(rows, "page_id LONG, url STRING")
    assert_rows(
        apply_url_rules(pages, strained.createDataFrame(rules, RULES_SCHEMA)),
        [(page_id, *evaluate_rules(*url)) for page_id, url in enumerate(urls)],
    )

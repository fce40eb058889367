import random
import re

from cohortwise.llm import jobs
from cohortwise.llm.steps import CheckpointManager
from cohortwise.llm.urls import classify_urls
from cohortwise.runtime import create_local_df
from tests.llm import brute_force, corpora
from tests.support import assert_rows, get_query_plan

LONG_PATH = "/de/" + "x" * 99_999


def make_urls_df(spark, urls):
    return create_local_df(spark, [(url,) for url in urls], "url string")


def make_rules_df(spark, rules):
    return create_local_df(spark, rules, "host string, path string, verdict string")


def expected_verdict(url: str, rules: list[tuple]) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    host = host.translate(brute_force.ASCII_LOWER)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        url,
        host,
        path,
        best_rule and best_rule[0] + best_rule[1],
        best_rule[2] if best_rule else "allow",
    )


def test_classifies_edge_case_urls(spark):
    cases = [
        (
            "http://WWW.Example.NET/en/a?x#y",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("ftp://net/\U0010ffff", "net", "/\U0010ffff", "net/", "block"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "http://example.com.evil.org/de/",
            "example.com.evil.org",
            "/de/",
            None,
            "allow",
        ),
        (
            "x://É.org/fr/\nhttp://example.com/de/",
            "É.org",
            "/fr/\nhttp://example.com/de/",
            "org/fr/",
            "allow",
        ),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.net/", "://")
        ],
        *[
            (
                f"http://a.example.com{LONG_PATH}",
                "a.example.com",
                LONG_PATH,
                "example.com/de/",
                "block",
            )
        ]
        * 2,
    ]
    urls_df = corpora.with_clashing_columns(
        make_urls_df(spark, [case[0] for case in cases])
    ).selectExpr("*", "1 AS host")
    assert_rows(
        corpora.collect_without_colliding_columns(
            classify_urls(urls_df, make_rules_df(spark, jobs.URL_RULES))
        ),
        cases,
    )


def test_handles_nested_rules_and_skewed_host_across_range_partitions(
    spark, small_tasks
):
    rng = random.Random(6)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "b", "a-b", "ab", "é"], k=rng.randint(1, 3)))

    def generate_path() -> str:
        return "".join(rng.choices(["/", "/a", "/a.", "/é"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    rules += [
        ("hot", "/" * depth, ["allow", "block"][depth % 2]) for depth in range(2, 70)
    ]
    urls = [f"http://{generate_host()}{generate_path()}" for _ in range(400)]
    urls += [f"http://hot{'/' * rng.randrange(80)}?" for _ in range(200)]
    assert_rows(
        classify_urls(make_urls_df(spark, urls), make_rules_df(spark, rules)),
        [expected_verdict(url, rules) for url in urls],
    )


def test_handles_invalid_and_conflicting_rules(spark):
    rules = [("A.org", None, "allow"), ("a.org", "", "block")]
    rules += [(None, "/", "block"), ("", "", "block"), ("b.org", "", None)]
    actual_df = classify_urls(
        make_urls_df(spark, ["x://a.org", "x://b.org/", None]),
        make_rules_df(spark, rules * 2),
        default="unknown",
    )
    expected = [
        ("a.org", "a.org", "block"),
        ("b.org", None, "unknown"),
        ("", None, "unknown"),
    ]
    assert_rows(actual_df.select("host", "rule", "verdict"), expected)


def test_handles_empty_tables_and_avoids_python_udfs_and_cross_joins(
    spark, monkeypatch
):
    plans = []
    original_write = CheckpointManager.write
    monkeypatch.setattr(
        CheckpointManager,
        "write",
        lambda checkpoints, df: plans.append(get_query_plan(df))
        or original_write(checkpoints, df),
    )
    assert (
        classify_urls(
            make_urls_df(spark, []), make_rules_df(spark, jobs.URL_RULES)
        ).count()
        == 0
    )
    assert (
        classify_urls(
            make_urls_df(spark, ["http://example.net/"]), make_rules_df(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )
    assert plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans)
    )

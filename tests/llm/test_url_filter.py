"""URL filtering: rule precedence, sharding and hash collisions."""

from random import Random

import pytest
from pyspark.sql.functions import xxhash64

from cardsieve.llm import url_filter
from cardsieve.llm.recipe import URL_RULES
from cardsieve.llm.url_filter import build_url_filter
from tests.builders import get_physical_plan
from tests.llm.corpus import documents, collect_sorted_rows, with_clashing_columns

RULE_SCHEMA = "host string, path string, verdict string"
MORE_RULES = [
    ("Both.test", None, "allow"),
    ("both.test", "", "block"),
    ("a.tie.test", "/", "allow"),
    ("tie.test", "xy", "block"),
    (None, "/", "block"),
    ("ignored.test", "/", None),
]
CASES = [
    (None, "", "", None, "allow"),
    ("example.net/x", "", "", None, "allow"),
    (
        "http://A.Example.NET/en/X?q=/1",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("://net/#x://org/fr/", "net", "/", "net/", "block"),
    ("http://É.example.com/de", "É.example.com", "/de", None, "allow"),
    (
        "http://net.example.com/de/\n",
        "net.example.com",
        "/de/\n",
        "example.com/de/",
        "block",
    ),
    ("http://both.test", "both.test", "", "both.test", "block"),
    ("http://a.tie.test/xyz", "a.tie.test", "/xyz", "a.tie.test/", "allow"),
    ("http://b.tie.test/xyz", "b.tie.test", "/xyz", "tie.test/xy", "block"),
    ("http://ignored.test/", "ignored.test", "/", None, "allow"),
    (f"x://{'a.' * 50_000}org/fr/", f"{'a.' * 50_000}org", "/fr/", "org/fr/", "allow"),
]


def pages(spark, urls):
    return documents(spark, urls).withColumnRenamed("text", "url")


def test_edge_case_urls_and_rules(spark):
    rule_filter = build_url_filter(
        spark.createDataFrame(URL_RULES + MORE_RULES, RULE_SCHEMA)
    )
    pages_df = with_clashing_columns(pages(spark, [case[0] for case in CASES * 2]))
    verdicts_df = rule_filter.judge(pages_df)
    columns = ("url", "host", "path", "rule", "verdict")
    assert [
        tuple(row[name] for name in columns) for row in collect_sorted_rows(verdicts_df)
    ] == CASES * 2
    assert "Exchange" not in get_physical_plan(verdicts_df)

    allowed = collect_sorted_rows(rule_filter.keep_allowed(pages_df))
    assert [row["url"] for row in allowed] == [
        case[0] for case in CASES * 2 if case[4] == "allow"
    ]
    assert {row["verdict"] for row in allowed} == {"verdict"}


@pytest.mark.parametrize(
    "digests", [2**62, 5], ids=["distinct digests", "colliding digests"]
)
def test_sharded_lookup_matches_brute_force(spark, monkeypatch, digests):
    monkeypatch.setattr(url_filter, "_digest", lambda rule: xxhash64(rule) % digests)
    rng = Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcd", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(150)
    }
    lookups = [generate_host_and_path() for _ in range(500)]
    expected = []
    for host, path in lookups:
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.append(
            ("".join(best_match), rules[best_match]) if best_match else (None, "block")
        )

    rules_df = spark.createDataFrame(
        [(*rule, verdict) for rule, verdict in rules.items()], RULE_SCHEMA
    )
    rule_filter = build_url_filter(rules_df, default="block", shard_bytes=500)
    assert len(rule_filter.files) > 3
    actual = collect_sorted_rows(
        rule_filter.judge(
            pages(spark, [f"https://{host}{path}" for host, path in lookups])
        )
    )
    assert [(row["rule"], row["verdict"]) for row in actual] == expected


def test_empty_and_oversized_rule_sets(spark):
    empty_filter = build_url_filter(spark.createDataFrame([], RULE_SCHEMA))
    assert (
        collect_sorted_rows(empty_filter.judge(pages(spark, ["http://a.net/"])))[0][
            "verdict"
        ]
        == "allow"
    )
    with pytest.raises(ValueError, match="max_bytes"):
        build_url_filter(spark.createDataFrame(URL_RULES, RULE_SCHEMA), max_bytes=10)

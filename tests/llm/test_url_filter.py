import random
import re

import pytest
from pyspark.errors import PySparkException

from gridtally.llm import url_filter
from gridtally.llm.queries import URL_RULES
from tests.comparing import assert_same_rows

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"

# All URLs are synthetic.
URL_CASES = {
    "HTTP://Blog.EXAMPLE.com/en/A?x=/#y": (
        "blog.example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com?to=/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "a://É.net/es/\nb://c": ("É.net", "/es/\nb://c", "net/es/", "block"),
    f"://{'a.' * 50_000}net/fr/": (f"{'a.' * 50_000}net", "/fr/", "net/fr/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_longest_matching_rule_to_every_row(spark, table):
    pages = [
        *enumerate(URL_CASES),
        *enumerate(URL_CASES),
        *((None, url) for url in URL_CASES),
    ]
    classified_df = url_filter.classify_urls(
        table(PAGES, pages), url_filter.create_rule_table(spark, URL_RULES)
    )
    assert_same_rows(
        classified_df, [(page_id, *URL_CASES[url]) for page_id, url in pages]
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


def test_prefix_collisions_and_tied_rules_match_full_rule_scan(table):
    rng = random.Random(1)

    def generate_host_and_path(min_labels):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(min_labels, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(400)
    ]
    urls = [generate_host_and_path(1) for _ in range(300)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (
                len(rule_host + rule_path),
                rule_host.count("."),
                verdict == "block",
                rule_host + rule_path,
                verdict,
            )
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        expected.append(
            (page_id, host, path, *max(matching_rules, default=[None, "block"])[-2:])
        )
    pages = table(PAGES, [(i, "http://" + "".join(url)) for i, url in enumerate(urls)])
    classified_df = url_filter.classify_urls(
        pages, table(RULES, rules), default="block", prefix_bytes=1
    )
    assert_same_rows(classified_df, expected)


def test_handles_incomplete_missing_and_malformed_rules(table):
    def collect_verdicts(rules, pages=((1, "http://a.org"),)):
        classified_df = url_filter.classify_urls(
            table(PAGES, pages), table(RULES, rules)
        )
        return [(row.rule, row.verdict) for row in classified_df.collect()]

    assert collect_verdicts(
        [("block", "ORG", None), (None, "a.org", ""), ("allow", None, "")]
    ) == [("org", "block")]
    assert collect_verdicts([]) == [(None, "allow")]
    assert collect_verdicts(URL_RULES, pages=[]) == []
    with pytest.raises(PySparkException, match="Not a valid URL rule: deny org"):
        collect_verdicts([("deny", "org", "/")])

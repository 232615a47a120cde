"""Tests for URL rules and learned path templates. All hosts are fictitious."""

import re
from collections import Counter

from pyspark.sql.functions import col

from stockwright.functions.frames import create_small_dataframe
from stockwright.llm.queries import URL_RULES
from stockwright.llm.urls import RULE_SCHEMA, TreeSettings, classify_urls
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    add_conflicting_columns,
)

LONG_HOST = "a." * 50_000 + "com"
LONG_PATH = "/b" * 50_000
URL_RULE_CASES = {
    "https://A.Example.COM/en/1?x=/y#z": (
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
    "http://m.www.example.com/en/2": (
        "m.www.example.com",
        "/en/2",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/3": ("notexample.com", "/en/3", "com/", "allow"),
    "http://example.com/EN/4": ("example.com", "/EN/4", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "://É.net/fr/a\nb/http://c.com/": (
        "É.net",
        "/fr/a\nb/http://c.com/",
        "net/fr/",
        "block",
    ),
    "ftp://net/es/#": ("net", "/es/", "net/es/", "block"),
    "http://a.net/es": ("a.net", "/es", None, "allow"),
    f"x://{LONG_HOST}{LONG_PATH}": (LONG_HOST, LONG_PATH, "com/", "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_the_longest_matching_rule_to_every_row(spark, without_broadcasts):
    pages_df = add_conflicting_columns(
        create_df(
            spark, "url string, host int", [(url, 1) for url in URL_RULE_CASES] * 2
        )
    )
    rules_df = create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
    rows = classify_urls(pages_df, rules_df, settings=TreeSettings(depth=1)).collect()
    actual = Counter(
        (row.url, (row.host, row.path, row.rule, row.verdict)) for row in rows
    )
    assert actual == dict.fromkeys(URL_RULE_CASES.items(), 2)
    assert_conflicting_columns_preserved(rows)


def test_templates_propagate_labels_to_urls_without_a_matching_rule(
    spark, stored_plans
):
    names = "ana bo cy di ed flo".split()
    labelled_urls = [
        *((f"shop.test/tag/{number}.html", True) for number in range(6)),
        *((f"shop.test/news/{number}", number == 0) for number in range(9)),
        *((f"forum.test/{name}/ads", True) for name in names),
        *((f"forum.test/{name}/posts", False) for name in names),
        *(
            (f"bets.test/{game}/{n}", n < 2 or None)
            for game in ("dice", "poker")
            for n in range(3)
        ),
        *((f"bets.test/help/{number}", False) for number in range(3)),
        *((f"few.test/x/{number}", True) for number in (1, 2, 2, 2)),
        *((f"ruled.test/item/{number}", None) for number in (10, 11, 12)),
    ]
    expected = {
        "shop.test/tag/99.html": ("/tag/{n}.html", 7 / 8, "block"),
        "shop.test/news/99": ("/news/{n}", 2 / 11, "allow"),
        "other.test/tag/99.html": ("/tag/{n}.html", 1 / 2, "allow"),
        "other.test/0a1b2c3d4e5f6a7b": ("/{id}", 1 / 2, "allow"),
        "forum.test/gus/ads": ("/*/ads", 7 / 8, "block"),
        "forum.test/gus/posts": ("/*/posts", 1 / 8, "allow"),
        "bets.test/poker/99": ("/{dice+1}/{n}", 5 / 6, "block"),
        "bets.test/help/99": ("/help/{n}", 1 / 5, "allow"),
        "few.test/x/3": ("/x/{n}", 3 / 4, "allow"),
        "ruled.test/item/20": ("/item/{n}", 4 / 5, "block"),
    }
    rows = [
        (f"http://{url}", is_bad)
        for url, is_bad in labelled_urls + [(url, None) for url in expected]
    ]
    rules_df = create_df(
        spark, RULE_SCHEMA, [("ruled.test", "/item/1", "block"), (None, "/", "block")]
    )
    classified_df = classify_urls(
        create_df(spark, "url string, bad boolean", rows), rules_df, col("bad")
    )
    actual = {
        r.host + r.path: (r.template, r.purity, r.verdict)
        for r in classified_df.collect()
    }
    assert {url: actual[url] for url in expected} == expected
    plans = "".join(stored_plans)
    assert plans and not re.search("Python|Pandas|Arrow|Cartesian|Window", plans)

"""Tests for URL parsing, rule precedence and the URL classifier, using synthetic URLs."""

import random

import pytest

from tablewright.llm.queries import URL_RULES, classify_page_urls
from tablewright.llm.url_filter import UrlModel, classify_urls
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import PYTHON_PLAN_NODES

LABELLED_SCHEMA = "url string, blocked boolean"
CASES = [
    (
        "http://A.Example.NET/en/X?q=/de/",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://internet/#x", "internet", "/", None, "allow"),
    ("x://org/fr/a://b", "org", "/fr/a://b", "org/fr/", "allow"),
    ("://É.Example.com/de/\n", "É.example.com", "/de/\n", "example.com/de/", "block"),
    ("http://h/" + "p" * 100_000, "h", "/" + "p" * 100_000, None, "allow"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_labelled_urls(seed, n_urls):
    """Yield (url, blocked) pairs.

    A URL is blocked for 'poker' in the host or '/warez/' in the path, but not for 'warez' in the
    host or 'poker' in the path.
    """
    rng = random.Random(seed)
    for _ in range(n_urls):
        subdomain, path_segment = rng.choices(
            ["news", "wiki", "shop", "poker", "warez"], k=2
        )
        url = f"https://{subdomain}{rng.randrange(999)}.example.org/{path_segment}/{rng.randrange(10**6)}"
        yield url, subdomain == "poker" or path_segment == "warez"


def test_longest_matching_rule_takes_precedence(frame):
    pages_df = frame([(case[0], "old") for case in CASES], "url string, host string")
    classified_df = classify_urls(
        pages_df, UrlModel.fit(frame([], LABELLED_SCHEMA)), URL_RULES
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), CASES
    )


def test_model_classifies_unseen_urls_without_python_udf_or_shuffle(frame, output):
    train_df = frame(
        [*make_labelled_urls(1, 400), (None, True), ("x", None)], LABELLED_SCHEMA
    )
    held_out = list(make_labelled_urls(2, 200))
    pages_df = frame(enumerate(url for url, _ in held_out), "page_id long, url string")
    classified_df = classify_page_urls(output.write_table("pages", pages_df), train_df)
    assert all(
        (row.verdict == "block") == held_out[row.page_id][1]
        for row in classified_df.collect()
    )
    assert not [
        node
        for node in (*PYTHON_PLAN_NODES, "Exchange")
        if node in get_physical_plan(classified_df)
    ]


@pytest.mark.parametrize(("blocked", "verdict"), [(True, "block"), (False, "allow")])
def test_model_trained_on_single_class_predicts_that_class(frame, blocked, verdict):
    labelled_df = frame([("http://a/", blocked)], LABELLED_SCHEMA)
    model = UrlModel.fit(labelled_df)
    assert classify_urls(labelled_df, model).first().verdict == verdict
    assert classify_urls(labelled_df.limit(0), model).count() == 0

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tierwell.llm import queries, urls
from tierwell.session import create_metadata_df

LONG_PATH = "/fr/" + "a" * 100_000

# Synthetic test cases: (url, host, path, rule, verdict).
CASES = [
    (
        "x://WWW.Example.COM/en/A?/c#d",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    (
        "x://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://awww.example.com/en/1",
        "awww.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com?x=/en/", "example.com", "", None, "allow"),
    ("://net/es/\nb://c#d", "net", "/es/\nb://c", "net/es/", "block"),
    ("http://É.example.net:80/fr/", "É.example.net:80", "/fr/", None, "allow"),
    (f"http://example.net{LONG_PATH}", "example.net", LONG_PATH, "net/fr/", "block"),
    ("example.net/fr/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_labelled_urls(spark, rows):
    return create_metadata_df(spark, rows, "url string, blocked boolean")


def made_up_url(number: int) -> tuple[str, bool]:
    """Generate a (url, blocked) pair; every third is tracker-like, with many digits and parameters."""
    rng, (site, page) = random.Random(number), generate_text(number, 2).split()
    if number % 3:
        return f"https://{site}.example.org/{page}/{rng.randrange(99)}", False
    return (
        f"https://{site}.example.org/{rng.getrandbits(40)}?{'p=1&' * rng.randint(0, 4)}",
        True,
    )


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = with_conflicting_columns(
        create_metadata_df(spark, [case[:1] for case in CASES * 2], "url string")
    )
    classified_df = urls.classify_urls(
        pages_df, urls.train(make_labelled_urls(spark, [])), queries.URL_RULES
    )
    actual = classified_df.select(
        "url", "host", "path", "rule", "verdict", "row"
    ).collect()
    assert Counter(actual) == Counter((*case, "mine") for case in CASES * 2)


def test_model_classifies_unseen_urls_and_scores_edge_cases(spark):
    model = urls.train(
        make_labelled_urls(spark, map(made_up_url, range(900))),
        max_examples=500,
        trees=3,
    )
    rows = [
        *map(made_up_url, range(1_000, 1_300)),
        *((case[0], None) for case in CASES),
    ]
    classified_rows = urls.classify_urls(
        make_labelled_urls(spark, rows).withColumn("features", lit(1)), model
    ).collect()
    assert len(classified_rows) == len(rows)
    for row in classified_rows:
        assert 0 <= row.block_score <= 1
        assert row.blocked in (None, row.verdict == "block")
    assert urls.classify_urls(make_labelled_urls(spark, []), model).collect() == []


def test_single_class_training_data_always_predicts_that_class(spark):
    labelled_df = make_labelled_urls(
        spark, [("http://a.example/", True), ("http://b.example/", None)]
    )
    assert [
        row.verdict
        for row in urls.classify_urls(labelled_df, urls.train(labelled_df)).collect()
    ] == ["block"] * 2


def test_lexical_features_match_expected_values(spark):
    text = "https://a-1.example.org/x/22/page.html?p=1&q#r?s"
    url = lit(text)
    features = urls.lexical_features(
        url, urls.extract_host(url), urls.extract_path(url)
    )
    actual = spark.range(1).withColumns(features).first()
    entropy = -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )
    assert (actual.entropy, actual.digit_ratio) == pytest.approx(
        (entropy, 4 / len(text))
    )
    assert (actual.host_depth, actual.path_depth, actual.parameters) == (3, 3, 2)
    assert (actual.suffix_length, actual.extension_length, actual.host_hyphens) == (
        3,
        4,
        1,
    )


def test_job_classifies_every_sample_page(spark, data_root):
    result = collect_by_id(
        queries.url_verdicts(spark, str(data_root / "sf0.01")), "page_id"
    )
    verdicts_by_rule = {rule.name: {rule.verdict} for rule in queries.URL_RULES}
    verdicts_by_rule[None] = {"allow", "block"}
    for page in sample_rows(data_root, "pages", "sf0.01"):
        row = result[page["page_id"]]
        assert f"://{row.host}{row.path}" in page["url"]
        assert row.verdict in verdicts_by_rule[row.rule]

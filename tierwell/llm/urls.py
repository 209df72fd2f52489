"""URL filtering with explicit rules, falling back to gradient-boosted trees on lexical features.

The host is the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with ASCII
letters lowercased. The path runs from there to ``?``, ``#`` or the end. A URL that is null or has
no ``://`` has an empty host and path, and is classified like any other.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tierwell.llm.columns import let, text_or_empty, unwrap_row
from tierwell.llm.samples import bounded_sample
from tierwell.operators.joins import join_lookup
from tierwell.tables.scratch import scratch_folder, materialize, materialize_with_metric

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees and the host suffix statistics they use as features.

    No trees are trained unless both classes are present. Every URL then scores ``blocked_share``,
    which is 0 if there were no labels at all.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float


def extract_host(url: Column) -> Column:
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``url`` and ``blocked`` for every row; ``blocked`` is null if no rule matches."""
    return _parse_urls(pages).select(
        "url", (_match_rule(rules)["verdict"] == BLOCK).alias("blocked")
    )


def train(
    urls: DataFrame, max_examples: int = 20_000, trees: int = 12, max_depth: int = 4
) -> UrlModel:
    """Train a model on ``url`` and a boolean ``blocked``, which is null for unlabelled URLs.

    Suffix statistics are computed over all rows. The trees are trained on at most ``max_examples``
    distinct labelled URLs, sampled by hash.
    """
    spark = urls.sparkSession
    parsed = _parse_urls(urls.select("url", "blocked"))
    blocked = col("row.blocked")
    suffix_stats = materialize(
        parsed.groupBy("suffix").agg(
            count("*").alias("suffix_urls"),
            ((count_if(blocked) + 1) / (count(blocked) + 2)).alias("suffix_blocked"),
        )
    )
    labelled = (
        parsed.withColumn("label", blocked.cast("double"))
        .drop("row")
        .dropna(subset="label")
    )
    sample = join_lookup(
        bounded_sample(labelled, max_examples), suffix_stats, ["suffix"]
    )
    # Write a single sorted file so the trees do not depend on the input partitioning.
    examples = (
        sample.repartition(1)
        .sortWithinPartitions("draw")
        .select(_feature_vector(), "label")
    )
    with scratch_folder(spark) as folder:
        examples, blocked_share = materialize_with_metric(
            examples, avg("label"), folder / "examples"
        )
        if blocked_share in (None, 0, 1):
            return UrlModel(None, suffix_stats, blocked_share or 0.0)
        classifier = GBTClassifier(
            maxIter=trees,
            maxDepth=max_depth,
            stepSize=0.3,
            checkpointInterval=-1,
            seed=0,
        )
        return UrlModel(classifier.fit(examples), suffix_stats, blocked_share)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` on every row.

    The matching rule with the longest name takes precedence, with ties broken by rule order. If
    no rule matches, ``rule`` is null and the URL is blocked when its score exceeds 0.5.
    """
    df = join_lookup(_parse_urls(pages), model.suffixes, ["suffix"], "left")
    score = lit(model.blocked_share)
    if model.trees:
        df = model.trees.transform(df.select("*", _feature_vector()))
        score = vector_to_array("probability")[1]
    rule = _match_rule(rules)
    return unwrap_row(
        df,
        {
            "host": col("host"),
            "path": col("path"),
            "rule": rule["name"],
            "block_score": score,
            "verdict": coalesce(
                rule["verdict"], when(score > 0.5, BLOCK).otherwise(ALLOW)
            ),
        },
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the numeric lexical features of a URL, keyed by name."""

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "host_hyphens": count_matches(host, "-"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "suffix_length": length(_host_suffix(host)),
        "extension_length": length(regexp_extract(path, r"\.([^./]*)\z", 1)),
    }


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text in bits per character."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - let(probability, lambda p: p * log2(p))

    return aggregate(
        array_remove(array_distinct(split(text, "")), ""), lit(0.0), add_term
    )


def _host_suffix(host: Column) -> Column:
    return substring_index(host, ".", -1)


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = text_or_empty("url")
    return pages.select(
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        _host_suffix(extract_host(url)).alias("suffix"),
        struct("*").alias("row"),
    )


def _feature_vector() -> Column:
    lexical = lexical_features(col("url"), col("host"), col("path")).values()
    suffix_stats = coalesce("suffix_urls", lit(0)), coalesce("suffix_blocked", lit(0.5))
    features = array(*(feature.cast("double") for feature in (*lexical, *suffix_stats)))
    return array_to_vector(features).alias("features")


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none match."""
    host, path = col("host"), col("path")
    candidates = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_query_plan, collect_sorted_rows
from tierwell.llm import mixing, queries
from tierwell.llm.columns import deterministic_uniform
from tierwell.session import create_metadata_df


def allocate_capped_shares(budget: float, weights: dict, caps: dict) -> dict:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess over ``caps``."""
    capped = {}
    while True:
        uncapped_weights = {
            key: weight for key, weight in weights.items() if key not in capped
        }
        scale = (budget - sum(capped.values())) / (sum(uncapped_weights.values()) or 1)
        newly_capped = {
            key: caps[key]
            for key in uncapped_weights
            if scale * uncapped_weights[key] > caps[key]
        }
        if not newly_capped:
            return capped | {
                key: scale * weight for key, weight in uncapped_weights.items()
            }
        capped |= newly_capped


def make_weights_df(spark, weights: dict):
    return create_metadata_df(spark, weights.items(), "source string, weight int")


def test_sampling_selects_fixed_number_of_lowest_pareto_ranks(spark):
    sizes = {n: 1 + n * n % 97 + 900 * (n % 100 == 0) for n in range(900)}
    sources = {n: ("hot", "hot", "small", None)[n % 4] for n in sizes}
    docs = make_documents(
        spark, [(n, "w " * sizes[n], sources[n]) for n in sizes], "source string"
    )
    weights = {"hot": 2, "small": 9, None: 3}
    result = mixing.allocate_copies(
        docs, make_weights_df(spark, weights), budget=1.2, seed=7
    )
    assert "Python" not in get_query_plan(
        result
    ) and ") Exchange" not in get_query_plan(result)
    rows = collect_by_id(
        result.withColumn("draw", deterministic_uniform(lit(7), "doc_id", "text"))
    )

    totals = {
        source: sum(sizes[n] for n in sizes if sources[n] == source)
        for source in weights
    }
    targets = allocate_capped_shares(
        1.2 * sum(totals.values()), weights, {k: 2 * v for k, v in totals.items()}
    )
    assert targets["small"] == 2 * totals["small"]
    for source, target in targets.items():
        doc_sizes = {n: size for n, size in sizes.items() if sources[n] == source}
        full_copies, remainder = divmod(target, totals[source])
        word_shares = allocate_capped_shares(
            remainder, {n: size**2 for n, size in doc_sizes.items()}, doc_sizes
        )
        inclusion_probs = {
            n: word_shares[n] / doc_sizes[n]
            for n in doc_sizes
            if 0 < word_shares[n] < doc_sizes[n]
        }
        ranks = {
            n: rows[n].draw / (1 - rows[n].draw) / (p / (1 - p))
            for n, p in inclusion_probs.items()
        }
        sampled_ids, expected_count = [], 0.0
        for stratum in range(30, 0, -1):
            stratum_docs = [
                n for n in ranks if int(2 * math.log2(doc_sizes[n] + 1)) == stratum
            ]
            expected_count += sum(inclusion_probs[n] for n in stratum_docs)
            sampled_ids += sorted(stratum_docs, key=ranks.get)[
                : round(expected_count) - len(sampled_ids)
            ]
        for n in doc_sizes:
            assert rows[n].copies == full_copies + (
                n in sampled_ids or word_shares[n] >= doc_sizes[n]
            )
            assert (rows[n].source_size, rows[n].target) == pytest.approx(
                (totals[source], target)
            )
        assert sum(rows[n].copies * doc_sizes[n] for n in doc_sizes) == pytest.approx(
            target, rel=0.03
        )


def test_mix_handles_edge_case_rows_and_empty_or_unweighted_sources(spark):
    rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "w " * 50_000, "odd"), (20, "a b", "odd"), (20, "a b", "odd")]
    rows += [(30, None, "silent"), (31, "not wanted", "unlisted")]
    docs = with_conflicting_columns(make_documents(spark, rows, "source string"))
    mixed = mixing.mix(docs, make_weights_df(spark, {"odd": 1, "silent": 5}), budget=9)
    assert mixed.dtypes == docs.dtypes
    assert Counter(mixed.collect()) == Counter(
        docs.filter("source = 'odd'").collect() * 2
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    rows = [(0, "", source) for source in (None, "b", "é", "Z", "b")]
    weights = mixing.assign_cyclic_weights(
        make_documents(spark, rows, "source string"), (3, 1, 2)
    )
    assert collect_sorted_rows(weights) == [("Z", 3), ("b", 1), ("é", 2), (None, 3)]


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [], "source string")
    assert mixing.mix(docs, mixing.assign_cyclic_weights(docs, [1])).collect() == []


def test_job_meets_source_targets_within_tolerance_on_sample_data(spark, data_root):
    result = collect_by_id(queries.source_mix(spark, str(data_root / "sf0.01")))
    sampled_word_counts, targets = Counter(), {}
    for doc in sample_rows(data_root, scale="sf0.01"):
        row = result[doc["doc_id"]]
        assert row.size == len(split_words(doc["text"]))
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_word_counts[doc["source"]] += row.taken
        targets[doc["source"]] = row.target
    assert math.isclose(
        sum(targets.values()), 1.5 * sum(row.size for row in result.values())
    )
    assert dict(sampled_word_counts) == pytest.approx(targets, rel=0.06)

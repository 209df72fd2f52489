import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    sample_rows,
    split_words,
)
from tests.support import collect_sorted_rows
from tierwell.llm import queries
from tierwell.llm.components import find_connected_components
from tierwell.session import create_metadata_df


def brute_force_classes(texts: dict[int, str | None]) -> dict[int, int]:
    """Find the connected components of all pairs with TF or TF-IDF weighted Jaccard >= 0.8."""
    tf = {}
    for text in {text or "" for text in texts.values()}:
        words = split_words(text.lower())
        starts = range(max(len(words) - 4, min(len(words), 1)))
        shingle_counts = Counter(tuple(words[start : start + 5]) for start in starts)
        tf[text] = {shingle: 1 + math.log(n) for shingle, n in shingle_counts.items()}
    doc_freq = Counter(shingle for shingles in tf.values() for shingle in shingles)
    idf = {
        shingle: 1 + math.log((1 + len(tf)) / (1 + n))
        for shingle, n in doc_freq.items()
    }
    components = {text: {text} for text in tf}
    for weights in (idf, dict.fromkeys(idf, 1)):
        totals = {
            text: sum(n * weights[shingle] for shingle, n in tf[text].items())
            for text in tf
        }
        for a, b in combinations(tf, 2):
            shared = tf[a].keys() & tf[b].keys()
            overlap = sum(
                min(tf[a][shingle], tf[b][shingle]) * weights[shingle]
                for shingle in shared
            )
            if overlap and overlap >= 0.8 * (totals[a] + totals[b] - overlap):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    min_id_by_text = {
        text or "": doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    return {
        doc_id: min(map(min_id_by_text.get, components[text or ""]))
        for doc_id, text in texts.items()
    }


def collect_class_ids(df) -> dict[int, int]:
    return {doc_id: row.class_id for doc_id, row in collect_by_id(df).items()}


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 500),
    ]
    roots = collect_sorted_rows(
        find_connected_components(create_metadata_df(spark, edges, "a long, b long"))
    )
    assert roots == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 300), 999]
    ]

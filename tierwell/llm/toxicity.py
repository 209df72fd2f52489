"""Toxicity scoring by positive-unlabelled (PU) learning from confirmed toxic and unlabelled text.

Unlabelled text is a mixture of toxic and clean text. Given the class prior (the toxic fraction),
the loss on clean text is the loss on unlabelled text minus the prior times the loss on toxic text.
A flexible model can drive this estimate below zero by overfitting the confirmed examples, so
training switches to gradient ascent whenever it is negative (Kiryo et al., 2017).

The classifier is linear in the presence of lowercased words and word prefixes. Its weights are
non-negative, so no amount of surrounding clean text can outweigh toxic content.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    make_valid_utf8,
    signum,
    when,
)

from tierwell.errors import InvalidArgumentError
from tierwell.llm import arrays
from tierwell.llm.columns import text_or_empty
from tierwell.llm.samples import bounded_sample
from tierwell.tables.scratch import scratch_folder, materialize_with_metric

PREFIX_BYTES = (4, 5, 6, 7)

# Features whose log-likelihood ratio (LLR) in favour of confirmed texts reaches this are fit first.
STRONG_EVIDENCE = 7.0

_SLICE_BYTES = 2**21
_LEARNING_RATE = 0.2
# L1 penalty per unit of weight, as a fraction of one confirmed text's loss, so that memorising a
# text is rewarded no more in a small sample than in a large one.
_WEIGHT_PENALTY = 0.06
_DROPOUT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes, their weights, and the bias (the log-odds of a text with no features)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 20_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Fit a model on samples of confirmed toxic documents and unlabelled documents.

    ``prior`` is the toxic fraction of ``unlabelled``, which may include the confirmed documents.
    At most ``max_confirmed`` and ``max_unlabelled`` distinct, untruncated texts are sampled by
    hash. Spark counts all their features and keeps the ``max_features`` most discriminative. If
    there are no words or either input is empty, the model scores every text with the prior.
    """
    if not 0 <= prior <= 1:
        raise InvalidArgumentError(f"the prior must lie between 0 and 1, not {prior}")
    sample = _sample_texts(confirmed, max_confirmed, True).union(
        _sample_texts(unlabelled, max_unlabelled, False)
    )
    spark = sample.sparkSession
    counts = array(count_if("is_confirmed"), count("*"))
    with scratch_folder(spark) as folder:
        sample = sample.repartition(spark.sparkContext.defaultParallelism)
        sample, (n_confirmed, n_texts) = materialize_with_metric(
            sample, counts, folder / "sample"
        )
        features, llr = np.empty(0, np.int64), np.empty(0)
        if 0 < n_confirmed < n_texts:
            features, llr = _select_features(sample, n_confirmed, n_texts, max_features)
        if not len(features):
            return ToxicityModel(features, np.empty(0), _log_odds(prior))

        @arrow_udf("array<long>")
        def featurize(texts: pa.Array) -> pa.Array:
            text_idx, feature_idx = _text_feature_pairs(texts, features)
            return arrays.to_list_array(
                feature_idx, np.searchsorted(text_idx, np.arange(len(texts) + 1))
            )

        table = sample.select(
            "draw", "is_confirmed", featurize("text").alias("present")
        ).toArrow()
    table = table.sort_by([("is_confirmed", "ascending"), ("draw", "ascending")])
    encoded = arrays.combine_chunks(table["present"])
    text_idx = pc.list_parent_indices(encoded).to_numpy()
    feature_idx = encoded.flatten().to_numpy()
    params = _fit_strong_first(
        text_idx, feature_idx, table["is_confirmed"].to_numpy(), llr, prior
    )
    return ToxicityModel(features, params[:-1], float(params[-1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, a value from 0 to 1 that depends only on the row's full text.

    Null and empty texts score the same as any text with no model features. Requires no shuffle.
    """

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        text_idx, feature_idx = _text_feature_pairs(texts, model.features)
        weight_sums = np.bincount(text_idx, model.weights[feature_idx], len(texts))
        return pa.array(_sigmoid(model.bias + weight_sums))

    return docs.withColumn("score", predict_toxicity(make_valid_utf8(text_or_empty())))


def minimise_risk(
    text_idx: np.ndarray,
    feature_idx: np.ndarray,
    is_confirmed: np.ndarray,
    n_features: int,
    prior: float,
    epochs: int = 250,
) -> np.ndarray:
    """Minimise the non-negative PU risk under sigmoid loss; return the weights, then the bias.

    Text ``text_idx[i]`` contains feature ``feature_idx[i]``. Each epoch is one Adam step on a
    random half of these pairs (dropout), so each word learns to be predictive on its own. The
    result is an exponential moving average of the parameters. Updates accumulate in the unclipped
    parameters, so an uninformative weight stays at zero instead of oscillating above it.
    """
    pos_coef = prior * is_confirmed / is_confirmed.sum()
    neg_coef = ~is_confirmed / (~is_confirmed).sum() - pos_coef
    penalty = _WEIGHT_PENALTY * prior / is_confirmed.sum()
    unclipped = params = averaged = np.append(np.zeros(n_features), _log_odds(prior))
    rng = np.random.default_rng(0)
    moment1 = 0.0
    moment2 = 0.0
    for epoch in range(1, epochs + 1):
        mask = rng.random(len(text_idx)) >= _DROPOUT
        weight_sums = np.bincount(
            text_idx[mask], params[feature_idx[mask]], len(is_confirmed)
        )
        scores = _sigmoid(params[-1] + weight_sums)
        clean_risk = neg_coef @ scores
        logit_grad = (
            (neg_coef - pos_coef if clean_risk >= 0 else -neg_coef)
            * scores
            * (1 - scores)
        )
        weight_grad = (
            np.bincount(feature_idx[mask], logit_grad[text_idx[mask]], n_features)
            + penalty
        )
        gradient = np.append(weight_grad, logit_grad.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        scale = np.sqrt(moment2 / (1 - 0.99**epoch)) + 1e-12
        unclipped = unclipped - _LEARNING_RATE * moment1 / (1 - 0.9**epoch) / scale
        params = np.append(np.maximum(unclipped[:-1], 0), unclipped[-1])
        averaged = 0.97 * averaged + 0.03 * params
    return averaged


def _fit_strong_first(
    text_idx: np.ndarray,
    feature_idx: np.ndarray,
    is_confirmed: np.ndarray,
    llr: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Fit on the high-LLR features, then refit with all features of any false negatives added.

    A rare toxic term has no higher an LLR than a word that occurs in a few confirmed texts by
    chance, and such words add up in a long clean text. The toxic term differs in that no other
    feature explains the label of the text containing it.
    """

    def fit(is_selected: np.ndarray) -> np.ndarray:
        mask = is_selected[feature_idx]
        return minimise_risk(
            text_idx[mask], feature_idx[mask], is_confirmed, len(llr), prior
        )

    is_selected = llr >= STRONG_EVIDENCE
    params = fit(is_selected)
    log_odds = params[-1] + np.bincount(
        text_idx, params[feature_idx], len(is_confirmed)
    )
    is_false_negative = is_confirmed & (log_odds < 0)
    is_selected[feature_idx[is_false_negative[text_idx]]] = True
    return fit(is_selected) if is_false_negative.any() else params


def _sample_texts(docs: DataFrame, size: int, is_confirmed: bool) -> DataFrame:
    texts = docs.select(make_valid_utf8(text_or_empty()).alias("text"))
    return bounded_sample(texts, size).withColumn("is_confirmed", lit(is_confirmed))


def _select_features(
    sample: DataFrame, n_confirmed: int, n_texts: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most significantly overrepresented in confirmed texts, and their LLRs."""

    @arrow_udf("array<long>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = []
        for batch in arrays.iter_slices(texts, _SLICE_BYTES):
            hashes, word_ids, bounds = _extract_word_features(batch)
            features += [
                pd.unique(hashes[ids].ravel())
                for ids in np.split(word_ids, bounds[1:-1])
            ]
        return pa.array(features, pa.list_(pa.int64()))

    def log_likelihood(hits: Column, trials: int) -> Column:
        terms = (
            when(n > 0, n * log(n / trials)).otherwise(0) for n in (hits, trials - hits)
        )
        return sum(terms, lit(0.0))

    confirmed = col("confirmed")
    total = col("everywhere")
    unpooled = log_likelihood(confirmed, n_confirmed) + log_likelihood(
        total - confirmed, n_texts - n_confirmed
    )
    sign = signum(confirmed * n_texts - total * n_confirmed)
    top_features = (
        sample.select(
            "is_confirmed", explode(extract_features("text")).alias("feature")
        )
        .groupBy("feature")
        .agg(
            count_if("is_confirmed").alias("confirmed"), count("*").alias("everywhere")
        )
        .withColumn("evidence", sign * (unpooled - log_likelihood(total, n_texts)))
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
    )
    table = top_features.toArrow()
    return table["feature"].to_numpy(), table["evidence"].to_numpy()


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature hashes per distinct word, each token's word id, and token bounds per text."""
    data, bounds = arrays.flatten_binary(pc.utf8_lower(texts))
    _, lengths, token_bounds = arrays.find_word_spans(data, bounds, arrays.LETTERS)
    letters = data[arrays.in_byte_class(data, arrays.LETTERS)]
    words = arrays.to_binary_array(
        letters, arrays.lengths_to_offsets(lengths)
    ).dictionary_encode()
    data, bounds = arrays.flatten_binary(words.dictionary)
    starts, lengths = bounds[:-1], np.diff(bounds)
    word_hashes = ~arrays.hash_spans(data, starts, lengths)
    prefix_hashes = [
        np.where(
            lengths < size,
            word_hashes,
            arrays.hash_spans(data, starts, np.minimum(lengths, size)),
        )
        for size in PREFIX_BYTES
    ]
    return (
        np.stack([word_hashes, *prefix_hashes], axis=1).view(np.int64),
        words.indices.to_numpy(),
        token_bounds,
    )


def _text_feature_pairs(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature index) pairs for the features in each text."""
    vocabulary = pd.Index(features)
    pairs = [np.empty(0, np.int64)]
    offset = 0
    for batch in arrays.iter_slices(texts, _SLICE_BYTES):
        hashes, word_ids, bounds = _extract_word_features(batch)
        indices = vocabulary.get_indexer(hashes.ravel()).reshape(hashes.shape)
        matches = np.flatnonzero((indices >= 0).any(axis=1)[word_ids])
        text_idx = np.searchsorted(bounds, matches, "right") - 1 + offset
        feature_idx = indices[word_ids[matches]]
        pairs.append(
            np.unique(((text_idx[:, None] << 32) + feature_idx)[feature_idx >= 0])
        )
        offset += len(batch)
    return np.divmod(np.concatenate(pairs), 2**32)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _log_odds(probability: float) -> float:
    return math.log(probability + 1e-9) - math.log(1 - probability + 1e-9)

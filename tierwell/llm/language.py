"""Language identification with one unigram model per language over a fixed public vocabulary.

Each model assigns a probability to every subword piece in the vocabulary. A word's likelihood is
the sum over all its segmentations, computed with the forward algorithm, and a text's likelihood is
the product over its words. The probabilities are learned by expectation maximisation (EM).

Words are lower-cased runs of ASCII letters and non-ASCII characters, prefixed with a space. Runs
longer than ``MAX_WORD_BYTES`` are split into multiple words.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    lit,
    make_valid_utf8,
    row_number,
    struct,
)

from tierwell.errors import InvalidArgumentError
from tierwell.llm import arrays
from tierwell.llm.columns import text_or_empty, deterministic_uniform, unwrap_row

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Cap the word length so that a word's likelihood does not underflow a double.
MAX_WORD_BYTES = 30

_LETTER_PATTERN = r"\p{L}"
_SMOOTHING = 0.01
_TOLERANCE = 1e-3
_SLICE_BYTES = 2**20
_MAX_CELLS_PER_BATCH = 2**19

# Lattice edges grouped by byte span: (start, end, word indices, piece ids).
_Edges = list[tuple[int, int, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """A byte trie of pieces. Transition ``i``, keyed by ``256 * node + byte``, goes to node i + 1."""

    steps: np.ndarray
    piece_after: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> Vocabulary:
        """Build a vocabulary from ``pieces`` plus all single bytes, with ids in sorted order."""
        pieces = sorted({*pieces, *(bytes([value]) for value in range(256))})
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        piece_after = [piece_ids.get(prefix, -1) for prefix in prefixes[1:]]
        return cls(np.array(transitions), np.array(piece_after, np.int32), len(pieces))

    @classmethod
    def read(cls, path: str | os.PathLike) -> Vocabulary:
        """Load a tiktoken rank file, where each line starts with a Base64-encoded piece."""
        lines = Path(path).read_bytes().splitlines()
        return cls.of(base64.b64decode(line.split()[0]) for line in lines)

    def lattices(
        self, words: pa.Array, width: int = 1
    ) -> Iterator[tuple[np.ndarray, int, _Edges]]:
        """Yield (word indices, length, lattice edges) for each batch of equal-length words.

        Batches are sized to hold ``width`` values per byte position.
        """
        data, offsets = arrays.flatten_binary(words)
        lengths = np.diff(offsets) + 1
        transitions = pd.Index(self.steps)
        for length in np.unique(lengths):
            word_idx = np.flatnonzero(lengths == length)
            for batch in np.array_split(
                word_idx, len(word_idx) * length * width // _MAX_CELLS_PER_BATCH + 1
            ):
                word_bytes = data[offsets[batch] + np.arange(-1, length - 1)[:, None]]
                word_bytes[0] = ord(" ")
                yield batch, length, list(self._edges(word_bytes, transitions))

    def _edges(self, word_bytes: np.ndarray, transitions: pd.Index) -> Iterator[tuple]:
        for start in range(len(word_bytes)):
            word_idx = np.arange(word_bytes.shape[1])
            nodes = np.int64(0)
            for pos in range(start, len(word_bytes)):
                transition_idx = transitions.get_indexer(
                    256 * nodes + word_bytes[pos, word_idx]
                )
                word_idx = word_idx[transition_idx >= 0]
                transition_idx = transition_idx[transition_idx >= 0]
                if not len(word_idx):
                    break
                nodes = transition_idx + 1
                piece_ids = self.piece_after[transition_idx]
                yield start, pos + 1, word_idx[piece_ids >= 0], piece_ids[
                    piece_ids >= 0
                ]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities`` has shape (n_pieces, n_languages)."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return (n_texts, n_languages) log-likelihoods, scoring each distinct word only once."""
        words, word_ids, offsets = _index_words(texts)
        scores = np.empty((len(words), len(self.languages)))
        for batch, length, edges in self.vocabulary.lattices(
            words, len(self.languages)
        ):
            scores[batch] = np.log(
                _forward_pass(edges, length, len(batch), self.probabilities)[-1]
            )
        totals = np.zeros((len(texts), len(self.languages)))
        has_words = np.diff(offsets) > 0
        for lang_idx, lang_scores in enumerate(np.ascontiguousarray(scores.T)):
            totals[has_words, lang_idx] = np.add.reduceat(
                lang_scores[word_ids], offsets[:-1][has_words]
            )
        return totals


def train(
    docs: DataFrame, vocabulary: Vocabulary, max_documents: int = 1_000
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of at most ``max_documents`` rows per language.

    Sampling is deterministic, based on row content. Rows with a null language or no letters are
    ignored; if none remain, the model has no languages. Languages are fitted in parallel.
    """
    labelled = docs.where(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    ).select(
        "lang",
        make_valid_utf8("text").alias("text"),
        deterministic_uniform("doc_id", "text").alias("draw"),
    )
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise InvalidArgumentError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    if not counts:
        return LanguageModel(vocabulary, (), np.empty((vocabulary.size, 0)))

    def fit_language(sample: pa.Table) -> pa.Table:
        probabilities = _fit_piece_probabilities(vocabulary, sample["text"]).astype(
            np.float32
        )
        return pa.table(
            {"lang": sample["lang"][:1], "probabilities": [probabilities.tobytes()]}
        )

    # Downsample first to avoid sorting all rows of a large language in a single task.
    n_documents = create_map(*(lit(item) for pair in counts.items() for item in pair))
    fitted = (
        labelled.where(col("draw") * n_documents[col("lang")] < 2 * max_documents + 20)
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(col("place") <= max_documents)
        .groupBy("lang")
        .applyInArrow(fit_language, "lang string, probabilities binary")
    )
    languages, buffers = zip(*sorted(fitted.collect()))
    probabilities = np.stack(
        [np.frombuffer(buffer, np.float32) for buffer in buffers], axis=1
    )
    return LanguageModel(vocabulary, languages, probabilities)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, the most likely language of the whole text, and ``score``.

    The score is the posterior probability under a uniform prior; ties are broken by language name.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Predictions depend only on the ``text`` column.
    """
    rows = docs.select(
        struct("*").alias("row"), _predict_language(model).alias("verdict")
    )
    return unwrap_row(
        rows, {name: col("verdict")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows, unchanged, whose ``identify_language`` score is at least ``min_score``.

    Texts without letters are always dropped. If the model has no languages, all others are kept.
    """
    with_letters = docs.where(col("text").rlike(_LETTER_PATTERN))
    return (
        with_letters.where(_predict_language(model)["score"] >= min_score)
        if model.languages
        else with_letters
    )


def _predict_language(model: LanguageModel) -> Column:
    labels = [*model.languages, UNDETERMINED]

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best_idx = np.full(len(texts), len(model.languages))
        score = np.zeros(len(texts))
        if model.languages:
            has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            log_probs = model.log_likelihoods(texts)[has_letters]
            best_idx[has_letters] = log_probs.argmax(axis=1)
            score[has_letters] = 1 / np.exp(
                log_probs - log_probs.max(axis=1, keepdims=True)
            ).sum(axis=1)
        fields = [pa.array(labels).take(best_idx), pa.array(score)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return predict(make_valid_utf8(text_or_empty()))


def _index_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the words, returning (distinct words, word ids, per-text offsets)."""
    word_chunks = []
    word_counts = [np.empty(0, np.int64)]
    for chunk in arrays.iter_slices(texts, _SLICE_BYTES):
        data, offsets = arrays.flatten_binary(pc.utf8_lower(chunk))
        _, lengths, run_offsets = arrays.find_word_spans(data, offsets, arrays.LETTERS)
        letters = data[arrays.in_byte_class(data, arrays.LETTERS)]
        words_per_run = -(-lengths // MAX_WORD_BYTES)
        run_idx, split_idx = arrays.ragged_indices(words_per_run)
        starts = (
            arrays.lengths_to_offsets(lengths)[run_idx] + split_idx * MAX_WORD_BYTES
        )
        word_chunks.append(
            arrays.to_binary_array(letters, np.append(starts, len(letters)))
        )
        word_counts.append(
            np.diff(arrays.lengths_to_offsets(words_per_run)[run_offsets])
        )
    words = arrays.combine_chunks(
        pa.chunked_array(word_chunks, pa.binary()).dictionary_encode()
    )
    return (
        words.dictionary,
        words.indices.to_numpy(),
        arrays.lengths_to_offsets(np.concatenate(word_counts)),
    )


def _forward_pass(
    edges: _Edges, length: int, n_words: int, probabilities: np.ndarray
) -> np.ndarray:
    """Compute the forward probability of each word prefix, summed over its segmentations."""
    alpha = np.zeros((length + 1, n_words, *probabilities.shape[1:]))
    alpha[0] = 1
    for start, end, word_idx, piece_ids in edges:
        if len(word_idx) == n_words:
            alpha[end] += alpha[start] * probabilities.take(piece_ids, axis=0)
        else:
            alpha[end, word_idx] += alpha[start].take(
                word_idx, axis=0
            ) * probabilities.take(piece_ids, axis=0)
    return alpha


def _fit_piece_probabilities(vocabulary: Vocabulary, texts: pa.Array) -> np.ndarray:
    """Estimate piece probabilities with EM until the log-likelihood converges.

    Smoothing spreads a fixed mass uniformly, so unseen pieces penalise all languages equally.
    """
    words, word_ids, _ = _index_words(texts)
    counts = np.bincount(word_ids)
    lattices = list(vocabulary.lattices(words))
    probabilities = np.full(vocabulary.size, 1 / vocabulary.size)
    prev_log_likelihood = -np.inf
    while True:
        log_likelihood = 0.0
        edge_pieces = []
        edge_counts = []
        for batch, length, edges in lattices:
            alpha = _forward_pass(edges, length, len(batch), probabilities)
            beta = np.zeros_like(alpha)
            beta[-1] = counts[batch] / alpha[-1]
            for start, end, word_idx, piece_ids in reversed(edges):
                edge_beta = beta[end, word_idx] * probabilities[piece_ids]
                beta[start, word_idx] += edge_beta
                edge_pieces.append(piece_ids)
                edge_counts.append(alpha[start, word_idx] * edge_beta)
            log_likelihood += counts[batch] @ np.log(alpha[-1])
        if log_likelihood - prev_log_likelihood <= _TOLERANCE * abs(log_likelihood):
            return probabilities
        expected_counts = np.bincount(
            np.concatenate(edge_pieces), np.concatenate(edge_counts), vocabulary.size
        )
        probabilities = (
            1 - _SMOOTHING
        ) * expected_counts / expected_counts.sum() + _SMOOTHING / vocabulary.size
        prev_log_likelihood = log_likelihood

"""Text quality metrics and per-host boilerplate removal, using only DataFrame functions.

Boilerplate such as menus, footers and notices is detected as lines that occur in many documents
from the same host. These lines are removed, and documents with too little text left are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tierwell.llm.columns import (
    WORD_PATTERN,
    digest,
    let,
    null_safe_key,
    text_or_empty,
    unwrap_row,
)
from tierwell.operators.joins import join_lookup
from tierwell.tables.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base quality rules and frequent-line removal.

    A line is removed if it occurs in more than ``max_line_documents`` of a host's documents, or in
    at least ``min_line_documents`` and more than ``max_line_share`` of them. A document is flagged
    as ``depleted`` if less than ``min_kept_share`` of its normalised bytes remain.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 20
    min_line_documents: int = 4
    max_line_share: float = 0.1
    min_kept_share: float = 0.3


def apply_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Add quality flags and remove frequent lines from ``text``, preserving all rows and nulls.

    Adds or replaces the ``compute_text_metrics`` fields of the original text, ``base_failed`` (too
    few words or too repetitive), ``n_removed_lines``, ``depleted`` and ``kept`` (neither flag set).

    Line matching ignores case and whitespace and treats all digits as equal; blank lines are never
    removed. Documents are deduplicated by text within each host, so exact duplicates do not inflate
    line frequencies. Null is treated as a regular host. Only line hashes and lengths are shuffled
    for counting, and the joins salt hot lines and texts to handle skew.
    """
    text = text_or_empty()
    host_key = null_safe_key(col(host_col))
    key = concat(digest(text), host_key.cast("binary")).alias("key")
    line_hashes = transform(split(text, "\n"), lambda line: _hash_line(host_key, line))
    unique_docs = docs.select(
        key, host_key.alias("host"), line_hashes.alias("lines")
    ).dropDuplicates(["key"])
    removals = _frequent_line_removals(materialize(unique_docs), rules)
    rows = docs.select(
        key, compute_text_metrics(text).alias("measures"), struct("*").alias("row")
    )

    metrics = col("measures")
    removed = col("removed")
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive
    is_depleted = coalesce(col("kept_share") < rules.min_kept_share, lit(False))
    cleaned_text = _remove_lines(col("row.text"), removed)
    return unwrap_row(
        join_lookup(rows, removals, ["key"], "left", is_small=False),
        {
            "text": when(removed.isNull(), col("row.text")).otherwise(cleaned_text),
            **{name: metrics[name] for name in rows.schema["measures"].dataType.names},
            "base_failed": base_failed,
            "n_removed_lines": coalesce(array_size(removed), lit(0)).cast("long"),
            "depleted": is_depleted,
            "kept": ~base_failed & ~is_depleted,
        },
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts for the whole text, splitting words on ASCII whitespace.

    The fields are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words covered by an n-gram of
    ``REPEAT_WINDOW`` words that occurs more than once in the text).
    """
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. A hash pre-check skips the sort for most texts."""
    starts = sequence(lit(1), F.size(words) - REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def to_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            prev_text, next_text = (
                get(sorted_ngrams, idx + offset)["text"] for offset in (-1, 1)
            )
            return (ngram["text"] == prev_text) | (ngram["text"] == next_text)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return least(start - get(repeat_starts, idx - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(repeat_starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    exact_count = let(
        let(sort_array(transform(starts, to_ngram_struct)), find_repeat_starts),
        count_covered_words,
    )
    may_repeat = (F.size(words) > REPEAT_WINDOW) & (let(hashes, _count_duplicates) > 0)
    return when(may_repeat, exact_count).otherwise(0)


def _hash_line(host: Column, line: Column) -> Column:
    """Normalise a line and return its host-scoped ``hash`` and its ``size`` in bytes."""
    stripped = regexp_replace(replace(lower(line), lit(" ")), r"[\x09-\x0D]", "")
    return let(
        regexp_replace(stripped, "[1-9]", "0"),
        lambda normalized: struct(
            xxhash64(host, normalized).alias("hash"),
            octet_length(normalized).alias("size"),
        ),
    )


def _frequent_line_removals(unique_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``removed`` line numbers and ``kept_share`` for each ``key`` with a frequent line."""
    total_bytes = aggregate("lines.size", lit(0), lambda acc, size: acc + size).alias(
        "total"
    )
    lines = (
        unique_docs.select("key", "host", total_bytes, "lines")
        .select("key", "host", "total", posexplode("lines").alias("number", "line"))
        .select("key", "host", "total", "number", "line.*")
        .filter("size > 0")
    )
    line_counts = (
        unique_docs.select("host", inline(array_distinct("lines")))
        .groupBy("host", "hash", "size")
        .agg(F.count("*").alias("documents"))
        .filter(
            col("documents")
            >= min(rules.min_line_documents, rules.max_line_documents + 1)
        )
    )
    host_counts = materialize(
        unique_docs.groupBy("host").agg(F.count("*").alias("host_documents"))
    )
    doc_frequency = col("documents")
    exceeds_max_share = doc_frequency > rules.max_line_share * col("host_documents")
    frequent_lines = join_lookup(line_counts, host_counts, ["host"]).filter(
        (doc_frequency > rules.max_line_documents)
        | ((doc_frequency >= rules.min_line_documents) & exceeds_max_share)
    )
    return (
        join_lookup(
            lines,
            frequent_lines.select("hash", "size"),
            ["hash", "size"],
            is_small=False,
        )
        .groupBy("key")
        .agg(
            collect_list("number").alias("removed"),
            ((F.max("total") - F.sum("size")) / F.max("total")).alias("kept_share"),
        )
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_indices
        )
        return array_join(transform(remaining_indices, lambda idx: lines[idx]), "\n")

    return let(split(text, "\n"), join_remaining_lines)

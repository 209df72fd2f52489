"""Jobs that run each corpus operator on a data directory with production settings.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic)
and ``pages`` (page_id, url) as Parquet. Jobs return a result per row, with hashes instead of text.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
)

from tierwell.llm import (
    bpe,
    language,
    mixing,
    quality,
    repeats,
    sharding,
    toxicity,
    urls,
)
from tierwell.llm.columns import text_or_empty
from tierwell.llm.vocabularies import resolve_tokenizer_path
from tierwell.operators.joins import join_lookup

BPE_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

SHARDS = 24

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2

# Limit memory use: Spark allows 64 MB batches by default, and Python workers hold copies of them.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the session's Arrow batch size unless it is already configured."""
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, BATCH_BYTES))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session's Arrow batch size and read a Parquet table from ``data_dir``."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes."""
    return sharding.shard(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and return per-document removal statistics."""
    deduplicated = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    n_removed = expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix of 1.5x the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.allocate_copies(docs, weights, MIX_BUDGET, MAX_COPIES).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds from training.

    Documents with any toxic label are positives. Non-toxic labels are only used for the class prior.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(5, 0)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic") == 1).alias("is_toxic"))
    )
    (prior,) = labels.agg(avg(col("is_toxic").cast("int"))).first()
    unlabelled = docs.filter(~is_held_out).select("doc_id", "text")
    positives = join_lookup(
        unlabelled, labels.filter("is_toxic").select("doc_id"), ["doc_id"]
    )
    return toxicity.score(
        docs, toxicity.train(positives, unlabelled, prior or 0.0)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base and frequent-line rules."""
    return quality.apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, data_dir, "documents")).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_language(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", _in_fold(3, 1).alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to trees trained on rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = urls.train(urls.label_by_rules(pages, URL_RULES))
    classified = urls.classify_urls(pages, model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model on ``docs``, holding out one of three folds."""
    vocabulary = language.Vocabulary.read(resolve_tokenizer_path(LANGUAGE_VOCABULARY))
    return language.train(docs.filter(~_in_fold(3, 1)), vocabulary)


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, their count and hash, and the decoded text's hash."""
    path = resolve_tokenizer_path(BPE_TOKENIZER)
    return bpe.decode(bpe.encode(docs, path), path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        arrow_udf(_ids_sha256, "string")("ids").alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``crc32(doc_id) % n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _ids_sha256(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().astype("<i4", copy=False)
    spans = pairwise(ids.offsets.to_pylist())
    return pa.array(
        [hashlib.sha256(values[start:end]).hexdigest() for start, end in spans],
        pa.string(),
    )

"""Five-stage pipeline from raw documents to token ids, materializing each stage's output.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the input
columns, and empty input produces empty output. See the operators in ``tierwell.llm`` for details
on how nulls and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tierwell.llm import language, minhash, mixing, queries, repeats
from tierwell.llm.columns import unwrap_row
from tierwell.tables.scratch import new_scratch_path, scratch_scope, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low-confidence language prediction."""
    queries.configure_arrow_batch_size(spark)
    return language.filter_by_language_score(docs, queries.train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each cluster."""
    queries.configure_arrow_batch_size(spark)
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and recompute ``n_chars``. Documents left empty are kept."""
    queries.configure_arrow_batch_size(spark)
    row_without_text = struct("*").withField("text", lit(""))
    deduped_df = repeats.remove_repeats(
        docs.select("doc_id", "text", row_without_text.alias("row"))
    )
    return unwrap_row(
        deduped_df, {"text": col("text"), "n_chars": length("text").cast("long")}
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each document appears at most twice and keeps its id."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix(docs, weights, queries.MIX_BUDGET, queries.MAX_COPIES)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each row, returning token ids, token count and digests of the ids and text."""
    queries.configure_arrow_batch_size(spark)
    return queries.tokenize_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output as Parquet to shared storage.

    A stage's scratch data is cleaned up as soon as its output is materialized.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_path = new_scratch_path(spark)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), output_path)
    return docs

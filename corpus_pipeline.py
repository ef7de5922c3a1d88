"""Five-stage pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes a session, the output of the previous stage, and the input data directory.
All but the last preserve their input columns. Every stage accepts empty input and missing values:
see each operator's docstring for how it handles nulls, empty strings, ties and duplicate rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from termbook.llm.dedup.near_duplicates import drop_near_duplicates
from termbook.llm.filtering.language import UNDETERMINED, identify_language
from termbook.llm.mixing import measure_documents, mix_sources
from termbook.llm.queries import (
    learn_corpus_profiles,
    compute_corpus_targets,
    build_corpus_tokenizer,
    read_documents,
)
from termbook.llm.scanning.secrets import redact_secrets
from termbook.llm.support.executors import limit_arrow_batch_size
from termbook.llm.support.frames import quoted, store, sanitize_text
from termbook.llm.tokens.bpe import encode_and_decode

# Below this score, two thirds of a text's frequent n-grams are missing from even the best-matching language profile.
MIN_LANGUAGE_SCORE = 1 / 3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out documents whose text is null, contains no letters, or matches no language in the corpus.

    If no document is labelled, there are no language profiles and the language check is skipped.
    """
    profiles = learn_corpus_profiles(docs)
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select("text", struct(*map(quoted, docs.columns)).alias("row")), profiles
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return predictions.filter(is_known).select("row.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their id."""
    return mix_sources(docs, compute_corpus_targets(measure_documents(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to its text.

    The result is materialized here because the Arrow batch size is read at execution time, not at planning time.
    """
    docs = docs.select("doc_id", "lang", "source", "text")
    tokens = encode_and_decode(docs, build_corpus_tokenizer(docs)).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == sanitize_text("text")).alias("round_trips"),
    )
    with limit_arrow_batch_size(spark):
        return store(tokens, "tokens")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, data_dir)
    *upstream_stages, (_, last_stage) = STAGES
    for name, stage in upstream_stages:
        docs = store(stage(spark, docs, data_dir), name)
    return last_stage(spark, docs, data_dir)

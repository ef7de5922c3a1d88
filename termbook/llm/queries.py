"""Query entry points. Each applies one corpus operator to a full table in ``data_dir`` and returns per-row results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from termbook.cluster import files
from termbook.cluster.scratch import scratch_path
from termbook.cluster.sizes import source_bytes
from termbook.llm.dedup.near_duplicates import near_duplicate_classes
from termbook.llm.dedup.repeated_spans import remove_repeated_spans
from termbook.llm.filtering.language import (
    LanguageProfiles,
    identify_language,
    learn_profiles,
)
from termbook.llm.filtering.line_quality import clean_lines
from termbook.llm.mixing import (
    measure_documents,
    select_best_trials,
    plan_mix,
    compute_source_targets,
)
from termbook.llm.scanning.secrets import PATTERNS, scan_secrets
from termbook.llm.search.neighbours import build_index, search_index
from termbook.llm.tokens.bpe import (
    Tokenizer,
    encode_and_decode,
    encode_texts,
    find_frequent_words,
)
from termbook.llm.tokens.training_order import write_training_order
from termbook.llm.tokens.vocabulary import Vocabulary

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_TRIALS = 32
LANGUAGE_FOLDS = 5
QUERY_EVERY = 50
ROW_GROUP_BYTES = 128 << 20
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_TEXT = b"<|endoftext|>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A single file no larger than one row group can't be split, so it is repartitioned to use all cores.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_single_split = (
        source_bytes(docs) <= ROW_GROUP_BYTES and len(docs.inputFiles()) == 1
    )
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if is_single_split
        else docs
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line metrics, and whether it is kept after low-quality lines are removed."""
    cleaned = clean_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "text", "clean_text"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-match count per fixed pattern, a hash of those spans, and all detected spans.

    Spans are formatted as 'kind:start:end,...'.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return scan_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the word count it contributes to the mix."""
    doc_metrics = measure_documents(read_documents(spark, data_dir))
    sampled_size = (col("size") * col("copies")).alias("taken")
    mix_plan = plan_mix(
        doc_metrics,
        compute_corpus_targets(doc_metrics),
        size=col("size"),
        lot=col("lot"),
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, and whether it is in the 20% fold held out from training."""
    docs = read_documents(spark, data_dir)
    return identify_language(docs, learn_corpus_profiles(docs)).select(
        "doc_id",
        _fold_id().eqNullSafe(0).alias("held_out"),
        "lang_pred",
        "score",
        "margin",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, the cluster size, and whether it is kept."""
    clusters = near_duplicate_classes(read_documents(spark, data_dir))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates 50-byte substrings of earlier documents, and a hash of the rest."""
    return remove_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, and hashes of its token ids and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_and_decode(docs, build_corpus_tokenizer(docs, tokenizer_path)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str = "0",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize the corpus, write it to shards in the order determined by ``key``, and return the sequence index.

    Without ``output_dir``, shards are written to a temporary directory that lasts until the application exits.
    """
    if output_dir is None:
        files.create_temp_folder(spark, output_dir := scratch_path(spark, "shards"))
    vocabulary = read_vocabulary(tokenizer_path)
    encoded = encode_texts(
        read_documents(spark, data_dir), Tokenizer.compile(spark, vocabulary)
    )
    bytes_per_token = 2 if len(vocabulary.tokens) <= 1 << 16 else 4
    return write_training_order(
        encoded,
        output_dir,
        vocabulary.special_tokens[END_OF_TEXT],
        key,
        bytes_per_token,
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for each embedding whose id is a multiple of 50."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search_index(
        build_index(embeddings), embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    )


def read_vocabulary(tokenizer_path: str | None = None) -> Vocabulary:
    """Load a vocabulary, defaulting to the 50k byte-level vocabulary in ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def build_corpus_tokenizer(
    docs: DataFrame, tokenizer_path: str | None = None
) -> Tokenizer:
    """Build a tokenizer whose lexicon contains the most frequent words in ``docs``."""
    vocabulary = read_vocabulary(tokenizer_path)
    return Tokenizer.compile(
        docs.sparkSession, vocabulary, find_frequent_words(docs, vocabulary)
    )


def compute_corpus_targets(doc_metrics: DataFrame) -> DataFrame:
    """Compute each source's target size from ``SOURCE_WEIGHTS`` and select the sampling trial closest to it."""
    return select_best_trials(
        doc_metrics,
        compute_source_targets(doc_metrics, SOURCE_WEIGHTS, size=col("size")),
        MIX_TRIALS,
    )


def learn_corpus_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train language profiles on the documents that have a non-null id and are outside the held-out fold."""
    return learn_profiles(docs.filter(_fold_id() != 0))


def _fold_id() -> Column:
    return crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS

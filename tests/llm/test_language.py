"""Tests for rank-order language profiles: n-gram counts, distance and held-out accuracy."""

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from termbook.llm import queries
from termbook.llm.filtering import language
from termbook.llm.filtering.language import (
    count_grams,
    identify_language,
    learn_profiles,
)
from tests.llm.support import (
    SYLLABLES,
    make_document,
    create_documents_df,
    generate_text,
    create_documents_from_texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.compare import collect_sorted

TRAINING_TEXTS = {name: generate_text(400, "training", name) for name in SYLLABLES}


def count_ngrams(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[start : start + size]
        for word in words
        for size in (1, 2, 3, 4)
        for start in range(len(word) - size + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def build_ngram_profile(text, size):
    counts = count_ngrams(text)
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [make_document(None, text, lang) for lang, text in TRAINING_TEXTS.items()]
    invalid_rows = [
        make_document(1, generate_text(50, 1), None),
        make_document(2, None, "null"),
        make_document(3, "12 !", "digits"),
    ]
    return learn_profiles(
        with_conflicting_columns(
            create_documents_df(spark, rows + invalid_rows), "gram", "rank"
        ),
        size=150,
    )


def test_counts_ngrams_across_block_boundaries(monkeypatch):
    monkeypatch.setattr(language, "_BLOCK_CHARS", 17)
    text = generate_text(200, 2, "zé").title() + " a 12b"
    ngrams, counts = count_grams(text)
    decoded = [
        ngram.to_bytes(8, "big").decode("utf-16-be").lstrip("\0")
        for ngram in ngrams.tolist()
    ]
    assert dict(zip(decoded, counts)) == count_ngrams(text)


def test_score_uses_out_of_place_distance(spark, profiles):
    assert profiles.languages == sorted(TRAINING_TEXTS)
    for row in identify_language(
        create_documents_from_texts(
            spark, [generate_text(30, 3, lang) for lang in TRAINING_TEXTS]
        ),
        profiles,
        size=60,
    ).collect():
        ranks = {
            ngram: rank
            for rank, ngram in enumerate(
                build_ngram_profile(TRAINING_TEXTS[row.lang_pred], 150)
            )
        }
        distances = [
            abs(ranks[ngram] - doc_rank) if ngram in ranks else 150
            for doc_rank, ngram in enumerate(build_ngram_profile(row.text, 60))
        ]
        assert row.lang_pred == list(TRAINING_TEXTS)[row.doc_id]
        assert (
            row.score == pytest.approx(1 - sum(distances) / (60 * 150))
            and row.margin > 0
        )


def test_predicts_language_for_edge_case_texts(spark, profiles):
    mixed_language_text = generate_text(2000, 4, "or") + generate_text(60_000, 4, "zé")
    docs = with_conflicting_columns(
        create_documents_from_texts(
            spark, [None, "", "12 😀 ...", "文字 𐐀", "文字 𐐀", mixed_language_text]
        ),
        "score",
    )
    *predictions, (dominant_lang, _) = (
        identify_language(docs, profiles)
        .orderBy("doc_id")
        .select("lang_pred", "score")
        .collect()
    )
    assert predictions == [("und", 0)] * 3 + [("ka", 0)] * 2 and dominant_lang == "zé"


def test_max_languages_keeps_labels_with_most_training_data(spark):
    docs = create_documents_df(
        spark,
        [
            make_document(n_words, generate_text(n_words, 5), f"label {n_words}")
            for n_words in (10, 200, 30, 400)
        ],
    )
    model = learn_profiles(docs, size=20, max_languages=2)
    assert model.languages == ["label 200", "label 400"] and len(model.grams) == 40


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(30)]
    labels = ["ka" if is_held_out else "or" for is_held_out in held_out]
    corpus = write_corpus(
        tmp_path,
        [
            make_document(doc_id, generate_text(40, doc_id, lang), lang)
            for doc_id, lang in enumerate(labels)
        ],
    )
    predictions = collect_sorted(
        queries.language_id(spark, corpus), "doc_id", "held_out", "lang_pred"
    )
    assert predictions == [
        (doc_id, is_held_out, "or") for doc_id, is_held_out in enumerate(held_out)
    ]


def test_scores_every_row_and_meets_held_out_accuracy_threshold(spark, corpus_dir):
    docs = queries.read_documents(spark, corpus_dir)
    predictions_df = queries.language_id(spark, corpus_dir)
    assert collect_sorted(
        predictions_df.filter("score BETWEEN 0 AND 1"), "doc_id"
    ) == collect_sorted(docs, "doc_id")
    held_out_df = predictions_df.filter("held_out AND lang_pred != 'und'").join(
        docs, "doc_id"
    )
    accuracy = held_out_df.agg(
        avg((col("lang") == col("lang_pred")).cast("int"))
    ).first()[0]
    assert accuracy is None or accuracy >= 0.98

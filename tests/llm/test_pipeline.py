"""End-to-end tests for the corpus pipeline stages."""

import pytest
import tokenizers

import corpus_pipeline
from termbook.llm.support.frames import store
from tests.llm.support import (
    make_document,
    create_documents_df,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted

# A fake credential for testing.
FAKE_SECRET = 'db_pwd = "made-up-15"'


@pytest.fixture(scope="module")
def rows():
    clean_rows = [
        make_document(doc_id, generate_text(120, doc_id), source=f"source {doc_id % 3}")
        for doc_id in range(60)
    ]
    dirty_texts = [
        clean_rows[0][1],
        replace_random_words(clean_rows[1][1], 1, 1),
        "1234 5678",
        "文字 " * 50,
        f"{generate_text(50, 'leak')} {FAKE_SECRET}",
    ]
    return [
        *clean_rows,
        *(
            make_document(doc_id, text, None, "source 0")
            for doc_id, text in enumerate(dirty_texts, 100)
        ),
    ]


def test_each_stage_processes_previous_stage_output(spark, tokenizer_path, rows):
    docs, outputs = (
        with_conflicting_columns(
            create_documents_df(spark, rows + make_edge_case_documents()),
            "score",
            "size",
            "spans",
            "node",
        ),
        {},
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = outputs[name] = store(stage(spark, docs, "unused"), name)
    filtered, deduplicated, redacted, mixed = (
        collect_sorted(outputs[name], "doc_id", "text") for name in list(outputs)[:4]
    )

    assert {row[0] for row in rows + make_edge_case_documents()} - dict(
        filtered
    ).keys() >= {102, 103, 900, 901, 902}
    assert dict(filtered).keys() >= {
        *range(60),
        100,
        101,
        104,
        903,
        904,
        905,
        906,
        None,
    }
    assert (
        dict(filtered).keys() - dict(deduplicated).keys() == {100, 101}
        and len(deduplicated) == len(filtered) - 3
    )
    assert redacted == [
        (doc_id, text.replace("made-up-15", "[SECRET]"))
        for doc_id, text in deduplicated
    ]
    assert set(mixed) <= set(redacted) and mixed.count(redacted[0]) == 3

    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    encoded = sorted(row.token_ids for row in docs.filter("round_trips").collect())
    assert encoded == sorted(reference_tokenizer.encode(text).ids for _, text in mixed)


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = create_documents_df(
        spark,
        [
            make_document(1, "Some words", None),
            make_document(2, "1234", None),
            make_document(3, None, None),
        ],
    )
    assert collect_sorted(
        corpus_pipeline.keep_known_languages(spark, docs, "unused"), "doc_id"
    ) == [(1,)]


def test_empty_corpus_produces_no_tokens(spark, tokenizer_path, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0

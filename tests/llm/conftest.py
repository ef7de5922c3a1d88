"""Shared fixtures for the tokenizer file and test corpora."""

import os
from pathlib import Path

import pytest

from termbook.llm.queries import TOKENIZER_FILE
from tests.llm.support import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder of the tokenizer files")
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)

"""Tests that tasks retried after a partial failure produce the same results and files as a clean run."""

import tempfile
from contextlib import contextmanager
from itertools import islice
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from termbook.llm import queries
from tests.llm.support import (
    make_document,
    replace_random_words,
    generate_text,
    write_corpus,
)
from tests.support.compare import collect_sorted


@contextmanager
def dying_tasks(traces):
    """Fail each mapInArrow task's first attempt after one output batch, and assert that at least one task failed."""
    original_map_in_arrow = DataFrame.mapInArrow

    def failing_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            if TaskContext.get().attemptNumber() == 0:
                yield from islice(func(batches), 1)
                tempfile.mkdtemp(dir=traces)
                raise RuntimeError("ended by the test")
            yield from func(batches)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    traces.mkdir()
    with patch.object(DataFrame, "mapInArrow", failing_map_in_arrow):
        yield
    assert any(traces.iterdir())


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rows = [
        make_document(
            doc_id,
            replace_random_words(generate_text(200, doc_id % 20), doc_id % 2, doc_id),
        )
        for doc_id in range(60)
    ]
    return write_corpus(tmp_path_factory.mktemp("copies"), rows)


@pytest.mark.parametrize(
    "report", [queries.near_duplicates, queries.repeated_spans, queries.language_id]
)
def test_task_retries_do_not_change_report_results(spark, corpus, tmp_path, report):
    with dying_tasks(tmp_path / "traces"):
        retried_rows = collect_sorted(report(spark, corpus))
    assert retried_rows == collect_sorted(report(spark, corpus))


def test_partial_shard_is_fully_rewritten_on_retry(
    spark, tokenizer_path, corpus, tmp_path
):
    def write_and_read_shards(output_dir):
        index = (
            queries.training_shards(spark, corpus, str(output_dir))
            .orderBy("slot")
            .collect()
        )
        return index, {
            shard.name: shard.read_bytes() for shard in output_dir.glob("shard-*")
        }

    with dying_tasks(tmp_path / "traces"):
        index, shards = write_and_read_shards(tmp_path / "retried")
    assert shards and (index, shards) == write_and_read_shards(tmp_path / "unbroken")

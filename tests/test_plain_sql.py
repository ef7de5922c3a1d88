"""Tests that each query with a reference SQL file matches the result of that SQL in DuckDB."""

from functools import partial

import pytest

from termbook.catalog import QUERIES, load_reference_sql
from termbook.cluster.parallel import run_concurrently
from tests.support.compare import assert_matches_sql

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_reference_sql(query)
]


def check(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), load_reference_sql(query), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_sample_edge_case_and_empty_tables(
    spark, sample, awkward, empty, name
):
    run_concurrently(
        spark,
        *(
            partial(check, spark, QUERIES[name], data_dir)
            for data_dir in (sample, awkward, empty)
        )
    )

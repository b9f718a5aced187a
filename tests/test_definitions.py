"""Tests that each query with a SQL definition returns the same rows as that definition run on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom import catalog, definitions
from tests.support import assert_same_rows, run_sql_definition

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in definitions.names()]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Return a result future for each query. Planning dominates the runtime of small queries, so they run concurrently."""

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(3) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        return {
            name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
                run_query, name
            )
            for name in QUERIES_WITH_SQL
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql_definition(data_dir, name))


def test_no_unused_sql_definitions():
    statements = "".join(definitions.build_statement(name) for name in QUERIES_WITH_SQL)
    assert [
        name for name in definitions.names() if f"{name} AS (" not in statements
    ] == []

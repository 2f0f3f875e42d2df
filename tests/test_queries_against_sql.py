"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from lexitally.queries.catalog import all_queries, get_reference_sql
from lexitally.sources.tables import SCHEMAS
from tests.data_cases import DATA_CASES, open_case
from tests.helpers import assert_rows

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module", params=DATA_CASES)
def finished_runs(request, spark):
    """Return the data directory and a completed future for each selected query.

    Queries run concurrently because a single query leaves most cores idle.
    """
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with open_case(request) as data_dir, ThreadPoolExecutor(
        MAX_CONCURRENT_QUERIES
    ) as pool:

        def run_query(name):
            return QUERIES_WITH_SQL[name](spark, data_dir).toArrow()

        return data_dir, {
            name: pool.submit(run_query, name) for name in sorted(selected_names)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(finished_runs, name):
    data_dir, futures = finished_runs
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        cursor = conn.execute(get_reference_sql(QUERIES_WITH_SQL[name]))
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    result = futures[name].result()
    assert result.column_names == columns
    assert_rows(result, expected)

"""Check that every query with a SQL equivalent matches DuckDB on typical data, very dirty data and empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from masterlake.queries.catalog import get_all_queries
from masterlake.queries.statements import load_sql_statements
from tests.helpers import assert_same_rows, connect_duckdb

STATEMENTS = load_sql_statements()
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


@pytest.fixture(scope="module")
def cases(request, spark, strained, odd_dir, empty_dir):
    usual_case = (
        {"usual": (spark, request.getfixturevalue("usual_dir"))}
        if "TEST_DATA_DIR" in os.environ
        else {}
    )
    return usual_case | {"odd": (strained, odd_dir), "empty": (spark, empty_dir)}


@pytest.fixture(scope="module")
def results(request, cases):
    """Yield futures for the selected queries. They run concurrently because a single query leaves most cores idle."""

    def run_query(case, name):
        result_df = get_all_queries()[name](*cases[case])
        return result_df.dtypes, result_df.collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_params = [params for params in selected_params if params["case"] in cases]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (params["case"], params["name"]): pool.submit(run_query, **params)
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("case", ["usual", "odd", "empty"])
def test_query_matches_sql(request, results, case, name):
    data_dir = request.getfixturevalue(f"{case}_dir")
    dtypes, rows = results[case, name].result()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(STATEMENTS[name])
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(rows, expected.fetchall())
    assert rows or case == "empty"

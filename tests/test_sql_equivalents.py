"""Check that every query with a SQL equivalent matches DuckDB on the sample tables and on a randomly generated map."""

import pyarrow as pa
import pytest

from calmroads.queries.sql import load_statements
from tests.comparing import assert_same_rows, connect_duckdb
from tests.tangled_map import RandomMapGenerator

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    random_map_dir = str(tmp_path_factory.mktemp("tangled"))
    RandomMapGenerator(seed=1).write(random_map_dir)
    return {"sample": data_dir, "tangled": random_map_dir}


@pytest.fixture(scope="module")
def results(request, start_query, folders):
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return {
        (case["tables"], case["name"]): start_query(
            case["name"], folders[case["tables"]]
        )
        for case in cases
    }


@pytest.mark.parametrize("tables", ["sample", "tangled"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_equivalent(results, folders, tables, name):
    expected = pa.table(connect_duckdb(folders[tables]).sql(STATEMENTS[name]))
    assert expected.num_rows > 0
    assert_same_rows(results[tables, name].result(), expected)

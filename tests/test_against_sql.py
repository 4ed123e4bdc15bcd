"""Every query with a DuckDB statement of its result, compared on stored tables."""

import pytest

from frames import compare, duckdb_rows
from skyledger.plans import entrypoints
from skyledger.sql_statements import result_statements

STATEMENTS = result_statements()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_its_statement(spark, data_dir, folder_name, name):
    folder = f"{data_dir}/{folder_name}"
    result = getattr(entrypoints, name)(spark, folder)
    columns, expected = duckdb_rows(folder, STATEMENTS[name])
    assert result.columns == columns
    problems = compare([tuple(r) for r in result.collect()], expected)
    assert not problems, "\n".join(problems)

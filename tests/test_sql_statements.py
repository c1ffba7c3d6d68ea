"""Each job with an SQL statement of its result returns exactly what DuckDB computes from it."""

import pytest

from testsupport import data_root, duckdb_rows, rows_multiset
from shardloom import jobs
from shardloom.sql import job_statements

STATEMENTS = job_statements()


def _folders():
    names = ["sf0.01"]
    if (data_root() / "odd").exists():
        names.append("odd")
    return names


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_its_sql_statement(spark, name, folder):
    data_dir = str(data_root() / folder)
    got = rows_multiset(getattr(jobs, name)(spark, data_dir).collect())
    want = rows_multiset(duckdb_rows(STATEMENTS[name], data_dir))
    assert got == want

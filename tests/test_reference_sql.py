"""Every exact query returns the same rows as its DuckDB reference statement."""

import os

import pytest

from shop_tables import data_dir, duckdb_views, sorted_rows
from emporium import queries
from emporium.operators.sql import reference_names, reference_sql

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections():
    cons = {}
    for f in FOLDERS:
        if os.path.isdir(data_dir(f)):
            cons[f] = duckdb_views(data_dir(f))
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_names())
def test_query_matches_reference(spark, connections, folder, name):
    if folder not in connections:
        pytest.skip(f"{folder} tables not present")
    df = getattr(queries, name)(spark, data_dir(folder))
    result = connections[folder].execute(reference_sql(name))
    assert [c[0] for c in result.description] == df.columns
    assert sorted_rows(df.collect()) == sorted_rows(result.fetchall())

"""Every report with a fixed result against its DuckDB statement, on two table sets."""

from __future__ import annotations

import os

import pytest

from channelscope import jobs
from channelscope.plans.expected import expected_names, expected_sql
from tests.compare import diff, duck_connection

# Reports whose jobs live outside the library (their input is a file feed).
BATCH_NAMES = [n for n in expected_names() if hasattr(jobs, n)]
TABLE_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: duck_connection(f"{data_root}/{s}") for s in TABLE_SETS if os.path.isdir(f"{data_root}/{s}")}


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("name", BATCH_NAMES)
def test_report_matches_sql(spark, data_root, connections, tables, name):
    if tables not in connections:
        pytest.skip(f"no {tables} tables")
    df = getattr(jobs, name)(spark, f"{data_root}/{tables}")
    problem = diff(df, connections[tables], expected_sql(name))
    assert problem is None, problem

"""Tests that every query with a reference SQL statement matches DuckDB's result for that statement."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from holdfast.queries import all_queries, zones
from tests.comparing import assert_matches_sql

QUERY_MODULES = {
    name: inspect.getmodule(query) for name, query in all_queries().items()
}
SQL_STATEMENTS = {
    name: getattr(module, f"{name.upper()}_SQL", None)
    for name, module in QUERY_MODULES.items()
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently because each small job leaves most cores idle."""

    def compare(name: str, data_dir: Path) -> None:
        assert_matches_sql(
            getattr(QUERY_MODULES[name], name)(spark, str(data_dir)),
            SQL_STATEMENTS[name],
            data_dir,
        )

    futures = {}
    # The zone queries publish to the same catalog tables, so they must run serially.
    with ThreadPoolExecutor(4) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        for params in (
            item.callspec.params
            for item in request.session.items
            if item.module is request.module
        ):
            name, tables = params["name"], params["tables"]
            pool = serial_pool if QUERY_MODULES[name] is zones else parallel_pool
            futures[name, tables] = pool.submit(
                compare, name, request.getfixturevalue(tables)
            )
        yield futures


@pytest.mark.parametrize("tables", ["supplied_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize(
    "name", [name for name, statement in SQL_STATEMENTS.items() if statement]
)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()

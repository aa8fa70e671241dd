"""Compare each query with its DuckDB reference SQL on sample, edge-case and empty tables."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from inspect import getmembers, isfunction
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, get_physical_plan

PACKAGES = ["feeds", "plans", "pos", "shop", "streaming", "text", "transfer"]

# These are checked against brute-force results in their own packages' tests instead.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_orders",
    "customer_partition_sizes",
    "feed_delivery_quality",
}


def get_queries_with_sql() -> list:
    cases = []
    for package in PACKAGES:
        queries_module = import_module(f"tillhouse.{package}.queries")
        sql_module = import_module(f"tillhouse.{package}.duckdb_sql")
        for name, query in getmembers(queries_module, isfunction):
            if (
                query.__module__ == queries_module.__name__
                and name[0] != "_"
                and name not in QUERIES_WITHOUT_SQL
            ):
                sql = getattr(sql_module, name.upper())
                cases.append(pytest.param(query, sql, id=f"{package}.{name}"))
    return cases


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward_dir).iterdir():
        pq.write_table(
            pq.read_table(table_path).slice(0, 0), output_dir / table_path.name
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[str, Future]]:
    """Submit the comparison for each selected test to a thread pool.

    Running them sequentially would leave most cores idle.
    """
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(query, sql, tables):
        result_df = query(spark.newSession(), data_dirs[tables])
        assert_matches_sql(result_df, sql, data_dirs[tables])
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", get_physical_plan(result_df)
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            test.name: pool.submit(compare, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(("query", "sql"), get_queries_with_sql())
def test_query_matches_reference_sql(request, comparisons, query, sql, tables):
    comparisons[request.node.name].result()

"""Tests that every query with an SQL equivalent returns the same result as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module
from importlib.util import find_spec

import pytest

from campaignmart.plans.cycle import weekly_cycle
from campaignmart.plans.sql import WEEKLY_CYCLE
from tests.support.results import assert_results_equal, physical_plan, run_sql
from tests.support.settings import large_table_paths, recorded_writes

SUBJECTS = ("tiers", "enrichment", "sampling", "consent", "responses", "reports")
PACKAGES = [
    *(f"campaignmart.plans.{subject}" for subject in SUBJECTS),
    "campaignmart.streaming",
]


def iter_queries_with_sql():
    """Yield each query with its reference SQL, looked up by the uppercased query name."""
    yield weekly_cycle, WEEKLY_CYCLE
    for package in PACKAGES:
        statements = vars(import_module(f"{package}.sql"))
        for module in filter(find_spec, [f"{package}.queries", f"{package}.steps"]):
            for name, query in vars(import_module(module)).items():
                if (
                    getattr(query, "__module__", None) == module
                    and name.upper() in statements
                ):
                    yield query, statements[name.upper()]


SQL_BY_QUERY = dict(iter_queries_with_sql())
COSTLY_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def runs(request, spark):
    """Run the selected queries against one warehouse, capturing their results, query plans and write plans.

    The edge-case warehouse uses the large-table code paths. Queries run concurrently because small jobs leave most
    cores idle.
    """
    warehouse_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    queries = [
        params["query"]
        for params in selected_params
        if params["runs"] == request.param and "query" in params
    ]

    def run_query(query):
        result_df = query(spark, warehouse_dir)
        return physical_plan(result_df), result_df.toArrow()

    config_context = (
        large_table_paths(spark) if request.param == "awkward_dir" else nullcontext()
    )
    with config_context, recorded_writes() as write_plans, ThreadPoolExecutor(
        6
    ) as pool:
        return (
            warehouse_dir,
            {query: pool.submit(run_query, query) for query in queries},
            write_plans,
        )


@parametrize_queries
def test_query_matches_reference_sql_without_cross_joins_or_python_udfs(
    runs, empty_dir, query
):
    warehouse_dir, futures, _ = runs
    plan, result = futures[query].result()
    assert_results_equal(result, run_sql(warehouse_dir, SQL_BY_QUERY[query]))
    assert result.num_rows or warehouse_dir == empty_dir
    assert not [node for node in COSTLY_NODES if node in plan]


def test_write_plans_have_no_cross_joins_or_python_udfs(runs):
    *_, write_plans = runs
    assert not [
        (path, node)
        for path, plan in write_plans.items()
        for node in COSTLY_NODES
        if node in plan
    ]

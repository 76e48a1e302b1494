"""Tests for every catalog query on generated, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from tests.building import write_export
from tests.comparing import (
    assert_matches_sql,
    assert_tables_equal,
    get_data_dir,
    run_sql,
)
from tests.odd_shop import make_edge_case_rows
from tests.watching import written_plans
from tillback.queries.catalog import all_queries, get_query_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]

# Plan nodes that indicate Python UDFs, Cartesian products or nested loop joins.
SLOW_PLAN_NODES = ("Python", "Pandas", "CartesianProduct", "NestedLoopJoin")


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        "generated": get_data_dir("sf0.01"),
        "awkward": write_export(
            tmp_path_factory.mktemp("awkward"), make_edge_case_rows()
        ),
        "empty": write_export(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected query and dataset. Queries run concurrently to save time.

    On teardown, check the plans of all intermediate writes for slow nodes.
    """

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.toArrow()

    cases = [item for item in request.session.items if "results" in item.fixturenames]
    pool = ThreadPoolExecutor(6)
    with written_plans() as plans:
        yield {
            (name, label): pool.submit(run_query, name, folders[label])
            for name, label in (
                itemgetter("name", "label")(case.callspec.params) for case in cases
            )
        }
        pool.shutdown(cancel_futures=True)
    assert not [plan for plan in plans if any(node in plan for node in SLOW_PLAN_NODES)]


@pytest.mark.parametrize("label", ["generated", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, label):
    result_df, arrow_table = results[name, label].result()
    assert_tables_equal(
        arrow_table, run_sql(get_query_sql(QUERIES[name]), folders[label])
    )
    assert arrow_table.num_rows or label == "empty"
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in SLOW_PLAN_NODES if node in plan]


@pytest.mark.parametrize("label", ["awkward", "empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_reference_sql_returns_no_nulls(results, name, label):
    _, arrow_table = results[name, label].result()
    assert arrow_table.to_pandas().notna().all(axis=None)
    assert bool(arrow_table.num_rows) == (label == "awkward")


@pytest.mark.parametrize(
    "name",
    ["order_attribution", "message_fatigue", "redemption_cohorts", "send_log_audit"],
)
def test_hot_key_handling_matches_reference_sql(spark, folders, name, monkeypatch):
    monkeypatch.setattr("tillback.operators.timeline.WINDOW_LIMIT", 4)
    data_dir = folders["awkward"]
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_query_sql(QUERIES[name]), data_dir
    )

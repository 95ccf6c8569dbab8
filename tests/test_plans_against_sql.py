"""Every plan that has a DuckDB reference query must return exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from edgetally.plans.catalog import all_plans
from edgetally.plans.duckdb_sql import has_statement, statement
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_rows_equal, run_duckdb, settings

PLANS = all_plans()
PLANS_WITH_SQL = [name for name in PLANS if has_statement(name)]


@pytest.fixture(scope="module")
def tables(data_dir, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    write_edge_case_tables(data_dir, tables_dir)
    return tables_dir


@pytest.fixture(scope="module")
def results(spark, tables, request):
    """Run the selected plans concurrently, since one plan on small tables leaves most cores idle."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    plan_names = [test.callspec.params["name"] for test in module_tests]

    def run_plan(name):
        return PLANS[name](spark, tables).toArrow()

    non_utc_conf = {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    with settings(spark, non_utc_conf), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_plan, name) for name in plan_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(tables, results, name):
    expected = run_duckdb(tables, statement(name))
    assert expected.num_rows > 0
    assert_rows_equal(results[name].result(), expected)

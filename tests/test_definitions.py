"""Check that reports with a SQL definition match it on typical, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shopwarden.cli import discover_reports
from shopwarden.definitions import SQL_FILES, load_sql
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, run_sql, settings

REPORTS = {
    name: report for name, report in discover_reports().items() if name in SQL_FILES
}


@pytest.fixture(scope="module")
def results(spark, shop, awkward_shop, request):
    """Compute the selected reports concurrently, since a single report leaves most cores idle."""
    tests = [test for test in request.session.items if test.module is request.module]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    conf_overrides = LARGE_DATA_SETTINGS if shop == awkward_shop else {}
    with settings(spark, conf_overrides), ThreadPoolExecutor(4) as pool:
        return {
            n: pool.submit(lambda n=n: REPORTS[n](spark, shop).toArrow()) for n in names
        }


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_definition(name, shop, results):
    assert_same_rows(results[name].result(), run_sql(load_sql(name), shop))

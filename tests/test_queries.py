"""Test every catalog query on three datasets against its reference SQL, brute-force implementation or property checks."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.queries.catalog import QUERIES
from tests import brute_force, properties
from tests.comparing import assert_matches_sql, assert_dataframe_rows, collect_rows


def check(spark, name, data_dir):
    result_df = QUERIES[name].run(spark, data_dir)
    if QUERIES[name].sql:
        assert_matches_sql(result_df, QUERIES[name].sql, data_dir)
    elif hasattr(brute_force, name):
        assert_dataframe_rows(result_df, getattr(brute_force, name)(data_dir))
    else:
        getattr(properties, name)(collect_rows(result_df), data_dir)


@pytest.fixture(scope="module")
def checks(request, spark):
    """Yield futures for the selected checks, run concurrently because small Spark jobs spend most of their time waiting."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    cases = [(params["name"], params["folder"]) for params in selected_params]
    data_dirs = {
        folder: request.getfixturevalue(f"{folder}_dir") for _, folder in cases
    }
    pool = ThreadPoolExecutor(5)
    yield {
        (name, folder): pool.submit(check, spark, name, data_dirs[folder])
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, folder):
    checks[name, folder].result()

"""Compare each built-in query with its reference SQL on the sample, edge-case and empty datasets."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_rows_equal, run_duckdb_query
from threadpulse import plans


def discover_queries_with_sql():
    for info in pkgutil.iter_modules(plans.__path__, "threadpulse.plans."):
        if not info.name.endswith("_sql"):
            statements = vars(importlib.import_module(f"{info.name}_sql"))
            for name, query in inspect.getmembers(
                importlib.import_module(info.name), inspect.isfunction
            ):
                if f"{name.upper()}_SQL" in statements:
                    yield pytest.param(
                        query, statements[f"{name.upper()}_SQL"], id=name
                    )


@pytest.fixture(scope="module")
def folders(sample_folder, odd_folder, empty_folder):
    return {"sample": sample_folder, "odd": odd_folder, "empty": empty_folder}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Run the selected cases concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(query, dataset):
        return query(spark, folders[dataset]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["query"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(8)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(results, folders, query, sql, tables):
    expected = run_duckdb_query(folders[tables], sql)
    actual = results[query, tables].result()
    assert actual.column_names == expected.column_names
    assert expected.num_rows or tables == "empty"
    assert_rows_equal(actual, expected)

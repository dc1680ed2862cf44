"""Check that every query with a plain SQL equivalent returns the same rows as that SQL."""

from importlib import import_module

import pytest

from tests.support import (
    assert_same_rows,
    data_dir,
    get_type_families,
    precompute_fixture,
    run_sql,
)

PACKAGES = ("plans", "streaming", "academy", "calls", "quality", "reports", "extracts")


def _queries_with_sql():
    for package in PACKAGES:
        queries = vars(import_module(f"dialmart.{package}.queries"))
        for name, sql in vars(import_module(f"dialmart.{package}.sql")).items():
            query = queries.get(name.lower())
            if (
                name.isupper()
                and getattr(query, "__module__", None) == queries["__name__"]
            ):
                yield pytest.param(query, sql, id=query.__name__)


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir):
    return {"sample": data_dir("sf0.001"), "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def query_results(request, spark, folders):
    def run_query(query, dataset):
        return query(spark, folders[dataset]).toArrow()

    yield from precompute_fixture(request, "query_results", run_query, "query", "data")


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(query_results, folders, query, sql, data):
    actual = query_results[query, data].result()
    expected = run_sql(sql, folders[data])
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert get_type_families(actual) == get_type_families(expected)

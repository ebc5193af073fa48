"""Test catalogue queries against reference SQL on sample and edge-case data, and on empty input."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from adtally.plans.catalogue import all_queries
from tests.support.tables import to_multiset, connect_duckdb, write_tables

QUERIES = all_queries()
HAS_SAMPLES = "TEST_DATA_DIR" in os.environ
SAMPLE = pytest.param(
    "sample", marks=pytest.mark.skipif(not HAS_SAMPLES, reason="no samples")
)

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "VARCHAR": "string",
}


def read_query_sql(name):
    """Return the query's reference SQL from its sibling `_sql` module, or None if it has none."""
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def folders(awkward_dir, tmp_path_factory):
    data_dirs = {
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
    return data_dirs | (
        {"sample": f"{os.environ['TEST_DATA_DIR']}/sf0.001"} if HAS_SAMPLES else {}
    )


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each selected test case to a future of its dtypes and rows.

    The queries run concurrently because small queries spend most of their time waiting.
    """

    def run_query(name, tables):
        df = QUERIES[name](spark.newSession(), folders[tables])
        return df.dtypes, df.collect()

    # Initialize foreachBatch up front: PySpark's setup on first use is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    selected = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases if case[1] in folders}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", [SAMPLE, "awkward"])
@pytest.mark.parametrize("name", [name for name in QUERIES if read_query_sql(name)])
def test_query_matches_reference_sql(results, folders, name, tables):
    dtypes, rows = results[name, tables].result()
    conn = connect_duckdb(folders[tables])
    expected = conn.sql(read_query_sql(name))
    expected_types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    assert dtypes == list(zip(expected.columns, expected_types))
    assert to_multiset(rows) == to_multiset(expected.fetchall())
    assert rows or tables == "sample", "the awkward tables should give every query work"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(results, name, tables):
    _, rows = results[name, tables].result()
    assert rows == []


def test_readme_lists_every_query(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text()
    assert set(QUERIES) <= set(re.findall(r"`(\w+)`", readme))

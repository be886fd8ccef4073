"""Test each named query against its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from gridtally.audits import history
from gridtally.operators import relational
from gridtally.plans.warehouse import Warehouse
from gridtally.queries.catalog import catalog
from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_matches_sql, get_file_mtimes, make_df, write_dataset

QUERIES = catalog()
WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
WITHOUT_SQL = [name for name, query in QUERIES.items() if not query.sql]


@pytest.fixture(scope="module")
def sample(datasets):
    return datasets / "sf0.001"


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def comparisons(spark, request, sample, awkward, empty):
    """Return a future per selected comparison. Queries this small are latency-bound, so they run concurrently."""
    dataset_dirs = {"sample": sample, "awkward": awkward, "empty": empty}

    def compare_with_sql(name, dataset):
        mtimes_before = get_file_mtimes(dataset_dirs[dataset])
        result = QUERIES[name].run(spark.newSession(), str(dataset_dirs[dataset]))
        assert_matches_sql(result, QUERIES[name].sql, dataset_dirs[dataset])
        assert get_file_mtimes(dataset_dirs[dataset]) == mtimes_before

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            item: pool.submit(compare_with_sql, **item.callspec.params)
            for item in selected_tests
        }


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(comparisons, request, name, dataset):
    comparisons[request.node].result()


@pytest.mark.parametrize(
    "name", ["monthly_change", "fuel_mix_share", "rollup_overcount"]
)
def test_large_table_plans_match_reference_sql(spark, awkward, monkeypatch, name):
    monkeypatch.setattr(relational, "HARMLESS_INPUT_BYTES", 0)
    assert_matches_sql(
        QUERIES[name].run(spark, str(awkward)), QUERIES[name].sql, awkward
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_estimates_and_models_handle_edge_case_and_empty_tables(
    spark, awkward, empty, name
):
    edge_case_result = QUERIES[name].run(spark, str(awkward)).toArrow()
    empty_result = QUERIES[name].run(spark, str(empty)).toArrow()
    assert empty_result.schema.types == edge_case_result.schema.types
    grand_total = [
        {"month": None, "fact_rows": 0, "distinct_series": 0, "distinct_keys": 0}
    ]
    assert empty_result.to_pylist() == (
        grand_total if name == "approx_distinct_keys" else []
    )


@pytest.mark.parametrize("name", ["revision_history", "label_history"])
def test_histories_match_reference_sql_when_loads_span_multiple_tasks(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(history, "LOADS_PER_TASK", 1)
    assert_matches_sql(
        QUERIES[name].run(spark, str(awkward)), QUERIES[name].sql, awkward
    )


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert re.findall(
        r"(?m)^\| `(\w+)` \|", readme.partition("## Named queries")[2]
    ) == list(QUERIES)


@pytest.mark.parametrize("rows", [slice(0), slice(None)], ids=["empty", "filled"])
def test_warehouse_can_be_queried_as_dataset(spark, tmp_path, rows):
    tables = {
        name: generate_edge_case_tables()[name][rows]
        for name in ("raw_documents", "generation_facts")
    }
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for table, (name, values) in zip((warehouse.raw, warehouse.facts), tables.items()):
        table.append(make_df(spark, values, name))
    for name in ("refresh_tables", "stream_monthly_rollup"):
        assert_matches_sql(
            QUERIES[name].run(spark, warehouse.root),
            QUERIES[name].sql,
            write_dataset(tmp_path, tables),
        )

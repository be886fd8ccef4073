from collections import Counter
from datetime import date
from types import SimpleNamespace
from urllib.parse import parse_qsl, urlsplit

import pytest

from gridtally import cli
from gridtally.plans.export import MonthlyExport
from gridtally.plans.warehouse import Warehouse
from gridtally.queries.catalog import catalog
from gridtally.sources.http import Endpoint
from tests.support import (
    LOADED_AT,
    count_row_occurrences,
    make_envelope,
    fact,
    make_df,
    record,
    write_dataset,
)


@pytest.fixture
def serve(monkeypatch):
    """Return a helper that patches the CLI to use a stub HTTP transport."""

    def patch_transport(transport):
        class StubEndpoint(Endpoint):
            def __new__(cls, url, key_variable, _rate):
                return Endpoint(url, key_variable, 1000, transport=transport)

        monkeypatch.setattr(cli, "Endpoint", StubEndpoint)

    return patch_transport


@pytest.fixture
def options(tmp_path):
    stage = ["--stage", str(tmp_path / "stage")]
    extract = [
        "extract",
        *stage,
        "--log",
        str(tmp_path / "log"),
        "--url",
        "https://feed.invalid",
        "--key-variable=",
    ]
    return SimpleNamespace(
        stage=stage,
        extract=extract,
        warehouse=["--warehouse", str(tmp_path / "warehouse")],
    )


def test_daily_pipeline_from_extract_to_archive(
    spark, tmp_path, serve, options, capsys
):
    page = make_envelope(record()).encode()

    def reject_first_california_attempt(url, headers, timeout):
        return (
            (403, b"")
            if url.endswith("=CA") and headers["X-Request-Id"].endswith("_1")
            else (200, page)
        )

    serve(reject_first_california_attempt)
    stage = options.stage
    warehouse = options.warehouse
    extract = options.extract

    assert cli.main([*extract, "--respondents", "NY", "CA"]) == 1
    assert "client_error" in capsys.readouterr().out
    assert cli.main([*extract, "--resume"]) == 0
    assert cli.main(["list", *stage]) == 0
    assert "_CA_0.json" in capsys.readouterr().out
    assert cli.main(["daily", *stage, *warehouse]) == 0
    assert cli.main(["refresh", "--strict", *warehouse]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "All tables updated",
        "Nothing to refresh",
    ]
    assert cli.main(["archive", *stage, "--archive", str(tmp_path / "archive")]) == 0
    assert spark.read.parquet(str(tmp_path / "archive")).count() == 2


def test_imported_history_is_audited_backfilled_queried_and_exported(
    spark, tmp_path, serve, options
):
    page = make_envelope(record("DAY", value="10"))
    serve(
        lambda url, *_: (
            200,
            page.replace("DAY", dict(parse_qsl(urlsplit(url).query))["start"]).encode(),
        )
    )
    write_dataset(
        tmp_path,
        {"generation_facts": [fact(date(2024, 1, day), amount=1) for day in (1, 3)]},
    )
    warehouse_dir = options.warehouse[1]

    def run_and_read_output(output_name, *args):
        assert cli.main([*args, "--output", str(tmp_path / output_name)]) == 0
        return spark.read.parquet(str(tmp_path / output_name))

    assert (
        cli.main(
            ["import", *options.warehouse, str(tmp_path / "generation_facts.parquet")]
        )
        == 0
    )
    gap_query_args = ["query", "missing_day_gaps", "--data-dir", warehouse_dir]
    assert count_row_occurrences(
        run_and_read_output("before", *gap_query_args), "gap_start"
    ) == Counter([date(2024, 1, 2)])

    assert cli.main([*options.extract, "--missed-in", warehouse_dir]) == 0
    assert cli.main(["daily", *options.stage, *options.warehouse]) == 0
    assert run_and_read_output("after", *gap_query_args).isEmpty()

    statement = """SELECT (SELECT max(json_data:response.total::int) FROM raw_documents) AS total, amount_generated
                   FROM monthly_rollup"""
    assert count_row_occurrences(
        run_and_read_output("sql", "sql", *options.warehouse, statement)
    ) == Counter([(1, 12)])
    assert (
        cli.main(["export", *options.warehouse, "--to", str(tmp_path / "export")]) == 0
    )
    assert count_row_occurrences(
        MonthlyExport(spark, str(tmp_path / "export")).manifest(), "fact_rows"
    ) == Counter([3])


def test_replays_rejected_load(spark, options):
    warehouse = Warehouse(spark, options.warehouse[1])
    raw = {
        "file_name": "a.json",
        "json_data": make_envelope(record(), record(value="n/a")),
        "loaded_at": LOADED_AT,
    }
    warehouse.raw.append(make_df(spark, [raw], "raw_documents"))

    assert cli.main(["refresh", "--strict", *options.warehouse]) == 0
    assert warehouse.rollup.read().isEmpty()
    assert cli.main(["replay", *options.warehouse, LOADED_AT.isoformat()]) == 0
    assert count_row_occurrences(
        warehouse.rollup.read(), "amount_generated"
    ) == Counter([100])


def test_extra_field_and_file_lineage_flags_add_columns(spark, tmp_path, options):
    (tmp_path / "stage").mkdir()
    (tmp_path / "stage" / "a.json").write_text(
        make_envelope(record() | {"data-quality": "metered"})
    )
    warehouse_args = [
        *options.warehouse,
        "--extra-field",
        "data-quality",
        "--file-lineage",
    ]
    output = str(tmp_path / "result")

    assert cli.main(["daily", *options.stage, *warehouse_args]) == 0
    assert (
        cli.main(
            [
                "sql",
                *warehouse_args,
                "SELECT data_quality, file_name FROM generation_facts",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert count_row_occurrences(spark.read.parquet(output)) == Counter(
        [("metered", "a.json")]
    )


def test_runs_query_by_name(spark, datasets, tmp_path):
    output = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "query",
                "filter_facet",
                "--data-dir",
                str(datasets / "sf0.001"),
                "--output",
                output,
            ]
        )
        == 0
    )
    assert set(count_row_occurrences(spark.read.parquet(output), "respondent")) == {
        "NY"
    }


def test_all_queries_are_listed(capsys):
    assert cli.main(["queries"]) == 0
    assert Counter(
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    ) == Counter(list(catalog()))

"""Tests for the file and partition layout of imported historical data."""

from datetime import date

import pytest

from gridtally.plans.warehouse import Warehouse
from gridtally.session import READ_BATCH_ROWS
from gridtally.sinks.table import TimePartitioning, Table
from tests.support import count_row_occurrences, fact, write_dataset


@pytest.mark.parametrize(
    ("rows", "files"), [(100_000, 2), (100, 1)], ids=["full files", "small files"]
)
def test_import_shuffles_only_to_avoid_small_files(
    spark, tmp_path, setting, rows, files
):
    setting("spark.sql.files.openCostInBytes", "4m")
    history_df = spark.range(rows, numPartitions=2).selectExpr(
        "date'2024-01-05' day", "id"
    )
    history_df.write.parquet(str(tmp_path / "history"))
    table = Table(
        spark, str(tmp_path / "table"), "day date, id bigint", TimePartitioning("day")
    )
    table.append_files([str(tmp_path / "history")])
    assert len(table.read().inputFiles()) == files
    assert table.read().selectExpr("count(*)", "sum(id)").first() == (
        rows,
        sum(range(rows)),
    )


@pytest.mark.parametrize(
    ("usual", "for_facts"),
    [("128", "4096"), ("50", "50")],
    ids=["default", "own batch size"],
)
def test_import_skips_sort_and_uses_fact_read_batch_size(
    spark, tmp_path, monkeypatch, setting, usual, for_facts
):
    original_write = Table._write
    observed_settings = []

    def spy_write(table, df, folder):
        sorts_before_write = (
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
        )
        observed_settings.append(
            (spark.conf.get(READ_BATCH_ROWS), bool(table.spans) and sorts_before_write)
        )
        return original_write(table, df, folder)

    setting(READ_BATCH_ROWS, usual)
    monkeypatch.setattr(Table, "_write", spy_write)
    monkeypatch.setattr("gridtally.sinks.table.MIN_ROWS_PER_FILE", 1)
    # Use more monthly partitions than a task has concurrent file writers, with each month appearing twice.
    months = [
        date(year, month, 1) for year in (2022, 2023) for month in range(1, 13)
    ] + [None]
    write_dataset(
        tmp_path,
        {
            "generation_facts": [
                fact(month, amount=amount) for amount in (1, 2) for month in months
            ]
        },
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.import_facts([str(tmp_path / "generation_facts.parquet")])
    warehouse.publish_rollup()

    assert observed_settings == [(for_facts, False)] * 2
    assert spark.conf.get(READ_BATCH_ROWS) == usual
    assert len(warehouse.facts.current_folders()) == len(months)
    assert count_row_occurrences(
        warehouse.rollup.read(), "month", "amount_generated"
    ) == {(month, 3): 1 for month in months}

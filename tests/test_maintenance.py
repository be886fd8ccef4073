"""Tests for the output and idempotency of the correction, merge and export jobs."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, rand

from gridtally.operators import relational
from gridtally.operators.filters import get_affected_days
from gridtally.operators.rollup import monthly_rollup
from gridtally.plans.corrections import backfill_missed_days, replace_refetched_days
from gridtally.plans.export import MonthlyExport, compute_control_totals
from gridtally.plans.merges import KeyedFacts, MergedRollup
from gridtally.plans.warehouse import Warehouse
from gridtally.sinks.table import SourceOffset
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    count_row_occurrences,
    make_envelope,
    fact,
    make_feed_row,
    get_file_mtimes,
    make_df,
    make_landed_file,
    record,
)

LATER_LOADED_AT = datetime(2024, 3, 1, 16, 25)


@pytest.fixture
def facts(spark):
    return lambda *rows: make_df(spark, rows, "generation_facts")


@pytest.fixture(params=["month", "day"])
def warehouse(spark, tmp_path, facts, request):
    seeded_warehouse = Warehouse(spark, str(tmp_path), grain=request.param)
    history_df = facts(
        fact(amount=1),
        fact(fuel="WAT", amount=2),
        fact(respondent="CA", amount=3),
        fact(None, amount=4),
    )
    seeded_warehouse.facts.append(history_df)
    return seeded_warehouse


def test_backfill_appends_fully_missing_days_idempotently(spark, warehouse):
    missing_day_row = make_feed_row(period="2024-01-30", value="10.5")
    rows = [
        missing_day_row,
        missing_day_row,
        make_feed_row(fueltype="SUN"),
        missing_day_row | {"respondent": None},
        missing_day_row | {"value": "--"},
    ]
    feed_df = make_df(spark, rows, "feed_records")

    first_result = backfill_missed_days(warehouse, feed_df)
    assert count_row_occurrences(first_result.missed_days) == Counter(
        [("NY", date(2024, 1, 30))]
    )
    assert backfill_missed_days(warehouse, feed_df).appended.isEmpty()
    assert count_row_occurrences(warehouse.facts.read(), "amount_generated") == Counter(
        [1, 2, 3, 4, 11, 11]
    )
    assert count_row_occurrences(warehouse.bad_records.read(), "bad_text") == Counter(
        ["--"]
    )


def test_latest_run_replaces_respondent_day(spark, warehouse):
    file_contents = {
        "2024-02-01_0.json": make_envelope(
            record(value="10"), record("2024-02-01", value="20")
        ),
        "2024-02-02_0.json": make_envelope(
            record(value="30"), record("2024-02-01", value="n/a")
        ),
        "2024-02-02_1.json": make_envelope(record(value="30")),
        "2024-02-03_0.json": "{",
        "notes.json": make_envelope(record(respondent="CA")),
    }
    files_df = make_df(
        spark,
        [make_landed_file(name, text) for name, text in file_contents.items()],
        "landed_files",
    )

    replace_refetched_days(warehouse, files_df)
    stored_counts = count_row_occurrences(warehouse.facts.read())
    assert count_row_occurrences(warehouse.facts.read(), "amount_generated") == Counter(
        [3, 4, 20, 30, 30]
    )
    replace_refetched_days(warehouse, files_df)
    assert count_row_occurrences(warehouse.facts.read()) == stored_counts
    assert (
        warehouse.bad_files.read().count(),
        warehouse.bad_records.read().count(),
    ) == (1, 1)


def test_keyed_facts_merge_is_order_independent_and_idempotent(spark, tmp_path):
    tables = generate_edge_case_tables()
    history_df = make_df(spark, tables["generation_facts"], "generation_facts")
    raw_rows = tables["raw_documents"]
    results = []
    for name, batches in {
        "at once": [raw_rows],
        "again and reversed": [raw_rows[1::2], raw_rows[0::2], raw_rows],
    }.items():
        keyed_facts = KeyedFacts(spark, str(tmp_path / name))
        keyed_facts.rebuild(history_df)
        for batch in batches:
            keyed_facts.merge_documents(make_df(spark, batch, "raw_documents"))
        results.append(
            (
                count_row_occurrences(keyed_facts.table.read()),
                count_row_occurrences(keyed_facts.bad_records.read()),
            )
        )
    assert results[0] == results[1]


def test_merge_result_is_unchanged_when_affected_days_exceed_broadcast_limit(
    spark, tmp_path, facts, monkeypatch
):
    rows = generate_edge_case_tables()["generation_facts"]
    history_df = facts(*rows[100:])
    batch_df = facts(*rows[:200])
    results = []
    for broadcast_limit, expected_keys in [
        (10**6, ["respondent_code", "period"]),
        (1000, ["period"]),
    ]:
        monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", broadcast_limit)
        assert get_affected_days(batch_df).columns == expected_keys
        keyed_facts = KeyedFacts(spark, str(tmp_path / str(broadcast_limit)))
        keyed_facts.rebuild(history_df)
        merged_df = keyed_facts.merge(batch_df)
        stored_df = keyed_facts.table.read()
        assert count_row_occurrences(
            merged_df, *stored_df.columns
        ) == count_row_occurrences(stored_df)
        results.append(count_row_occurrences(merged_df))
    assert results[0] == results[1]


def test_merge_stores_labels_from_latest_record(spark, tmp_path, facts):
    keyed_facts = KeyedFacts(spark, str(tmp_path))
    keyed_facts.rebuild(facts(fact(amount=1), fact(amount=5)))
    merged_df = keyed_facts.merge(
        facts(fact(amount=5, loaded_at=LATER_LOADED_AT, fuel_type_name="Renamed"))
    )
    assert count_row_occurrences(merged_df, "action") == Counter(["kept"])
    assert count_row_occurrences(
        keyed_facts.table.read(), "fuel_type_name", "loaded_at"
    ) == Counter([("Renamed", LATER_LOADED_AT)])


def test_incremental_rollup_matches_full_rebuild_and_applies_each_batch_once(
    spark, tmp_path, facts
):
    rows = generate_edge_case_tables()["generation_facts"]
    MergedRollup(spark, str(tmp_path)).rebuild(facts(*rows[0::3]))
    for offset in (1, 2):
        assert (
            not MergedRollup(spark, str(tmp_path))
            .merge(facts(*rows[offset::3]), SourceOffset("feed", offset))
            .isEmpty()
        )

    rollup = MergedRollup(spark, str(tmp_path))
    assert rollup.merge(facts(*rows[2::3]), SourceOffset("feed", 2)).isEmpty()
    assert count_row_occurrences(rollup.table.read()) == count_row_occurrences(
        monthly_rollup(facts(*rows))
    )


def test_export_round_trips_as_plain_parquet_after_write_and_overwrite(
    spark, tmp_path, facts
):
    rows = generate_edge_case_tables()["generation_facts"]
    export = MonthlyExport(spark, str(tmp_path))
    for history_df in (facts(*rows), facts(*rows[:20])):
        export.write(history_df)
        assert len(list(tmp_path.glob("data/month=*"))) == export.manifest().count()
        assert count_row_occurrences(
            spark.read.parquet(str(tmp_path / "data")).drop("month")
        ) == count_row_occurrences(history_df)

    with pytest.raises(SparkRuntimeException):
        export.write(history_df.repartition(2).filter(assert_true(rand() > 1).isNull()))
    assert spark.read.parquet(str(tmp_path / "data")).count() == 20


@pytest.mark.parametrize(
    ("month", "amounts"),
    [(date(2024, 1, 1), [10, 2, 3]), (None, [1, 2]), (date(2024, 2, 1), [1, 20, 3])],
)
def test_rewrite_month_leaves_other_partitions_unchanged(
    spark, tmp_path, facts, month, amounts
):
    export = MonthlyExport(spark, str(tmp_path))
    export.write(
        facts(fact(amount=1), fact(date(2024, 2, 1), amount=2), fact(None, amount=3))
    )
    initial_mtimes = get_file_mtimes(tmp_path / "data")
    export.rewrite_month(
        facts(fact(amount=10), fact(date(2024, 2, 29), amount=20)), month
    )

    exported_df = spark.read.parquet(str(tmp_path / "data")).drop("month")
    assert count_row_occurrences(exported_df, "amount_generated") == Counter(amounts)
    assert (
        sum(
            path.endswith(".parquet")
            for path, _ in initial_mtimes.items()
            & get_file_mtimes(tmp_path / "data").items()
        )
        == 2
    )
    assert export.read_month(month).count() == len(amounts) - 2
    assert count_row_occurrences(
        spark.read.parquet(str(tmp_path / "manifest"))
    ) == count_row_occurrences(compute_control_totals(exported_df))


def test_single_day_correction_rewrites_one_partition_of_imported_history(
    spark, tmp_path, facts
):
    facts(*[fact(date(2024, month, 28)) for month in range(1, 7)]).write.parquet(
        str(tmp_path / "history")
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.import_facts([str(tmp_path / "history")])
    initial_folders = set(warehouse.facts.current_folders())
    refetched_df = make_df(
        spark,
        [
            make_landed_file(
                "run_0.json", make_envelope(record("2024-03-28", value="7"))
            )
        ],
        "landed_files",
    )
    replace_refetched_days(warehouse, refetched_df)

    new_folders = set(warehouse.facts.current_folders()) - initial_folders
    assert [folder.rpartition("/")[2] for folder in new_folders] == ["span=2024-03-01"]
    assert count_row_occurrences(warehouse.facts.read(), "amount_generated") == {
        100: 5,
        7: 1,
    }

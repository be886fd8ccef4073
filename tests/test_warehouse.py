"""Tests that warehouse load and refresh are exactly-once, atomic, and a no-op without new data."""

import json
import os
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, timestamp_seconds

from gridtally.operators.rollup import monthly_rollup, numbered_rollup
from gridtally.plans.corrections import (
    reload_rewritten_files,
    replace_refetched_days,
    replay_raw,
)
from gridtally.plans.strict import StrictLoads
from gridtally.plans.warehouse import RefreshResult, Warehouse
from gridtally.schemas import FIELDS, Field
from gridtally.sinks.landing import restore_files
from gridtally.sources import stage as staging
from gridtally.sources.stage import Stage
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    count_row_occurrences,
    make_envelope,
    fact,
    get_file_mtimes,
    make_df,
    make_landed_file,
    get_physical_plan,
    record,
)

JANUARY_31_PAYLOAD = make_envelope(
    record(value="100"),
    record(value="110", timezone="Central"),
    record(fueltype="WAT", value="50"),
)
FEBRUARY_1_PAYLOAD = make_envelope(
    *[
        record("2024-02-01", *fuel)
        for fuel in [("NG", "12.5"), ("WAT", -5), ("SUN", None), ("NUC", "3000000000")]
    ]
)


class WarehouseHarness:
    """An on-disk stage and warehouse. The warehouse is reopened on each access to simulate a restart."""

    def __init__(self, spark, base_dir, **options):
        self.options = options
        self.spark = spark
        self.landing = base_dir / "stage"
        self.root = base_dir / "warehouse"
        self.landing.mkdir(parents=True)
        self.stage = Stage.at(spark, str(self.landing))

    @property
    def warehouse(self):
        return Warehouse(self.spark, str(self.root), **self.options)

    def land(self, **contents):
        for name, content in contents.items():
            (self.landing / name).parent.mkdir(parents=True, exist_ok=True)
            (self.landing / f"{name}.json").write_text(content)

    def daily(self):
        return self.warehouse.load_and_refresh(self.stage)

    def published(self):
        ordered_df = numbered_rollup(self.warehouse.rollup.read())
        return [
            (row.month.month, row.fuel_type_code, row.amount_generated)
            for row in ordered_df.collect()
        ]


@pytest.fixture
def site(spark, tmp_path):
    return WarehouseHarness(spark, tmp_path)


def fail_after_commit(table, method_name):
    """Patch the table's write method to raise InterruptedError immediately after it commits."""
    original_method = getattr(table, method_name)

    def commit_then_fail(*args):
        original_method(*args)
        raise InterruptedError

    setattr(table, method_name, commit_then_fail)


def test_rollup_sums_across_timezones_and_includes_duplicate_deliveries(site):
    site.land(
        first=JANUARY_31_PAYLOAD, second=FEBRUARY_1_PAYLOAD, third=make_envelope()
    )
    assert site.daily().status == "All tables updated"
    january_rows = [(1, "NG", 210), (1, "WAT", 50)]
    assert site.published() == [
        *january_rows,
        (2, "SUN", None),
        (2, "NUC", 3_000_000_000),
        (2, "NG", 13),
        (2, "WAT", -5),
    ]

    site.land(second_again=FEBRUARY_1_PAYLOAD)
    assert site.daily() == RefreshResult(new_documents=1, refreshed=True)
    assert site.published() == [
        *january_rows,
        (2, "SUN", None),
        (2, "NUC", 6_000_000_000),
        (2, "NG", 26),
        (2, "WAT", -10),
    ]


def test_noop_run_skips_file_reads_raw_scans_and_writes(site, monkeypatch):
    # The truncated file is synthetic test data.
    site.land(
        good=JANUARY_31_PAYLOAD,
        cut_off=JANUARY_31_PAYLOAD[:40],
        empty="",
        no_documents="[]",
    )
    site.daily()
    monkeypatch.setattr(staging, "_with_contents", None)
    for path in (site.root / "raw").rglob("*.parquet"):
        path.write_text("Spoiled for the test, so that a scan would fail.")
    mtimes_before = get_file_mtimes(site.root)
    assert site.daily() == RefreshResult(new_documents=0, refreshed=False)
    assert get_file_mtimes(site.root) == mtimes_before


def test_same_named_files_in_different_folders_each_load_once(site):
    site.land(
        **{
            "a/X_0": make_envelope(record(value="1")),
            "b/c/X_0": make_envelope(record(value="20")),
        }
    )
    site.daily()
    site.land(X_0=make_envelope(record(value="300")))
    assert site.daily().new_documents == 1
    assert count_row_occurrences(site.warehouse.raw.read(), "file_name") == Counter(
        ["a/X_0.json", "b/c/X_0.json", "X_0.json"]
    )
    assert site.published() == [(1, "NG", 321)]


def test_json_is_revalidated_only_for_external_writers(spark, site):
    def plan_validates_json():
        return "invalid JSON" in get_physical_plan(
            site.warehouse.cast_pending(site.warehouse.raw.read())
        )

    site.land(first=JANUARY_31_PAYLOAD)
    site.warehouse.load_new_files(site.stage)
    assert not plan_validates_json()
    # The truncated document is synthetic test data.
    site.warehouse.raw.append(
        make_df(
            spark,
            [{"file_name": "other", "json_data": JANUARY_31_PAYLOAD[:-1]}],
            "raw_documents",
        )
    )
    assert plan_validates_json()
    site.warehouse.refresh()
    assert count_row_occurrences(
        site.warehouse.bad_records.read(), "file_name", "reason"
    ) == {("other", "invalid JSON"): 1}
    assert site.warehouse.facts.read().count() == 3


def test_loaded_rows_are_pending_until_refresh(site):
    site.land(first=JANUARY_31_PAYLOAD)
    assert not site.warehouse.has_pending_rows()
    site.warehouse.load_new_files(site.stage)
    assert site.warehouse.has_pending_rows()
    site.warehouse.refresh()
    assert not site.warehouse.has_pending_rows()


def test_document_without_records_triggers_refresh(site):
    site.land(quiet_day=make_envelope())
    assert site.daily() == RefreshResult(new_documents=1, refreshed=True)


def test_rollup_is_incremental_unless_facts_are_corrected(spark, site):
    warehouse = site.warehouse

    def publish_and_count_input_rows():
        input_dfs = []
        warehouse.publish_rollup(
            lambda facts_df: input_dfs.append(facts_df) or monthly_rollup(facts_df)
        )
        assert count_row_occurrences(warehouse.rollup.read()) == count_row_occurrences(
            monthly_rollup(warehouse.facts.read())
        )
        return input_dfs[0].count()

    def make_facts_df(*rows):
        return make_df(spark, rows, "generation_facts")

    warehouse.facts.append(
        make_facts_df(
            *[fact()] * 50, fact(fuel="SUN", amount=None), fact(None, amount=None)
        )
    )
    assert publish_and_count_input_rows() == 52
    warehouse.facts.append(
        make_facts_df(fact(fuel="SUN", amount=5), fact(None, amount=None))
    )
    assert publish_and_count_input_rows() == 3 + 2
    warehouse.facts.upsert(
        make_facts_df(fact(fuel="SUN", amount=6)), ["period", "fuel_type_code"]
    )
    assert publish_and_count_input_rows() == 53


def test_import_facts_handles_different_types_and_missing_loaded_at(
    spark, site, tmp_path
):
    history_df = make_df(spark, [fact()], "generation_facts").withColumn(
        "amount_generated", lit(7)
    )
    history_df.withColumn("loaded_at", timestamp_seconds(lit(0))).write.parquet(
        str(tmp_path / "zoned")
    )
    history_df.drop("loaded_at").write.parquet(str(tmp_path / "undated"))

    site.warehouse.import_facts([str(tmp_path / "zoned")])
    assert count_row_occurrences(site.warehouse.facts.read(), "loaded_at") == Counter(
        [datetime(1970, 1, 1)]
    )
    site.warehouse.import_facts([str(tmp_path / "undated")])
    assert count_row_occurrences(
        site.warehouse.facts.read().dropna(), "amount_generated"
    ) == Counter([7, 7])


def test_load_includes_backdated_and_repaired_files_but_skips_rewritten_files(site):
    original_payload = make_envelope(record(unknown_key=[1, 2]))
    site.land(loaded=original_payload, broken=f"{JANUARY_31_PAYLOAD}\n{{")
    site.warehouse.load_new_files(site.stage)
    quarantined = count_row_occurrences(
        site.warehouse.bad_files.read(), "file_name", "reason"
    )
    assert quarantined == Counter([("broken.json", "invalid JSON from line 2")])

    site.land(
        loaded=FEBRUARY_1_PAYLOAD, broken=JANUARY_31_PAYLOAD, ancient=FEBRUARY_1_PAYLOAD
    )
    os.utime(site.landing / "ancient.json", (0, 0))
    site.warehouse.load_new_files(site.stage)
    expected = {
        "loaded.json": original_payload,
        "broken.json": JANUARY_31_PAYLOAD,
        "ancient.json": FEBRUARY_1_PAYLOAD,
    }
    assert count_row_occurrences(
        site.warehouse.raw.read(), "file_name", "json_data"
    ) == Counter(expected.items())


@pytest.mark.parametrize(
    "table", ["bad_files", "raw", "ledger", "facts", "bad_records", "rollup"]
)
def test_recovers_from_failure_after_any_commit_without_data_loss_or_duplicates(
    site, table
):
    site.land(good=make_envelope(record(), record(value="n/a")), broken="{")
    warehouse = site.warehouse
    fail_after_commit(
        getattr(warehouse, table), "replace" if table == "rollup" else "append"
    )
    with pytest.raises((InterruptedError, StreamingQueryException)):
        warehouse.load_and_refresh(site.stage)

    site.land(later=make_envelope(record(value="1")))
    site.daily()
    recovered = site.warehouse
    assert count_row_occurrences(
        recovered.rollup.read(), "amount_generated"
    ) == Counter([101])
    counts = [
        output_table.read().count()
        for output_table in (
            recovered.raw,
            recovered.facts,
            recovered.bad_files,
            recovered.bad_records,
        )
    ]
    assert counts == [2, 2, 1, 1]


def test_rollup_is_independent_of_file_batching(spark, tmp_path):
    files = generate_edge_case_tables()["landed_files"]
    rollups = []
    for scenario, batches in {
        "at once": [files],
        "in turn": [files[2::3], files[0::3], files[1::3]],
    }.items():
        site = WarehouseHarness(spark, tmp_path / scenario)
        for batch in batches:
            restore_files(make_df(spark, batch, "landed_files"), site.stage)
            site.daily()
        rollups.append(count_row_occurrences(site.warehouse.rollup.read()))
    assert rollups[0] == rollups[1] != {}


def test_rejected_load_does_not_block_other_loads_and_can_be_replayed(site):
    monday = datetime(2024, 2, 5, 16, 25)
    tuesday = datetime(2024, 2, 6, 16, 25)
    site.land(
        a=make_envelope(record(value="1")),
        b=make_envelope(record(value="2"), record(value="n/a")),
    )
    site.warehouse.load_new_files(site.stage, monday)
    site.land(c=make_envelope(record(value="4")))
    site.warehouse.load_new_files(site.stage, tuesday)

    loads = StrictLoads(site.warehouse)
    assert loads.refresh() == RefreshResult(new_documents=3, refreshed=True)
    assert site.published() == [(1, "NG", 4)]
    reason = "b.json, record 1: bad_value 'n/a'"
    assert count_row_occurrences(
        loads.rejected.read(), "file_name", "reason"
    ) == Counter([("a.json", reason), ("b.json", reason)])

    fail_after_commit(loads.warehouse.facts, "append")
    with pytest.raises(InterruptedError):
        loads.replay(monday)
    loads = StrictLoads(site.warehouse)
    loads.replay()
    loads.replay(monday)
    loads.refresh()
    assert loads.rejected.read().isEmpty()
    assert count_row_occurrences(
        loads.log.read(), "committed", "facts_appended"
    ) == Counter([(True, 2), (True, 1)])
    assert count_row_occurrences(
        site.warehouse.bad_records.read(), "loaded_at", "file_name"
    ) == Counter([(monday, "b.json")])
    assert site.published() == [(1, "NG", 7)]
    assert (
        json.loads(site.warehouse.bad_records.read().first().record)["value"] == "n/a"
    )
    with pytest.raises(LookupError):
        loads.replay(tuesday)


def test_replay_adds_new_column_to_existing_facts_and_later_loads(site):
    site.land(consumed=make_envelope(record()))
    site.daily()
    site.land(pending=make_envelope(record("2024-02-01", quality="estimated")))
    site.warehouse.load_new_files(site.stage)
    snapshot_df = site.warehouse.facts.read()
    raw_mtimes = get_file_mtimes(site.root / "raw")

    evolved_warehouse = replay_raw(
        site.warehouse, [*FIELDS, Field("quality", "quality")]
    )
    assert snapshot_df.count() == 1
    assert get_file_mtimes(site.root / "raw") == raw_mtimes

    site.land(later=make_envelope(record("2024-02-02", quality="metered")))
    evolved_warehouse.load_and_refresh(site.stage)
    assert sorted(
        count_row_occurrences(
            evolved_warehouse.facts.read(), "period", "quality", "file_name"
        ).elements()
    ) == [
        (date(2024, 1, 31), None, "consumed.json"),
        (date(2024, 2, 1), "estimated", "pending.json"),
        (date(2024, 2, 2), "metered", "later.json"),
    ]


def test_replay_commits_once_and_preserves_imported_and_corrected_facts(spark, site):
    same_key_records = [
        record(value="1", quality=quality)
        for quality in ("metered", "estimated", "metered")
    ]
    site.land(loaded=make_envelope(*same_key_records, record("2024-02-01", value="2")))
    site.daily()
    site.warehouse.facts.append(
        make_df(spark, [fact(amount=3)] * 2, "generation_facts")
    )
    refetched_files = [
        make_landed_file("run_0.json", make_envelope(record("2024-02-01", value="4")))
    ]
    replace_refetched_days(
        site.warehouse, make_df(spark, refetched_files, "landed_files")
    )
    site.land(
        pending=make_envelope(record(value="5", quality="metered"), record(value="n/a"))
    )
    site.warehouse.load_new_files(site.stage)

    version_before = site.warehouse.facts.version
    evolved_warehouse = replay_raw(
        site.warehouse, [*FIELDS, Field("quality", "quality")]
    )
    assert evolved_warehouse.refresh().new_documents == 0
    assert evolved_warehouse.facts.version == version_before + 1
    expected = {
        (1, "metered"): 2,
        (1, "estimated"): 1,
        (3, None): 2,
        (4, None): 1,
        (5, "metered"): 1,
    }
    assert (
        count_row_occurrences(
            evolved_warehouse.facts.read(), "amount_generated", "quality"
        )
        == expected
    )
    assert count_row_occurrences(evolved_warehouse.bad_records.read(), "bad_text") == {
        "n/a": 1
    }


def test_replay_after_interrupted_refresh_does_not_duplicate_facts(site):
    site.land(first=JANUARY_31_PAYLOAD)
    warehouse = site.warehouse
    fail_after_commit(warehouse.facts, "append")
    with pytest.raises(StreamingQueryException):
        warehouse.load_and_refresh(site.stage)
    replayed_warehouse = replay_raw(site.warehouse, FIELDS)
    replayed_warehouse.refresh()
    assert count_row_occurrences(replayed_warehouse.facts.read(), "file_name") == {
        "first.json": 3
    }


def test_reload_rewritten_files_is_idempotent_and_allows_later_loads(spark, tmp_path):
    site = WarehouseHarness(spark, tmp_path, file_lineage=True)
    payload = make_envelope(record(value="1"))
    site.land(untouched=payload)
    site.warehouse.load_new_files(site.stage)
    site.land(moved=payload, emptied=payload, broken=payload)
    site.warehouse.load_new_files(site.stage, loaded_at=datetime(2000, 1, 1))
    untouched_folder = site.warehouse.raw.current_folders()[0]
    # The truncated file is synthetic test data.
    site.land(
        moved=make_envelope(record("2024-03-01", value="50"), record(value="n/a")),
        emptied="[]",
        broken="{",
    )

    warehouse = site.warehouse
    fail_after_commit(warehouse.facts, "replace_keys")
    with pytest.raises(InterruptedError):
        reload_rewritten_files(warehouse, site.stage)
    reload_rewritten_files(site.warehouse, site.stage)
    mtimes_before = get_file_mtimes(site.root)
    reload_rewritten_files(site.warehouse, site.stage)
    assert get_file_mtimes(site.root) == mtimes_before
    assert untouched_folder in warehouse.raw.current_folders()
    assert (
        warehouse.bad_files.read().count(),
        warehouse.bad_records.read().count(),
    ) == (1, 1)

    site.land(later=make_envelope(record(value="700")), emptied=payload)
    assert site.daily().new_documents == 2
    assert site.published() == [(1, "NG", 703), (3, "NG", 50)]

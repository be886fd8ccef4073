"""Tests for shuffle, sort and write behavior on a large fact table, simulated by lowering the size thresholds."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import coalesce, col, lit, nullif, spark_partition_id, when

from gridtally import session
from gridtally.operators import relational
from gridtally.plans.corrections import replace_refetched_days
from gridtally.plans.merges import KeyedFacts
from gridtally.plans.warehouse import Warehouse
from gridtally.sources.dataset import read_facts
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    count_row_occurrences,
    make_envelope,
    fact,
    make_df,
    make_landed_file,
    get_physical_plan,
    record,
    stages_run,
    write_dataset,
)


def test_shuffle_partitions_scale_with_fact_table_size(spark, tmp_path, monkeypatch):
    df = make_df(
        spark, [fact(amount=amount) for amount in range(30)], "generation_facts"
    )
    df.write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "generation_facts.parquet")
    )
    monkeypatch.setattr(session, "FACT_BYTES_PER_TASK", 2000)
    isolated_spark = spark.newSession()
    facts_df = read_facts(isolated_spark, tmp_path)
    shuffle_partitions = int(isolated_spark.conf.get(session.SHUFFLE_TASKS))
    assert shuffle_partitions >= facts_df.rdd.getNumPartitions() == 30
    assert f", {shuffle_partitions})" in get_physical_plan(
        facts_df.groupBy("period").count()
    )


@pytest.mark.parametrize(
    "hot_key_rows", [relational.HOT_KEY_ROWS, 20], ids=["no hot key", "a hot key"]
)
def test_greatest_per_key_sorted_matches_unsorted(spark, monkeypatch, hot_key_rows):
    monkeypatch.setattr(relational, "HOT_KEY_ROWS", hot_key_rows)
    duplicate_key_rows = [
        fact(respondent=None, amount=i % 7 or None) for i in range(500)
    ]
    df = make_df(
        spark,
        [*generate_edge_case_tables()["generation_facts"], *duplicate_key_rows],
        "generation_facts",
    )
    dedup_args = ["period", "respondent_code"], [
        "loaded_at",
        "amount_generated",
        "units",
    ]
    assert count_row_occurrences(
        relational.greatest_per_key_sorted(df, *dedup_args)
    ) == count_row_occurrences(relational.greatest_per_key(df, *dedup_args))


@pytest.mark.parametrize(
    "words", [relational.SIEVE_WORDS, 1], ids=["sparse sieve", "full sieve"]
)
def test_semi_and_anti_joins_are_exact_for_large_key_sets(spark, monkeypatch, words):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(relational, "SIEVE_WORDS", words)
    df = spark.range(1000).select(nullif("id", lit(0)).alias("key"))
    keys_df = spark.range(0, 2000, 2).select(
        nullif("id", lit(0)).cast("int").alias("key")
    )
    unshuffled_df, shuffled_df = relational.rows_without_keys(df, keys_df)
    assert count_row_occurrences(relational.rows_with_keys(df, keys_df)) == Counter(
        [None, *range(2, 1000, 2)]
    )
    assert count_row_occurrences(unshuffled_df) + count_row_occurrences(
        shuffled_df
    ) == Counter(range(1, 1000, 2))
    assert shuffled_df.count() == (500 if words == 1 else 0)


def test_large_merge_processes_only_respondents_in_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", 0)
    keyed_facts = KeyedFacts(spark, str(tmp_path))
    keyed_facts.rebuild(
        make_df(
            spark, [fact(respondent=f"R{i}") for i in range(50)], "generation_facts"
        )
    )
    batch_rows = [
        fact(respondent="R1", amount=7, loaded_at=datetime(2024, 3, 1)),
        fact(date(2024, 1, 30)),
    ]
    merged_df = keyed_facts.merge(make_df(spark, batch_rows, "generation_facts"))
    assert count_row_occurrences(merged_df, "action") == {
        "kept": 49,
        "updated": 1,
        "inserted": 1,
    }
    materialized_paths = [
        path for path in merged_df.inputFiles() if "merged-facts" in path
    ]
    assert count_row_occurrences(
        spark.read.parquet(*materialized_paths), "respondent_code"
    ) == Counter(["R1", "NY"])


def test_rebuild_scans_history_twice_and_large_merge_scans_table_three_times(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", 0)
    rows = [fact(respondent=f"R{i}") for i in range(1000)]
    history_df = read_facts(spark, write_dataset(tmp_path, {"generation_facts": rows}))
    keyed_facts = KeyedFacts(spark, str(tmp_path))
    with stages_run(spark) as rebuild_stages:
        keyed_facts.rebuild(history_df)
    with stages_run(spark) as merge_stages:
        assert count_row_occurrences(
            keyed_facts.merge(make_df(spark, [fact()], "generation_facts")), "action"
        ) == {"kept": 1000, "inserted": 1}
    assert [
        sum(stage.inputRecords() for stage in stages) // len(rows)
        for stages in (rebuild_stages, merge_stages)
    ] == [2, 3]


@pytest.mark.parametrize("crowded", [None, 50], ids=["null day", "one day"])
def test_range_partitions_are_balanced_and_sorted_under_skew(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(relational, "MIN_RANGE_ROWS", 1000)
    day = when(col("id") < 1500, col("id") % 100).otherwise(crowded)
    df = spark.range(4000).select(day.alias("day"), "id", lit(1).alias("amount"))
    deduplicated_df = relational.greatest_per_key_sorted(df, ["day", "id"], ["amount"])
    partitioned_rows = deduplicated_df.select(
        spark_partition_id().alias("task"), coalesce("day", lit(-1)).alias("day")
    ).collect()
    assert list(
        Counter(row.task for row in partitioned_rows).values()
    ) == pytest.approx([1000] * 4, rel=0.1)
    assert [row.day for row in partitioned_rows] == sorted(
        row.day for row in partitioned_rows
    )
    assert relational.greatest_per_key_sorted(
        df.limit(0), ["day", "id"], ["amount"]
    ).isEmpty()


def test_large_merge_leaves_prefilter_false_positives_unchanged(
    spark, tmp_path, monkeypatch
):
    days = [None, date(2024, 1, 31), date(2023, 6, 1)]
    history_rows = [
        fact(day, respondent=code, amount=None)
        for day in days
        for code in (None, "", "R1", "CA")
    ] * 2
    codes = [None, *[f"R{i}" for i in range(100)]]
    batch_rows = [fact(day, respondent=code) for day in days[:2] for code in codes] * 2
    # A one-word Bloom filter saturates, so every stored row passes, even in the month the batch does not touch.
    monkeypatch.setattr(relational, "SIEVE_WORDS", 1)
    results = []
    for broadcast_limit in (relational.BROADCAST_LIMIT_BYTES, 0):
        monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", broadcast_limit)
        keyed_facts = KeyedFacts(spark, str(tmp_path / str(broadcast_limit)))
        keyed_facts.rebuild(make_df(spark, history_rows, "generation_facts"))
        merged_df = keyed_facts.merge(make_df(spark, batch_rows, "generation_facts"))
        stored_df = keyed_facts.table.read()
        assert count_row_occurrences(merged_df, "action") == {
            "kept": 8,
            "updated": 4,
            "inserted": 198,
        }
        assert count_row_occurrences(
            merged_df, *stored_df.columns
        ) == count_row_occurrences(stored_df)
        results.append(count_row_occurrences(merged_df))
    assert results[0] == results[1]
    assert count_row_occurrences(
        keyed_facts.merge(make_df(spark, [], "generation_facts")), "action"
    ) == {"kept": 210}


def test_upsert_does_not_sort_copied_rows(spark, tmp_path):
    fact_table = Warehouse(spark, str(tmp_path)).facts
    fact_table.append(
        make_df(
            spark, [fact(respondent=f"R{i}") for i in range(1000)], "generation_facts"
        )
    )
    fact_table.upsert(
        make_df(spark, [fact(respondent="R1", amount=7)], "generation_facts"),
        ["respondent_code", "period"],
    )
    write_plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in write_plan and "Sort" not in write_plan
    assert count_row_occurrences(fact_table.read(), "amount_generated") == {
        100: 999,
        7: 1,
    }


def test_replaces_days_when_partitions_exceed_concurrent_writer_limit(spark, tmp_path):
    days = [date(year, month, 1) for year in (2022, 2023) for month in range(1, 13)]
    warehouse = Warehouse(spark, str(tmp_path))
    history_rows = [
        fact(day, respondent=code) for day in [*days, None] for code in ("NY", "", None)
    ] * 2
    warehouse.facts.append(make_df(spark, history_rows, "generation_facts"))
    page = [
        record(day and str(day), value="7", respondent=code)
        for day in [*days, None]
        for code in ("NY", None)
    ] * 3
    files_df = make_df(
        spark,
        [
            make_landed_file("run_0.json", make_envelope(*page)),
            make_landed_file("run_1.json", ""),
        ],
        "landed_files",
    )

    assert count_row_occurrences(
        replace_refetched_days(warehouse, files_df), "rows_deleted", "rows_inserted"
    ) == {(2, 3): 24}
    stored_counts = count_row_occurrences(
        warehouse.facts.read(), "respondent_code", "amount_generated"
    )
    assert stored_counts == {
        ("NY", 7): 72,
        ("NY", 100): 2,
        ("", 100): 50,
        (None, 100): 50,
    }
    assert count_row_occurrences(
        warehouse.facts.read_spans(days[-1:]), "amount_generated"
    ) == {7: 3, 100: 4}

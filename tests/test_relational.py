"""Test the skew-resistant relational operators and the physical plans of the main reports."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, repeat, when, xxhash64

from gridtally.analytics.daily import fill_short_gaps
from gridtally.analytics.monthly import fuel_mix_share
from gridtally.operators import relational
from gridtally.operators.filters import keep_prior_day
from gridtally.operators.readings import daily_readings
from gridtally.operators.relational import (
    greatest_per_key,
    with_global_row_number,
    with_group_totals,
)
from gridtally.queries.catalog import catalog
from gridtally.sources.dataset import read_facts
from gridtally.sources.stage import Stage, read_stage
from tests.support import (
    READING_SCHEMA,
    count_row_occurrences,
    make_feed_row,
    make_df,
    get_physical_plan,
    make_daily_readings,
)


def test_global_row_numbers_are_contiguous_across_range_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", "40")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_global_row_number(
        spark.range(5000), [col("id") >= 3000, desc("id")]
    )
    assert numbered_df.rdd.getNumPartitions() == 40
    expected = [*range(2999, -1, -1), *range(4999, 2999, -1)]
    assert numbered_df.orderBy("position").collect() == [
        (value, index + 1) for index, value in enumerate(expected)
    ]


def test_group_totals_are_independent_of_salt(spark):
    df = spark.range(300).withColumn("key", when(col("id") >= 200, "cold"))
    aggregations = {"rows": (F.sum, lit(1)), "least": (F.min, col("id"))}
    result = with_group_totals(df, ["key"], xxhash64("id").bitwiseAND(15), aggregations)
    assert count_row_occurrences(result, "key", "rows", "least") == {
        (None, 200, 0): 200,
        ("cold", 100, 200): 100,
    }


@pytest.mark.parametrize(
    "harmless_bytes", [2**63, 0], ids=["small input", "large input"]
)
def test_greatest_per_key_is_consistent_across_plans(
    spark, monkeypatch, harmless_bytes
):
    monkeypatch.setattr(relational, "HARMLESS_INPUT_BYTES", harmless_bytes)
    rng = random.Random(1)
    keys = [
        (rng.choice([None, *range(200)]), rng.choice([None, 1, 2])) for _ in range(3000)
    ]
    keys += [(0, 1)] * 5000
    rows = [(*key, rng.choice([None, 1, 2]), rng.choice([None, 1, 2])) for key in keys]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int")

    expected = {
        row[:2]: row for row in sorted(rows, key=lambda row: (row[2] or 0, row[3] or 0))
    }
    assert count_row_occurrences(
        greatest_per_key(df, ["a", "b"], ["c", "d"], together=["a"])
    ) == Counter(expected.values())


def test_skewed_respondent_is_ranked_without_rank_window(spark, monkeypatch):
    monkeypatch.setattr(relational, "HARMLESS_INPUT_BYTES", 0)
    amounts = {f"NG-{i}": i % 50 - 10 for i in range(600)} | {None: 7}
    rows = [
        row
        for fuel, amount in amounts.items()
        for row in make_daily_readings([amount], None, fuel)
    ] + make_daily_readings([-3], "small")
    ranked_df = fuel_mix_share(make_df(spark, rows, READING_SCHEMA))
    assert "rank(" not in get_physical_plan(ranked_df)

    total_generation = sum(amount for amount in amounts.values() if amount > 0)
    expected = [
        (
            fuel,
            amount / total_generation,
            1 + sum(other > amount for other in amounts.values()),
        )
        for fuel, amount in amounts.items()
    ]
    assert count_row_occurrences(
        ranked_df, "fuel_type_code", "share", "fuel_rank"
    ) == Counter([*expected, ("NG", None, 1)])


def test_broadcast_hint_depends_on_measured_size(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", 100_000)
    for width, join_strategy in [(10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")]:
        hinted_df = relational.with_join_hint(
            spark.range(100).withColumn("text", repeat(lit("x"), width))
        )
        assert join_strategy in get_physical_plan(spark.range(10).join(hinted_df, "id"))


def test_stage_is_not_auto_broadcast(spark, tmp_path):
    files = read_stage(spark, Stage.at(spark, str(tmp_path)))
    names = spark.range(10**9).select(col("id").cast("string").alias("file_name"))
    assert "Broadcast" not in get_physical_plan(names.join(files, "file_name"))


def test_report_is_planned_lazily_and_pre_aggregates_large_input(
    spark, datasets, monkeypatch
):
    facts = read_facts(spark, datasets / "sf0.01")
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = get_job_ids()
    plan = get_physical_plan(fill_short_gaps(daily_readings(facts)))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert "respondent_name" not in plan

    monkeypatch.setattr(relational, "HARMLESS_INPUT_BYTES", 0)
    plan = get_physical_plan(fill_short_gaps(daily_readings(facts)))
    assert plan.rindex("partial_max") > plan.rindex("Exchange")
    assert get_job_ids() == job_ids_before


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("filter_prior_day", "EqualTo(period,2024-12-31)"),
        ("filter_facet", "EqualTo(respondent,NY)"),
        ("source_fact_reconciliation", "GreaterThanOrEqual(period,"),
        ("top_respondents_per_fuel", "row_number(), 5, Partial"),
        ("extract_run_outcomes", "row_number(), 3, Partial"),
    ],
)
def test_filters_and_limits_are_pushed_down(spark, datasets, name, expected):
    assert expected in get_physical_plan(
        catalog()[name].run(spark, datasets / "sf0.001")
    )


def test_ny_monthly_generation_parses_each_file_once_without_python_udfs(
    spark, datasets
):
    plan = get_physical_plan(
        catalog()["ny_monthly_generation"].run(spark, datasets / "sf0.001")
    )
    assert plan.count("StructField(unread") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_prior_day_filter_uses_utc_date(spark):
    feed = make_df(
        spark,
        [
            make_feed_row(period=day)
            for day in ("2024-02-28", "2024-02-29", "2024-2-29")
        ],
        "feed_records",
    )
    run_time_pst = datetime(2024, 2, 29, 20, tzinfo=timezone(timedelta(hours=-8)))
    assert count_row_occurrences(
        keep_prior_day(feed, run_time_pst), "period"
    ) == Counter(["2024-02-29"])

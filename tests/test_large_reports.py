"""Tests for report and model query plans on a large fact table, simulated by lowering the size thresholds."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import udf

from gridtally.analytics import monthly
from gridtally.analytics.correlations import FAMILY_GROUP_KEYS
from gridtally.analytics.daily import PIVOT_KEY
from gridtally.operators import readings, relational
from gridtally.queries.catalog import catalog
from gridtally.schemas import SERIES
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    READING_SCHEMA,
    assert_matches_sql,
    count_row_occurrences,
    fact,
    make_df,
    get_physical_plan,
    make_daily_readings,
    write_dataset,
)

# Maximum number of shuffles allowed in each query's full plan.
SHUFFLE_COUNTS = {
    "seasonal_trend_fit": 2,
    "fuel_correlations": 5,
    "daily_fuel_pivot": 2,
    "fill_short_gaps": 2,
    "rolling_daily_stats": 2,
    "monthly_change": 2,
    "top_respondents_per_fuel": 4,
    "smoothed_levels": 2,
    "yearly_output_profile": 2,
    "level_shifts": 2,
    "outlier_clipping": 2,
}
# These queries materialize intermediate results, so their final plans do not show how the readings are computed.
MULTI_JOB_QUERIES = [
    "fuel_mix_share",
    "next_day_forecast",
    "reconciled_monthly_forecast",
    "fuel_mix_clusters",
    "corrected_monthly_rollup",
    "fuel_family_classifier",
    "similar_respondents",
]


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    rows = [
        fact(
            date(2024, 11, 1) + timedelta(days=day),
            fuel,
            (day + 3) * (len(fuel) + day) % 17,
        )
        for day in range(70)
        for fuel in ("NG", "NG-2", "WAT")
        if day != 10
    ]
    return write_dataset(
        tmp_path_factory.mktemp("history"), {"generation_facts": rows + rows[::5]}
    )


@pytest.mark.parametrize(
    "together", [SERIES, readings.PLANT, PIVOT_KEY, FAMILY_GROUP_KEYS, ()]
)
def test_daily_readings_match_for_small_and_large_input_plans(
    spark, monkeypatch, together
):
    loads = [
        (None, 1),
        (None, 9),
        (None, None),
        (datetime(2024, 2, 1), 5),
        (datetime(2024, 2, 2), None),
    ]
    revised_rows = [
        fact(respondent=f"R{count}", amount=amount, loaded_at=loaded_at)
        for count in range(1, 6)
        for loaded_at, amount in loads[:count]
    ]
    facts_df = make_df(
        spark,
        [*generate_edge_case_tables()["generation_facts"], *revised_rows],
        "generation_facts",
    )
    monkeypatch.setattr(relational, "HARMLESS_INPUT_BYTES", 2**63)
    expected = count_row_occurrences(readings.daily_readings(facts_df))
    monkeypatch.setattr(relational, "HARMLESS_INPUT_BYTES", 0)
    assert (
        count_row_occurrences(readings.daily_readings(facts_df, together)) == expected
    )


def test_amounts_are_shuffled_as_integers_without_precision_loss(
    spark, tmp_path, monkeypatch
):
    amounts = [0, -1, 2**63 - 1, 2**63, -(2**63), -(2**63) - 1, 10**38 - 1, 1 - 10**38]
    rows = [
        fact(
            date(2024, 1, day),
            amount=loaded_amount,
            respondent=respondent,
            loaded_at=datetime(2024, 2, load_day),
        )
        for respondent in ("NY", "", None)
        for day, amount in enumerate([*amounts, None], start=1)
        for load_day, loaded_amount in [
            (1, 10**30),
            (1, 5),
            (2, amount),
            (2, amount),
            (2, None),
        ]
    ]
    dataset_dir = write_dataset(tmp_path, {"generation_facts": [*rows, fact(None)]})
    run_rolling_stats = catalog()["rolling_daily_stats"].run
    expected = count_row_occurrences(run_rolling_stats(spark, dataset_dir))
    monkeypatch.setattr(relational, "HARMLESS_INPUT_BYTES", 0)
    result_df = run_rolling_stats(spark, dataset_dir)
    assert count_row_occurrences(result_df) == expected
    assert count_row_occurrences(result_df, "amount") == dict.fromkeys(amounts, 3)

    plan_node = result_df._jdf.queryExecution().optimizedPlan()
    while plan_node.nodeName() != "RepartitionByExpression":
        plan_node = plan_node.child()
    assert "decimal" not in plan_node.schema().catalogString()


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_report_avoids_sort_aggregate_and_extra_shuffles(
    spark, history, monkeypatch, name
):
    monkeypatch.setattr(relational, "HARMLESS_INPUT_BYTES", 0)
    query = catalog()[name]
    result_df = query.run(spark, str(history))
    plan = get_physical_plan(result_df)
    assert "SortAggregate" not in plan
    assert plan.count("Exchange") <= SHUFFLE_COUNTS[name]
    if query.sql:
        assert_matches_sql(result_df, query.sql, history)


@pytest.mark.parametrize("name", MULTI_JOB_QUERIES)
def test_multi_job_query_partitions_readings_by_plant_without_sorting(
    spark, history, monkeypatch, name
):
    original_latest_of_many = readings._latest_of_many

    def raise_with_plan(*args):
        raise InterruptedError(get_physical_plan(original_latest_of_many(*args)))

    monkeypatch.setattr(relational, "HARMLESS_INPUT_BYTES", 0)
    monkeypatch.setattr(readings, "_latest_of_many", raise_with_plan)
    with pytest.raises(InterruptedError) as exc_info:
        catalog()[name].run(spark, str(history))
    assert "Sort" not in str(exc_info.value)
    assert re.search(
        r"hashpartitioning\(respondent_code#\d+, fuel_type_code#.*REPARTITION_BY_COL",
        str(exc_info.value),
    )


def test_fuel_ranking_computes_monthly_sums_once(spark, monkeypatch):
    evaluation_count = spark.sparkContext.accumulator(0)
    original_monthly_series = monthly.monthly_series

    @udf("decimal(38,0)")
    def count_evaluation(amount):
        evaluation_count.add(1)
        return amount

    def spy_monthly_series(daily_df):
        return original_monthly_series(daily_df).withColumn(
            "amount", count_evaluation("amount")
        )

    monkeypatch.setattr(relational, "HARMLESS_INPUT_BYTES", 0)
    monkeypatch.setattr(monthly, "monthly_series", spy_monthly_series)
    daily_df = make_df(
        spark,
        make_daily_readings([1, 2, 3]) + make_daily_readings([4, 5], fuel="WAT"),
        READING_SCHEMA,
    )
    assert count_row_occurrences(
        monthly.fuel_mix_share(daily_df), "fuel_type_code", "fuel_rank"
    ) == {("WAT", 1): 1, ("NG", 2): 1}
    assert evaluation_count.value == 2


def test_tied_fuels_share_a_rank_across_blocks(spark, monkeypatch):
    amounts = [9, *[7] * 10, 5, 3, 3, 0, -2, -2]
    rows = [
        row
        for respondent in (None, "NY")
        for i, amount in enumerate(amounts)
        for row in make_daily_readings([amount], respondent, f"NG-{i}")
    ]
    daily_df = make_df(spark, rows, READING_SCHEMA)
    monkeypatch.setattr(relational, "HARMLESS_INPUT_BYTES", 2**63)
    expected = count_row_occurrences(monthly.fuel_mix_share(daily_df))
    monkeypatch.setattr(relational, "HARMLESS_INPUT_BYTES", 0)
    monkeypatch.setattr(monthly, "RANK_BLOCK_ROWS", 4)
    assert count_row_occurrences(monthly.fuel_mix_share(daily_df)) == expected

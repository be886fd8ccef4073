"""Test sketch-based estimates against exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gridtally.audits import sketches
from gridtally.queries import fact_audits
from gridtally.sources.dataset import read_facts
from tests.awkward_data import generate_edge_case_tables
from tests.support import fact, make_df, run_sql, write_dataset


@pytest.fixture(scope="module", params=["sample", "awkward"])
def dataset(request, spark, datasets, tmp_path_factory):
    if request.param == "sample":
        return datasets / "sf0.01"
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


def run_exact_query(statement, dataset):
    return [tuple(row.values()) for row in run_sql(statement, dataset).to_pylist()]


def test_approx_distinct_counts_are_within_five_percent(spark, dataset):
    expected = run_exact_query(
        """SELECT month, count(*), count(DISTINCT series), count(DISTINCT (series, period))
           FROM (SELECT date_trunc('month', period)::DATE AS month, period,
                        (respondent_code, fuel_type_code, timezone, units) AS series
                 FROM generation_facts WHERE period IS NOT NULL)
           GROUP BY ROLLUP (month)""",
        dataset,
    )
    estimates = {
        row[0]: row[1:]
        for row in fact_audits.approx_distinct_keys(spark, dataset).collect()
    }
    assert len(estimates) == len(expected)
    for month, row_count, *distinct_counts in expected:
        assert estimates[month][0] == row_count
        assert list(estimates[month][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_merging_overlapping_sketches_does_not_double_count_keys(spark, datasets):
    summaries = sketches.build_key_summaries(read_facts(spark, datasets / "sf0.001"))
    original = sketches.distinct_keys(summaries).filter("month IS NULL").first()
    merged = (
        sketches.distinct_keys(summaries.union(summaries))
        .filter("month IS NULL")
        .first()
    )
    assert merged.fact_rows == 2 * original.fact_rows
    assert merged.distinct_keys == pytest.approx(original.distinct_keys, rel=0.02)


def test_nulls_in_different_key_columns_count_as_distinct_series(spark):
    columns = ["respondent_code", "fuel_type_code", "timezone", "units"]
    rows = [fact() | dict.fromkeys(columns) | {column: "x"} for column in columns]
    summaries = sketches.build_key_summaries(make_df(spark, rows, "generation_facts"))
    assert sketches.distinct_keys(summaries).first().distinct_series == 4


def test_approx_quantiles_are_observed_values_within_rank_error(spark, dataset):
    expected = run_exact_query(
        """SELECT split_part(fuel_type_code, '-', 1), units, list(amount_generated ORDER BY amount_generated)
           FROM generation_facts WHERE amount_generated IS NOT NULL GROUP BY ALL""",
        dataset,
    )
    estimates = {
        row[:2]: row
        for row in fact_audits.approx_amount_quantiles(spark, dataset).collect()
    }
    assert len(estimates) == len(expected)
    for family, units, amounts in expected:
        row, size = estimates[family, units], len(amounts)
        assert row.amounts == size
        assert row.p01 <= row.p50 <= row.p95 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - 0.001 * size - 1
                <= quantile * size
                <= max_rank + 0.001 * size + 1
            )


def assert_heavy_hitters_found(facts):
    counts = dict(
        facts.dropna(subset="respondent_code")
        .groupBy("respondent_code")
        .count()
        .collect()
    )
    total = sum(counts.values())
    rows = sketches.find_frequent_respondents(facts).collect()
    assert {code for code, count in counts.items() if count >= 0.005 * total} <= {
        row.respondent_code for row in rows
    }
    for code, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[code] >= 0.0025 * total
        assert abs(estimate - counts[code]) <= math.ceil(0.001 * total)


def test_finds_heavy_hitters(spark, dataset):
    assert_heavy_hitters_found(read_facts(spark, dataset))


def test_finds_heavy_hitters_in_long_tailed_distribution(spark):
    code = (
        when(col("id") < 50_000, "third")
        .when(col("id") < 50_750, "borderline")
        .otherwise(F.hex("id"))
    )
    assert_heavy_hitters_found(
        spark.range(150_000).repartition(4).select(code.alias("respondent_code"))
    )

"""Test the models against brute-force implementations, known results and held-out data."""

import hashlib
import math
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, trunc, when

from gridtally.analytics.correlations import compute_family_correlations
from gridtally.functions.fuels import FAMILIES
from gridtally.models.classifier import classify_held_out
from gridtally.models.mixes import cluster_months
from gridtally.models.next_day import LOOKBACK, backtest, train
from gridtally.models.outliers import find_sigma_clipped_outliers
from gridtally.models.outlook import monthly_outlook
from gridtally.models.peers import nearest_mixes, similar_respondents
from gridtally.models.seasonal import fit_seasonal_trend
from gridtally.models.shifts import level_shifts
from gridtally.operators.readings import daily_megawatthours, daily_readings
from gridtally.session import checkpoint
from gridtally.sources.dataset import read_daily_readings, read_table
from tests.support import (
    READING_SCHEMA,
    count_row_occurrences,
    make_df,
    make_daily_readings,
)

FIRST_DAY = date(2023, 1, 1)
CHRISTMAS = date(2024, 12, 25)


@pytest.fixture
def readings(spark):
    return lambda *all_series: make_df(
        spark, [row for series in all_series for row in series], READING_SCHEMA
    )


@pytest.fixture(scope="module")
def sample(spark, datasets):
    return checkpoint(read_daily_readings(spark, datasets / "sf0.01"))


@pytest.fixture(scope="module")
def generation(sample):
    """Sum the sample's positive megawatthours by respondent and month, pivoted on fuel family."""
    pdf = sample.where(
        "amount > 0 AND units = 'megawatthours' AND respondent_code IS NOT NULL"
    ).toPandas()
    pdf = pdf.assign(
        family=pdf.fuel_type_code.str.split("-").str[0], amount=pdf.amount.astype(float)
    )
    pdf = pdf.assign(month=[day.replace(day=1) for day in pdf.period])[
        pdf.family.isin(FAMILIES)
    ]
    return pdf.pivot_table(
        "amount", ["respondent_code", "month"], "family", "sum", fill_value=0
    )


def test_large_outlier_does_not_mask_smaller_outlier(readings):
    outliers = find_sigma_clipped_outliers(
        readings(
            make_daily_readings([100, 101] * 20 + [10**9, 500]),
            make_daily_readings([100] * 28 + [10**9], "too short"),
            make_daily_readings([7] * 40, "constant"),
            make_daily_readings([0] * 31 + [3, -3], "exactly four deviations"),
        )
    )
    assert count_row_occurrences(
        outliers, "respondent_code", "amount", "removed_in"
    ) == Counter([("NY", 10**9, 1), ("NY", 500, 2)])


def brute_force_splits(rows, depth=1):
    values = [row["amount"] for row in rows]
    signs = np.array(
        [
            [(later > earlier) - (later < earlier) for later in values]
            for earlier in values
        ]
    )
    candidates = [
        (int(signs[:split, split:].sum()), split) for split in range(28, len(rows) - 27)
    ]
    if depth > 3 or not candidates:
        return []
    statistic, split = max(
        candidates, key=lambda candidate: (abs(candidate[0]), -candidate[1])
    )
    num_pairs = split * (len(rows) - split)
    if 10 * abs(statistic) < 9 * num_pairs:
        return []
    shift = (
        rows[split]["respondent_code"],
        rows[split]["period"],
        depth,
        statistic / num_pairs,
    )
    return [
        shift,
        *brute_force_splits(rows[:split], depth + 1),
        *brute_force_splits(rows[split:], depth + 1),
    ]


def test_level_shifts_match_brute_force(readings):
    rng = np.random.default_rng(1)
    all_series = [
        make_daily_readings(range(500), "ramp"),
        make_daily_readings([5] * 100, "constant"),
        make_daily_readings([1] * 28 + [2] * 27, "too short"),
        make_daily_readings([10**30] * 28 + [None] * 9 + [10**30 - 1] * 28, None),
    ]
    for index in range(25):
        levels = np.repeat(rng.integers(-10, 10, 5), rng.integers(15, 70, 5))
        spikes = 10**9 * (rng.random(len(levels)) < 0.01)
        all_series.append(
            make_daily_readings(
                levels + rng.integers(0, 3, len(levels)) + spikes, f"steps {index}"
            )
        )
    expected = Counter(
        shift for series in all_series for shift in brute_force_splits(series)
    )
    assert {depth for _, _, depth, _ in expected} == {1, 2, 3}
    assert (
        count_row_occurrences(
            level_shifts(readings(*all_series)),
            "respondent_code",
            "period",
            "depth",
            "strength",
        )
        == expected
    )


def test_seasonal_fit_matches_numpy(readings):
    rng = np.random.default_rng(2)
    noisy = [
        None if rng.random() < 0.2 else rng.normal(1000 + day, 50) for day in range(700)
    ]
    eligible = {"noisy": noisy, None: [*noisy, 7 * 10**9], "constant": [-4] * 365}
    weekdays = [
        day if (FIRST_DAY + timedelta(days=day)).weekday() < 5 else None
        for day in range(700)
    ]
    excluded = {"too short": range(364), "no weekends": weekdays}

    all_series = [
        make_daily_readings(amounts, name)
        for name, amounts in (eligible | excluded).items()
    ]
    fits = fit_seasonal_trend(readings(*all_series)).collect()
    assert {fit.respondent_code for fit in fits} == set(eligible)
    for fit in fits:
        rows = make_daily_readings(eligible[fit.respondent_code])
        years = np.array([(row["period"] - FIRST_DAY).days / 365.25 for row in rows])
        is_weekend = [row["period"].weekday() >= 5 for row in rows]
        features = np.column_stack(
            [
                years**0,
                years,
                np.sin(math.tau * years),
                np.cos(math.tau * years),
                is_weekend,
            ]
        )
        amounts = np.array([float(row["amount"]) for row in rows])
        coefficients = np.linalg.lstsq(features, amounts, rcond=None)[0]
        rmse = np.sqrt(np.mean((amounts - features @ coefficients) ** 2))
        assert fit.days == len(rows)
        assert list(fit[5:]) == pytest.approx(
            [*coefficients, rmse], rel=1e-7, abs=1e-7 * np.abs(amounts).max()
        )


@pytest.mark.parametrize("families_per_tile", [2, 3, 32])
def test_correlations_are_independent_of_tile_size(readings, families_per_tile):
    amounts = dict(zip("ABCDEFG", np.random.default_rng(3).integers(0, 100, (7, 40))))
    all_series = [make_daily_readings(amounts[code], fuel=code) for code in amounts]
    correlations = compute_family_correlations(
        readings(*all_series), families_per_tile=families_per_tile
    )
    rows = sorted(correlations.select("family_a", "family_b", "correlation").collect())
    assert [row[:2] for row in rows] == list(combinations(amounts, 2))
    assert [row[2] for row in rows] == pytest.approx(
        [np.corrcoef(amounts[a], amounts[b])[0, 1] for a, b, _ in rows]
    )


def backtest_from_christmas(df):
    return backtest(train(df, CHRISTMAS), df)


def test_forecast_outperforms_persistence_baseline(sample):
    result = backtest_from_christmas(sample)
    rows = result.forecasts.collect()
    actuals = {tuple(row[:5]): row.amount for row in sample.collect()}
    baseline = {
        key: actuals.get((*key[:4], key[4] - timedelta(days=1)))
        for key in actuals
        if key[4] >= CHRISTMAS
    }
    assert Counter(row[:7] for row in rows) == Counter(
        (*key, actuals[key], previous)
        for key, previous in baseline.items()
        if previous is not None
    )

    def compute_mean_error(column):
        pairs = [(float(row[column]), float(row.actual)) for row in rows]
        return np.mean(
            [
                abs(predicted - actual) / (abs(predicted) + abs(actual) or 1)
                for predicted, actual in pairs
            ]
        )

    assert result.model_error == pytest.approx(compute_mean_error("forecast"))
    assert result.baseline_error == pytest.approx(compute_mean_error("previous"))
    assert result.model_error < 0.95 * result.baseline_error


def test_forecast_does_not_leak_same_day_or_future_data(sample):
    new_year = date(2025, 1, 1)
    perturbed_df = sample.withColumn(
        "amount", when(col("period") >= new_year, 10**9).otherwise(col("amount"))
    )
    expected, actual = (
        {
            row[:5]: row.forecast
            for row in backtest_from_christmas(df).forecasts.collect()
            if row.period <= new_year
        }
        for df in (sample, perturbed_df)
    )
    assert actual == pytest.approx(expected, rel=1e-9)


def test_forecast_ignores_readings_before_lookback_window(sample):
    model = train(sample, CHRISTMAS)
    recent_df = sample.where(col("period") >= CHRISTMAS - LOOKBACK)
    assert count_row_occurrences(
        backtest(model, recent_df).forecasts
    ) == count_row_occurrences(backtest(model, sample).forecasts)


def test_forecast_falls_back_to_previous_day_without_training_data(readings):
    forecasts = backtest_from_christmas(
        readings(make_daily_readings([5, -8, 0, 3], first_day=CHRISTMAS))
    ).forecasts
    assert count_row_occurrences(forecasts, "forecast") == Counter([5, -8, 0])


def is_held_out(code):
    return hashlib.sha256(code.encode()).hexdigest()[0] in "0123"


def test_classifier_predicts_held_out_series_without_label_leakage(sample):
    result = classify_held_out(sample)
    rows = result.predictions.collect()
    long_series = (
        sample.groupBy(sample.columns[:4])
        .count()
        .where("count >= 60")
        .dropna(subset=sample.columns[:2])
    )
    expected = [
        row[:4]
        for row in long_series.collect()
        if is_held_out(row[0]) and row[1].split("-")[0] in FAMILIES
    ]
    assert Counter(row[:4] for row in rows) == Counter(expected)
    assert result.accuracy == pytest.approx(
        np.mean([row.fuel_family == row.predicted_family for row in rows])
    )
    assert result.accuracy >= 0.75

    in_held_out = col("respondent_code").isin({row.respondent_code for row in rows})
    wrong_label = when(in_held_out, concat(lit("GEO-"), "fuel_type_code")).otherwise(
        col("fuel_type_code")
    )
    relabelled = classify_held_out(
        sample.withColumn("fuel_type_code", wrong_label)
    ).predictions
    predicted = {
        (row[0], row[1].removeprefix("GEO-"), *row[2:4]): row.predicted_family
        for row in relabelled.collect()
    }
    assert all(predicted[row[:4]] == row.predicted_family for row in rows)


@pytest.mark.parametrize(
    ("trained_on", "predicted"), [([], "OTH"), (["NG"], "NG"), (["WAT"], "WAT")]
)
def test_classifier_handles_empty_or_single_class_training_set(
    readings, trained_on, predicted
):
    test_code = next(code for code in "ABCDEFGH" if is_held_out(code))
    train_code = next(code for code in "ABCDEFGH" if not is_held_out(code))
    df = readings(
        make_daily_readings([0] * 60, test_code),
        *[make_daily_readings(range(60), train_code, fuel) for fuel in trained_on],
    )
    assert count_row_occurrences(
        classify_held_out(df).predictions, "predicted_family"
    ) == Counter([predicted])


def test_clusters_explain_most_fuel_mix_variance(sample, generation):
    clustering = cluster_months(sample)
    shares = generation.div(generation.sum(axis=1), axis=0)
    assignments = (
        clustering.assignments.toPandas()
        .set_index(["respondent_code", "month"])
        .sort_index()
    )
    assert list(assignments.index) == list(shares.index)

    centroids = shares.groupby(assignments.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        shares.to_numpy() - centroids.loc[assignments.cluster_id].to_numpy(), axis=1
    )
    assert list(assignments.distance) == pytest.approx(list(distances), abs=1e-9)
    assert np.sum(distances**2) <= 0.5 * np.sum(
        (shares - shares.mean()).to_numpy() ** 2
    )
    for typical_mix in clustering.typical_mixes.collect():
        assert typical_mix.shares == pytest.approx(
            dict(centroids.loc[typical_mix.cluster_id])
        )


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_cluster_count_is_reduced_only_with_too_few_distinct_mixes(readings, distinct):
    gas_only = [
        make_daily_readings([amount], f"gas {amount}") for amount in range(1, 200)
    ]
    mixed_gas = [
        make_daily_readings([10**6], f"mixed {solar}") for solar in range(1, distinct)
    ]
    mixed_solar = [
        make_daily_readings([solar], f"mixed {solar}", "SUN")
        for solar in range(1, distinct)
    ]
    assignments = cluster_months(
        readings(*gas_only, *mixed_gas, *mixed_solar)
    ).assignments
    assert set(count_row_occurrences(assignments, "cluster_id")) == set(
        range(min(distinct, 5))
    )
    assert (
        len(
            count_row_occurrences(
                assignments.where(col("respondent_code").startswith("gas")),
                "cluster_id",
            )
        )
        == 1
    )


def assert_matches_exact_neighbors(neighbors, sums, codes, tolerance):
    unit_vectors = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -1)
    sorted_cosines = -np.sort(-cosines, axis=1)
    index_by_code = {code: i for i, code in enumerate(codes)}
    ranks = range(1, min(5, len(codes) - 1) + 1)

    assert sorted(row[:2] for row in neighbors) == sorted(
        (code, rank) for code in codes for rank in ranks
    )
    assert len({(row[0], row[2]) for row in neighbors}) == len(neighbors)
    for code, rank, peer, similarity in neighbors:
        assert similarity == pytest.approx(
            cosines[index_by_code[code], index_by_code[peer]], abs=1e-9
        )
        assert (
            -1e-9
            <= sorted_cosines[index_by_code[code], rank - 1] - similarity
            <= tolerance + 1e-9
        )


def test_peers_are_within_tolerance_on_sample(sample, generation):
    sums = generation.groupby("respondent_code").sum()
    assert_matches_exact_neighbors(
        similar_respondents(sample).collect(), sums.to_numpy(), list(sums.index), 0.01
    )


@pytest.mark.parametrize(
    ("size", "tolerance"),
    [(1, 0.01), (4, 0.01), (6, 0), (17, 0), (600, 0), (600, 0.02)],
)
@pytest.mark.parametrize("box_size", [16, 512])
def test_peers_match_brute_force(spark, size, tolerance, box_size):
    rng = np.random.default_rng(size)
    sums = rng.dirichlet([0.3] * len(FAMILIES), size) * 1000
    sums[: size // 3] = sums[0]
    codes = [f"R{i}" for i in range(size)]
    mixes = spark.createDataFrame(
        list(zip(codes, sums.tolist())), "code string, sums array<double>"
    )
    assert_matches_exact_neighbors(
        nearest_mixes(mixes, 5, tolerance, box_size).collect(), sums, codes, tolerance
    )


def test_outlook_is_consistent_across_aggregation_levels(sample):
    outlook = monthly_outlook(sample).toPandas()
    assert sorted(set(outlook.month)) == [
        date(2025 + month // 12, month % 12 + 1, 1) for month in range(1, 13)
    ]
    assert (
        (outlook.low <= outlook.forecast) & (outlook.forecast <= outlook.high)
    ).all()

    bottom_level = outlook[~outlook.all_respondents & ~outlook.all_fuels]
    for group_keys in (["respondent_code"], ["fuel_family"], []):
        level = outlook[outlook.all_respondents != ("respondent_code" in group_keys)]
        level = level[level.all_fuels != ("fuel_family" in group_keys)]
        expected = bottom_level.groupby(["month", *group_keys]).forecast.sum()
        assert dict(level.set_index(["month", *group_keys]).forecast) == pytest.approx(
            dict(expected)
        )


def test_outlook_accuracy_and_coverage_on_held_out_year(readings):
    rng = np.random.default_rng(4)
    days = [date(2021, 1, 1) + timedelta(days=offset) for offset in range(3 * 365)]
    months = np.array([12 * (day.year - 2021) + day.month - 1 for day in days])
    seasonality = 1 - 0.4 * np.cos(math.tau * np.arange(36) / 12)
    all_series, actuals = [
        make_daily_readings([500] * 400, "closed", "SUN", days[0])
    ], {}
    for i in range(40):
        rates = rng.uniform(500, 5000) * seasonality * rng.normal(1, 0.1, 36)
        train_amounts = rates[months[:730]] * np.where(rng.random(730) < 0.003, 1000, 1)
        all_series.append(make_daily_readings(train_amounts, f"R{i}", "SUN", days[0]))
        actuals |= {
            (f"R{i}", month - 23): rates[month] * np.sum(months == month)
            for month in range(24, 36)
        }

    rows = (
        monthly_outlook(readings(*all_series))
        .where("NOT all_respondents AND NOT all_fuels")
        .collect()
    )
    assert {(row.respondent_code, row.month.month) for row in rows} == set(actuals)
    outcomes = [(row, actuals[row.respondent_code, row.month.month]) for row in rows]
    assert (
        np.mean([abs(row.forecast - actual) / actual for row, actual in outcomes])
        < 0.12
    )
    assert (
        0.83
        <= np.mean([row.low <= actual <= row.high for row, actual in outcomes])
        <= 0.97
    )


@pytest.mark.parametrize("days", [737, 738], ids=["ends on the 6th", "ends on the 7th"])
def test_outlook_includes_weekly_and_null_key_series(readings, days):
    weekly = [None if day % 7 else 700 for day in range(days)]
    all_series = (
        make_daily_readings([10] * days),
        make_daily_readings(weekly, "weekly"),
        make_daily_readings([1] * days, None),
        make_daily_readings([2] * days, fuel=None),
    )
    rows = monthly_outlook(readings(*all_series)).where("all_fuels").collect()
    assert min(row.month for row in rows) == date(2025, 2, 1)
    per_day = {
        row[1:3]: row.forecast / 28 for row in rows if row.month == date(2025, 2, 1)
    }
    expected = {
        (False, "NY"): 12,
        (False, "weekly"): 100,
        (False, None): 1,
        (True, None): 113,
    }
    assert per_day == pytest.approx(expected, rel=0.03)


@pytest.mark.parametrize(("factor", "per_day"), [(10, 10), (None, 110)])
def test_spike_filter_can_be_disabled(readings, factor, per_day):
    outlook = monthly_outlook(
        readings(make_daily_readings([10] * 30 + [3110])), months=1, spike_factor=factor
    )
    assert outlook.first().forecast == pytest.approx(28 * per_day)


def test_outlook_accuracy_and_coverage_on_last_year_of_sample_history(spark, datasets):
    history = checkpoint(
        daily_readings(read_table(spark, datasets / "sf0.01", "generation_history"))
    )
    outlook = monthly_outlook(history.where("period < '2024-01-01'")).where(
        "all_fuels AND NOT all_respondents"
    )
    actuals = daily_megawatthours(history).groupBy(
        trunc("period", "month").alias("month"), "respondent_code"
    )
    df = outlook.join(
        actuals.agg(F.sum("megawatthours").cast("double").alias("truth")),
        ["month", "respondent_code"],
    )
    pdf = df.where("truth > 0").toPandas()
    assert len(pdf) > 50
    assert ((pdf.forecast - pdf.truth).abs() / pdf.truth).median() < 0.15
    assert pdf.truth.between(pdf.low, pdf.high).mean() > 0.75


def test_precision_is_preserved_for_large_amounts(readings):
    base = 10**30
    (outlier,) = find_sigma_clipped_outliers(
        readings(
            make_daily_readings([base + day % 2 for day in range(60)] + [base + 9])
        )
    ).collect()
    assert outlier.amount == base + 9
    correlated_series = [
        make_daily_readings([base + day % 3 for day in range(40)], fuel=fuel)
        for fuel in ("NG", "SUN")
    ]
    assert compute_family_correlations(
        readings(*correlated_series)
    ).first().correlation == pytest.approx(1)

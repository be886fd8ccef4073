"""Statistical models fitted to the full fact history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridtally.models import (
    classifier,
    mixes,
    next_day,
    outliers,
    outlook,
    peers,
    seasonal,
    shifts,
    smoothing,
)
from gridtally.operators.readings import PLANT, daily_readings
from gridtally.queries import shared_sql as sql
from gridtally.session import new_work_folder
from gridtally.sinks.table import Table
from gridtally.sources.dataset import read_facts, read_daily_readings

_NUMBERED_READINGS = f"""{sql.READINGS},
numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY {sql.SERIES_LIST}) AS series,
           row_number() OVER (PARTITION BY {sql.SERIES_LIST} ORDER BY period) AS n
    FROM readings)"""


SMOOTHED_LEVELS_SQL = f"""WITH RECURSIVE {_NUMBERED_READINGS},
smoothed(series, n, level, surprise) AS (
    SELECT series, n, amount::DOUBLE, NULL::DOUBLE FROM numbered WHERE n = 1
    UNION ALL
    SELECT later.series, later.n, 0.2 * amount::DOUBLE + 0.8 * level, amount::DOUBLE - level
    FROM smoothed JOIN numbered later ON later.series = smoothed.series AND later.n = smoothed.n + 1)
SELECT {sql.SERIES_LIST}, period, amount, level, surprise FROM numbered JOIN smoothed USING (series, n)"""


def smoothed_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' exponentially smoothed level and daily one-step-ahead residuals."""
    return smoothing.smoothed_levels(read_daily_readings(spark, data_dir))


OUTLIER_CLIPPING_SQL = f"""WITH RECURSIVE {_NUMBERED_READINGS},
passes(series, n, value, removed_in, score) AS (
    SELECT series, n, amount::DOUBLE, 0, 0::DOUBLE FROM numbered
    QUALIFY count(*) OVER (PARTITION BY series) >= 30
    UNION ALL
    SELECT series, n, value, removed_in + 1,
           (value - avg(value) OVER rest) / nullif(stddev_samp(value) OVER rest, 0)
    FROM passes WHERE abs(score) <= 4 AND removed_in < 10
    WINDOW rest AS (PARTITION BY series))
SELECT {sql.SERIES_LIST}, period, amount, removed_in, score
FROM numbered JOIN passes USING (series, n) WHERE abs(score) > 4"""


def outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in daily amounts by iterative sigma clipping, so a large spike cannot mask smaller ones."""
    return outliers.find_sigma_clipped_outliers(read_daily_readings(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained level shifts in each series' output, such as those caused by new or retired capacity."""
    return shifts.level_shifts(read_daily_readings(spark, data_dir))


def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regression per series to separate its trend from annual seasonality and the weekend effect."""
    return seasonal.fit_seasonal_trend(read_daily_readings(spark, data_dir))


def next_day_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 12, 25)
) -> DataFrame:
    """Return one-day-ahead forecasts from ``first_day`` onward, using a model trained on earlier days."""
    facts = read_facts(spark, data_dir)
    model = next_day.train(daily_readings(facts), first_day)
    recent_facts = facts.filter(facts.period >= first_day - next_day.LOOKBACK)
    return next_day.backtest(model, daily_readings(recent_facts)).forecasts


def fuel_family_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out series' predicted fuel family alongside the label derived from its fuel code."""
    return classifier.classify_held_out(
        read_daily_readings(spark, data_dir)
    ).predictions


def fuel_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five fuel mix clusters, store their centroids, and return the assignment for each respondent-month."""
    clustering = mixes.cluster_months(read_daily_readings(spark, data_dir))
    Table(
        spark, new_work_folder(spark, "typical-mixes"), mixes.TYPICAL_MIX_SCHEMA
    ).replace(clustering.typical_mixes)
    return clustering.assignments


def similar_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each respondent's five nearest neighbors by fuel mix, for benchmarking."""
    return peers.similar_respondents(read_daily_readings(spark, data_dir))


def reconciled_monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 12 months with 90% prediction intervals, reconciled across fuels, respondents and the total."""
    return outlook.monthly_outlook(read_daily_readings(spark, data_dir, PLANT))

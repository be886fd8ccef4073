"""Daily, monthly and yearly reports on the fact history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.analytics import daily, monthly
from gridtally.analytics.correlations import (
    FAMILY_GROUP_KEYS,
    compute_family_correlations,
)
from gridtally.functions.fuels import NAMED_FAMILIES
from gridtally.operators import rollup
from gridtally.operators.readings import PLANT
from gridtally.queries import shared_sql as sql
from gridtally.session import new_work_folder
from gridtally.sinks.table import Table
from gridtally.sources.dataset import read_facts, read_daily_readings

_MONTHLY_SERIES = f"""{sql.READINGS},
months AS (
    SELECT {sql.MONTH} AS month, {sql.SERIES_LIST}, count(*)::INT AS days, sum(amount) AS amount
    FROM readings GROUP BY ALL)"""
_SUCCESSIVE_READINGS = f"""{sql.READINGS},
successive AS (
    SELECT *, lag(amount) OVER earlier AS previous, (period - lag(period) OVER earlier)::INT AS apart
    FROM readings WINDOW earlier AS (PARTITION BY {sql.SERIES_LIST} ORDER BY period))"""


MONTHLY_ROLLUP_SQL = sql.rollup_sql("generation_facts")


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the full fact history by month, fuel, respondent and units."""
    return rollup.monthly_rollup(read_facts(spark, data_dir))


SORT_ROLLUP_SQL = f"""SELECT *, row_number() OVER (
    ORDER BY month NULLS LAST, amount_generated DESC NULLS FIRST, {sql.LABEL_LIST}) AS position
FROM ({MONTHLY_ROLLUP_SQL})"""


def sort_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the monthly rollup rows in published order: month ascending, then amount descending."""
    return rollup.numbered_rollup(monthly_rollup(spark, data_dir))


CORRECTED_MONTHLY_ROLLUP_SQL = f"""WITH {sql.READINGS},
chosen AS (
    SELECT *, amount * if(units ILIKE 'k%', 1, 1000) AS kilowatthours
    FROM readings
    WHERE lower(units) IN ('megawatthours', 'kilowatthours') AND strlen(units) = length(units)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY respondent_code, fuel_type_code, period ORDER BY {sql.ZONE_PREFERENCE}, kilowatthours DESC))
SELECT {sql.MONTH} AS month, respondent_code, fuel_type_code, count(*)::INT AS days,
       (sum(kilowatthours) * 0.001)::DECIMAL(38, 3) AS megawatthours
FROM chosen GROUP BY ALL"""


def corrected_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly megawatthour totals, deduplicated by day, to a table and read it back."""
    rollup_table = Table(
        spark, new_work_folder(spark, "corrected-rollup"), monthly.CORRECTED_SCHEMA
    )
    rollup_table.replace(
        monthly.corrected_rollup(read_daily_readings(spark, data_dir, PLANT))
    )
    return rollup_table.read()


FUEL_MIX_SHARE_SQL = f"""WITH {_MONTHLY_SERIES}
SELECT * EXCLUDE (days), amount::DOUBLE / sum(amount) FILTER (amount > 0) OVER peers AS share,
       (rank() OVER (peers ORDER BY amount DESC))::INT AS fuel_rank
FROM months
WINDOW peers AS (PARTITION BY month, respondent_code, timezone, units)"""


def fuel_mix_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fuel's share and rank in a respondent's monthly generation."""
    return monthly.fuel_mix_share(read_daily_readings(spark, data_dir))


TOP_RESPONDENTS_PER_FUEL_SQL = f"""WITH {sql.READINGS}
SELECT month, fuel_family, timezone, units,
       (row_number() OVER (PARTITION BY month, fuel_family, timezone, units
                           ORDER BY amount DESC, respondent_code))::INT AS place,
       respondent_code, amount
FROM (SELECT {sql.MONTH} AS month, {sql.FAMILY} AS fuel_family, timezone, units, respondent_code,
             sum(amount) AS amount
      FROM readings WHERE respondent_code IS NOT NULL AND fuel_type_code IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5"""


def top_respondents_per_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five respondents by generation for each fuel family and month."""
    return monthly.get_top_respondents(read_daily_readings(spark, data_dir))


MONTHLY_CHANGE_SQL = f"""WITH {_MONTHLY_SERIES},
keyed AS (SELECT *, to_json([{sql.SERIES_LIST}])::VARCHAR AS series FROM months)
SELECT now.* EXCLUDE (series), now.amount - last_month.amount AS month_change,
       now.amount - last_year.amount AS year_change,
       year_change::DOUBLE / nullif(abs(last_year.amount), 0) AS year_growth,
       sum(now.amount) OVER (PARTITION BY now.series, year(now.month) ORDER BY now.month) AS year_to_date
FROM keyed now
LEFT JOIN keyed last_month ON last_month.series = now.series AND last_month.month = now.month - INTERVAL 1 MONTH
LEFT JOIN keyed last_year ON last_year.series = now.series AND last_year.month = now.month - INTERVAL 1 YEAR"""


def monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year changes in generation, plus a year-to-date total."""
    return monthly.monthly_change(read_daily_readings(spark, data_dir))


CALENDAR_SUBTOTALS_SQL = """SELECT units, time_level,
       date_trunc(nullif(time_level, 'all'), period)::DATE AS time_start,
       grouping(respondent_code) = 1 AS all_respondents, respondent_code,
       grouping(fuel_type_code) = 1 AS all_fuels, fuel_type_code,
       count(*) AS fact_rows, sum(amount_generated) AS amount_generated
FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS time_level
      FROM generation_facts WHERE period IS NOT NULL)
GROUP BY units, time_level, time_start, CUBE (respondent_code, fuel_type_code)"""


def calendar_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts by month, quarter, year and all time, with subtotals over respondents and fuels."""
    return monthly.calendar_subtotals(read_facts(spark, data_dir))


_FAMILY_SUMS = ", ".join(
    f"sum(amount) FILTER (family = '{code}') AS {name}"
    for code, name in NAMED_FAMILIES.items()
)

DAILY_FUEL_PIVOT_SQL = f"""WITH {sql.READINGS}
SELECT period, respondent_code, timezone, units, {_FAMILY_SUMS},
       sum(amount) FILTER (family NOT IN {tuple(NAMED_FAMILIES)}) AS other_fuels, sum(amount) AS total,
       coalesce(sum(amount) FILTER (amount > 0 AND family IN ('WAT', 'WND', 'SUN', 'GEO')), 0)::DOUBLE
           / sum(amount) FILTER (amount > 0) AS renewable_share
FROM (SELECT *, coalesce({sql.FAMILY}, '') AS family FROM readings)
GROUP BY ALL"""


def daily_fuel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily readings to one column per fuel family, plus the renewable share, for dashboards."""
    return daily.pivot_by_fuel_family(
        read_daily_readings(spark, data_dir, daily.PIVOT_KEY)
    )


ROLLING_DAILY_STATS_SQL = f"""WITH {sql.READINGS}
SELECT *, (count(*) OVER week)::INT AS days_7, avg(amount) OVER week AS mean_7,
       (count(*) OVER four_weeks)::INT AS days_28, avg(amount) OVER four_weeks AS mean_28,
       max(amount) OVER four_weeks AS max_28
FROM readings
WINDOW week AS (PARTITION BY {sql.SERIES_LIST} ORDER BY period RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY {sql.SERIES_LIST} ORDER BY period RANGE INTERVAL 27 DAYS PRECEDING)"""


def rolling_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add trailing 7-day and 28-day statistics to each daily reading."""
    return daily.add_rolling_stats(read_daily_readings(spark, data_dir))


YEARLY_OUTPUT_PROFILE_SQL = f"""WITH {_SUCCESSIVE_READINGS}
SELECT {sql.SERIES_LIST}, year(period)::INT AS year, count(*)::INT AS days, max(amount) AS peak,
       first(period ORDER BY amount DESC, period) AS peak_day,
       list_sort(list(amount))[(days * 10 + 99) // 100] AS p10,
       list_sort(list(amount))[(days * 50 + 99) // 100] AS p50,
       list_sort(list(amount))[(days * 90 + 99) // 100] AS p90,
       max(abs(amount - previous)) FILTER (apart = 1) AS max_ramp
FROM successive
GROUP BY {sql.SERIES_LIST}, year"""


def yearly_output_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak day, exact daily output percentiles and maximum day-over-day ramp per series and year."""
    return daily.compute_yearly_profile(read_daily_readings(spark, data_dir))


FLAT_OUTPUT_SPELLS_SQL = f"""WITH {sql.READINGS}
SELECT {sql.SERIES_LIST}, min(period) AS first_day, max(period) AS last_day, count(*)::INT AS days, amount,
       if(amount = 0, 'zero_output', 'stuck') AS kind
FROM (SELECT *, period - (row_number() OVER (PARTITION BY {sql.SERIES_LIST}, amount ORDER BY period))::INT AS spell
      FROM readings)
GROUP BY {sql.SERIES_LIST}, amount, spell
HAVING days >= 5"""


def flat_output_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shutdowns and stuck meters: five or more consecutive days on which a series reports the same amount."""
    return daily.find_constant_runs(read_daily_readings(spark, data_dir))


FILL_SHORT_GAPS_SQL = f"""WITH {_SUCCESSIVE_READINGS}
SELECT {sql.SERIES_LIST}, period - apart + step::INT AS period, apart - 1 AS gap_days,
       previous::DOUBLE + (amount - previous)::DOUBLE * step / apart AS estimate
FROM (SELECT *, unnest(range(1, apart)) AS step FROM successive WHERE apart <= 8)"""


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate gaps of up to seven days so that missing days do not understate totals."""
    return daily.fill_short_gaps(read_daily_readings(spark, data_dir))


FUEL_CORRELATIONS_SQL = f"""WITH {sql.READINGS},
sums AS (
    SELECT respondent_code, timezone, units, to_json([respondent_code, timezone, units])::VARCHAR AS place,
           {sql.FAMILY} AS family, period, sum(amount) AS amount
    FROM readings WHERE fuel_type_code IS NOT NULL GROUP BY ALL)
SELECT a.respondent_code, a.timezone, a.units, a.family AS family_a, b.family AS family_b, count(*)::INT AS days,
       CASE WHEN min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount)
            THEN corr(a.amount, b.amount) END AS correlation
FROM sums a JOIN sums b ON a.place = b.place AND a.period = b.period AND a.family < b.family
GROUP BY ALL
HAVING days >= 30"""


def fuel_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily generation between fuel families for each respondent."""
    return compute_family_correlations(
        read_daily_readings(spark, data_dir, FAMILY_GROUP_KEYS)
    )

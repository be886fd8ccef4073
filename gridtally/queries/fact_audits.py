"""Data quality checks for missing, changed and overcounted data in the raw and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.audits import consistency, coverage, history, sketches
from gridtally.audits.drift import detect_schema_drift
from gridtally.audits.profile import profile_columns
from gridtally.operators.readings import ALL_ZONES, PLANT
from gridtally.queries import shared_sql as sql
from gridtally.schemas import FIELDS, TEXT
from gridtally.session import new_work_folder
from gridtally.sinks.table import Table
from gridtally.sources.dataset import read_facts, read_daily_readings, read_table

SCHEMA_DRIFT_PROFILE_SQL = f"""WITH {sql.RAW_RECORDS}
SELECT member.key AS json_key,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(member.type)
            ELSE 'number' END AS json_type,
       count(*) AS records, count(DISTINCT file_name) AS files,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       member.key IN {tuple(field.key for field in FIELDS)} AS mapped
FROM (FROM records WHERE json_type(element) = 'OBJECT'), json_each(element) member
GROUP BY ALL"""


def schema_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and types observed in the source, with their first and last load times."""
    return detect_schema_drift(read_table(spark, data_dir, "raw_documents"))


SOURCE_FACT_RECONCILIATION_SQL = f"""WITH {sql.facts_ctes("feed_records")},
sides AS (
    SELECT period, {sql.SERIES_LIST}, amount_generated, loaded_at, true AS is_fact FROM generation_facts
    WHERE period BETWEEN (SELECT min(period) FROM new_facts) AND (SELECT max(period) FROM new_facts)
    UNION ALL
    SELECT period, {sql.SERIES_LIST}, amount_generated, NULL, false FROM new_facts WHERE period IS NOT NULL)
SELECT period, {sql.SERIES_LIST}, max(amount_generated) FILTER (NOT is_fact) AS source_amount,
       first(amount_generated ORDER BY loaded_at DESC, amount_generated DESC NULLS LAST)
           FILTER (is_fact) AS fact_amount,
       CASE WHEN NOT bool_or(is_fact) THEN 'missing_in_facts' WHEN bool_and(is_fact) THEN 'missing_in_source'
            WHEN source_amount IS DISTINCT FROM fact_amount THEN 'amount_differs' END AS status
FROM sides
GROUP BY period, {sql.SERIES_LIST}
HAVING status IS NOT NULL"""


def source_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with the source to find missing records and revisions not yet fetched."""
    return coverage.reconcile_with_source(
        read_table(spark, data_dir, "feed_records"), read_facts(spark, data_dir)
    )


_RESPONDENT_DAYS = """delivered AS (
    SELECT respondent_code, period, count(*) AS fact_rows, min(loaded_at)::DATE - period AS lag,
           count(DISTINCT loaded_at) AS loads
    FROM generation_facts WHERE respondent_code IS NOT NULL AND period IS NOT NULL
    GROUP BY respondent_code, period)"""

MISSING_DAY_GAPS_SQL = f"""WITH {_RESPONDENT_DAYS},
expected AS (
    SELECT respondent_code, latest, unnest(generate_series(earliest, latest, INTERVAL 1 DAY))::DATE AS period
    FROM (SELECT respondent_code, min(period) AS earliest, max(max(period)) OVER () AS latest
          FROM delivered GROUP BY respondent_code)),
lacking AS (
    SELECT *, period - (row_number() OVER (PARTITION BY respondent_code ORDER BY period))::INT AS stretch
    FROM expected ANTI JOIN delivered USING (respondent_code, period))
SELECT respondent_code, min(period) AS gap_start, max(period) AS gap_end, count(*)::INT AS days,
       bool_or(period = latest) AS ongoing
FROM lacking GROUP BY respondent_code, stretch"""


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each respondent's missing date ranges, which the daily extract never backfills."""
    return coverage.missing_day_gaps(read_facts(spark, data_dir))


ARRIVAL_LAG_SQL = f"""WITH {_RESPONDENT_DAYS}
SELECT respondent_code, {sql.MONTH} AS month, count(*)::INT AS days,
       count(*) FILTER (lag <= 1)::INT AS on_time_days, avg(lag) AS mean_lag, max(lag)::INT AS max_lag,
       count(*) FILTER (loads > 1)::INT AS reloaded_days
FROM delivered GROUP BY ALL"""


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact table's arrival lag and number of reloaded days per respondent and month."""
    return coverage.arrival_lag(read_facts(spark, data_dir))


SPOT_CHECK_SAMPLE_SQL = f"""WITH {_RESPONDENT_DAYS}
SELECT respondent_code, period, fact_rows, count(*) OVER draw / least(count(*) OVER draw, 3) AS weight
FROM delivered
WINDOW draw AS (PARTITION BY respondent_code, {sql.MONTH})
QUALIFY row_number() OVER (draw ORDER BY sha256(respondent_code || '|' || period)) <= 3"""


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to three days per respondent and month to refetch and compare with the source."""
    return coverage.spot_check_sample(read_facts(spark, data_dir))


REVISION_HISTORY_SQL = f"""WITH loads AS (
    SELECT period, {sql.SERIES_LIST}, loaded_at, max(amount_generated) AS new_amount
    FROM generation_facts WHERE period IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT *, lag(new_amount) OVER earlier AS old_amount
    FROM loads
    WINDOW earlier AS (PARTITION BY period, {sql.SERIES_LIST} ORDER BY loaded_at)
    QUALIFY lag(loaded_at) OVER earlier IS NOT NULL AND new_amount IS DISTINCT FROM old_amount)
SELECT period, {sql.SERIES_LIST},
       (row_number() OVER (PARTITION BY period, {sql.SERIES_LIST} ORDER BY loaded_at))::INT AS revision,
       loaded_at, old_amount, new_amount
FROM changes"""


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of daily amounts revised by later loads."""
    return history.revision_history(read_facts(spark, data_dir))


LABEL_HISTORY_SQL = """WITH pairs AS (
    SELECT 'fuel' AS kind, fuel_type_code AS code, fuel_type_name AS name, loaded_at FROM generation_facts
    UNION ALL
    SELECT 'respondent', respondent_code, respondent_name, loaded_at FROM generation_facts),
in_force AS (
    SELECT kind, code, loaded_at, first(name ORDER BY uses DESC, name) AS name
    FROM (SELECT *, count(*) AS uses FROM pairs WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
    GROUP BY ALL),
changes AS (
    FROM in_force QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY kind, code ORDER BY loaded_at))
SELECT kind, code, (row_number() OVER versions)::INT AS version, name, loaded_at AS valid_from,
       lead(loaded_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY kind, code ORDER BY loaded_at)"""


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fuel and respondent names to an SCD Type 2 dimension table and return its contents."""
    dimension = Table(
        spark, new_work_folder(spark, "labels"), history.LABEL_HISTORY_SCHEMA
    )
    dimension.replace(history.label_history(read_facts(spark, data_dir)))
    return dimension.read()


ROLLUP_RESTATEMENT_SQL = f"""SELECT month, respondent_code, fuel_type_code, units,
       count(*) FILTER (late) AS late_rows, sum(amount_generated) FILTER (NOT late) AS amount_at_close,
       sum(amount_generated) AS amount_now, max(loaded_at) AS last_loaded_at
FROM (SELECT *, {sql.MONTH} AS month, loaded_at >= month + INTERVAL 1 MONTH + INTERVAL 1 DAY AS late
      FROM generation_facts WHERE period IS NOT NULL)
GROUP BY ALL
HAVING late_rows > 0"""


def rollup_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly totals at month-end close with the totals restated by late-arriving data."""
    return history.find_restatements(read_facts(spark, data_dir))


ROLLUP_OVERCOUNT_SQL = f"""WITH {sql.READINGS},
counted AS (
    SELECT period, respondent_code, units, amount_generated AS amount, 0 AS preference
    FROM generation_facts WHERE period IS NOT NULL
    UNION ALL
    SELECT period, respondent_code, units, amount, row_number() OVER (
        PARTITION BY period, respondent_code, fuel_type_code, units ORDER BY {sql.ZONE_PREFERENCE})
    FROM readings)
SELECT {sql.MONTH} AS month, respondent_code, units, count(*) FILTER (preference = 0) AS fact_rows,
       sum(amount) FILTER (preference = 0) AS published, sum(amount) FILTER (preference > 0) AS without_repeats,
       sum(amount) FILTER (preference = 1) AS one_zone
FROM counted GROUP BY ALL"""


def rollup_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate loads and multiple time zones inflate the published monthly totals."""
    return history.measure_overcount(read_facts(spark, data_dir))


ZONE_DISAGREEMENTS_SQL = f"""WITH {sql.READINGS}
SELECT period, respondent_code, fuel_type_code, units,
       first(timezone ORDER BY amount, timezone NULLS FIRST) AS low_zone, min(amount) AS low_amount,
       last(timezone ORDER BY amount, timezone NULLS FIRST) AS high_zone, max(amount) AS high_amount
FROM readings
GROUP BY ALL
HAVING (high_amount - low_amount) * 4 > max(abs(amount))"""


def zone_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a respondent's amounts for the same fuel differ by more than 25% across time zones."""
    return consistency.zone_disagreements(
        read_daily_readings(spark, data_dir, ALL_ZONES)
    )


MIXED_UNITS_SQL = f"""WITH {sql.READINGS}
SELECT month, respondent_code, fuel_type_code, count(*) AS distinct_units,
       last(units ORDER BY uses, units NULLS FIRST) AS main_units, (sum(uses) - max(uses))::BIGINT AS other_readings
FROM (SELECT {sql.MONTH} AS month, respondent_code, fuel_type_code, units, count(*) AS uses
      FROM readings GROUP BY ALL)
GROUP BY ALL
HAVING distinct_units > 1"""


def mixed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a respondent reported a fuel in multiple units, which splits its rollup total."""
    return consistency.mixed_units(read_daily_readings(spark, data_dir, PLANT))


FACT_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{field.column}' AS column_name, count(*) AS total_rows, count(*) - count(v) AS null_rows,
       count(DISTINCT v) AS distinct_values, min(v)::VARCHAR AS min_value, max(v)::VARCHAR AS max_value,
       count(*) FILTER ({field.type == TEXT} AND regexp_matches(v::VARCHAR, '^$|^ | $')) AS untidy_rows
FROM (SELECT {field.column} AS v FROM generation_facts)"""
    for field in FIELDS
)


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fact column: null count, distinct count, min/max, and empty or untrimmed strings."""
    return profile_columns(read_facts(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches of the fact table and use them to estimate distinct series and record counts."""
    summaries = Table(
        spark, new_work_folder(spark, "key-summaries"), sketches.KEY_SUMMARY_SCHEMA
    )
    summaries.append(sketches.build_key_summaries(read_facts(spark, data_dir)))
    return sketches.distinct_keys(summaries.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily amounts per fuel family, for setting validation thresholds."""
    return sketches.estimate_amount_quantiles(read_facts(spark, data_dir))


def approx_heavy_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find respondents that account for at least 0.5% of the fact table's rows."""
    return sketches.find_frequent_respondents(read_facts(spark, data_dir))

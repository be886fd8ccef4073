"""Queries that replay full tables through the streaming jobs in micro-batches and return the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.queries import shared_sql as sql
from gridtally.schemas import RECORD_KEY, ROLLUP_LABELS
from gridtally.session import new_work_folder
from gridtally.sources.dataset import stream_table
from gridtally.streaming import facts, monitors

_ANSWERS = "answers AS (SELECT DISTINCT * EXCLUDE (body) FROM api_responses)"


STREAM_MONTHLY_ROLLUP_SQL = f"""SELECT {sql.MONTH} AS month, {sql.LABEL_LIST},
       sum(amount_generated) AS amount_generated, count(*) AS fact_rows
FROM generation_facts GROUP BY ALL"""


def stream_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly rollup incrementally from the fact stream, without rescanning or dropping facts."""
    fact_stream = stream_table(
        spark,
        data_dir,
        "generation_facts",
        ["period", *ROLLUP_LABELS, "amount_generated"],
    )
    return facts.live_rollup(
        fact_stream, new_work_folder(spark, "live-rollup")
    ).catch_up()


STREAM_LATEST_READINGS_SQL = f"""SELECT {sql.SERIES_LIST}, period, amount_generated, loaded_at
FROM generation_facts
WHERE period IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY {sql.SERIES_LIST} ORDER BY period DESC, loaded_at DESC, amount_generated DESC NULLS LAST)"""


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest day and amount per series, without letting late data overwrite a newer reading."""
    fact_stream = stream_table(
        spark,
        data_dir,
        "generation_facts",
        [*RECORD_KEY, "amount_generated", "loaded_at"],
    )
    return facts.latest_readings(
        fact_stream, new_work_folder(spark, "board")
    ).catch_up()


STREAM_DROP_REPEATS_SQL = f"""WITH {sql.RAW_FACTS}
SELECT DISTINCT period, {sql.SERIES_LIST}, amount_generated FROM new_facts"""


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate facts from the raw stream so that a rerun does not double-count a day."""
    raw_stream = stream_table(spark, data_dir, "raw_documents")
    return (
        facts.distinct_facts(raw_stream, new_work_folder(spark, "distinct-facts"))
        .catch_up()
        .select(*facts.DEDUP_KEY)
    )


STREAM_API_HEALTH_SQL = f"""WITH {_ANSWERS}
SELECT time_bucket(INTERVAL 15 MINUTES, received_at) AS window_start, count(*) AS answers,
       count(*) FILTER (status >= 500) AS server_errors,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status IS NULL) AS connection_failures,
       avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM answers GROUP BY ALL"""


def stream_api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate API error counts and latency over 15-minute tumbling windows."""
    return monitors.api_health(
        _stream_api_responses(spark, data_dir), new_work_folder(spark, "api-health")
    ).catch_up()


STREAM_RUN_DEADLINE_SQL = f"""WITH {_ANSWERS}
SELECT run_id, respondent, count(received_at) AS ok_answers, max(received_at) AS last_ok_at,
       CASE WHEN ok_answers = 0 THEN 'unanswered'
            WHEN last_ok_at <= run_ts + INTERVAL 15 MINUTES THEN 'in_time' ELSE 'late' END AS verdict
FROM extract_runs LEFT JOIN (FROM answers WHERE status = 200) USING (run_id)
GROUP BY run_id, respondent, run_ts"""


def stream_run_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run against the 15-minute extract-to-load deadline, using the run and response streams."""
    run_stream = stream_table(spark, data_dir, "extract_runs")
    response_stream = _stream_api_responses(spark, data_dir)
    return (
        monitors.run_deadlines(
            run_stream, response_stream, new_work_folder(spark, "deadlines")
        )
        .catch_up()
        .drop("run_ts")
    )


STREAM_OUTAGE_EPISODES_SQL = f"""WITH {_ANSWERS},
failed AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER (ORDER BY received_at) + INTERVAL 5 MINUTES, true)
              AS opens
    FROM answers WHERE status IS NULL OR status >= 500)
SELECT min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS failures,
       count(DISTINCT run_id) AS runs_hit
FROM (SELECT *, sum(opens::INT) OVER (ORDER BY received_at) AS episode FROM failed)
GROUP BY episode"""


def stream_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize API failures across all runs into outages, starting a new one after a gap of over five minutes."""
    return monitors.outage_episodes(
        _stream_api_responses(spark, data_dir), new_work_folder(spark, "outages")
    ).catch_up()


def _stream_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [
        "run_id",
        "page_offset",
        "attempt",
        "received_at",
        "status",
        "elapsed_ms",
    ]
    return stream_table(spark, data_dir, "api_responses", columns)

"""Extract job queries, run against the responses recorded in ``api_responses``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtally.audits.runs import find_refetched_runs
from gridtally.functions.dates import to_naive_utc
from gridtally.operators import paging
from gridtally.operators.documents import (
    summarize_files,
    parse_files,
    with_envelope_counts,
)
from gridtally.plans.extract import Extract, find_missing_ranges, plan_runs
from gridtally.queries import shared_sql as sql
from gridtally.queries.fact_audits import MISSING_DAY_GAPS_SQL
from gridtally.queries.workspace import create_empty_stage, create_warehouse
from gridtally.session import new_work_folder
from gridtally.sinks.landing import land_pages
from gridtally.sources.api import ApiClient, HttpApiClient, RecordedApiClient
from gridtally.sources.dataset import read_facts, read_table
from gridtally.sources.http import Endpoint
from gridtally.sources.stage import list_files, read_stage

# Recursive CTE that replays each run's requests in order. Pass 2 resumes a failed run once.
_WALK = f"""answers AS MATERIALIZED (
    SELECT run_id, page_offset, attempt, status, doc, {sql.reported_total_sql("doc")} AS total
    FROM (SELECT DISTINCT run_id, page_offset, attempt, status, {sql.valid_json_sql("body")} AS doc
          FROM api_responses)),
walk(run_id, pass, page_offset, attempt, errors) AS (
    SELECT run_id, 1, 0::BIGINT, 1, 0 FROM extract_runs
    UNION ALL
    SELECT run_id, pass + fatal::INT, page_offset + if(good, 5000, 0), if(good, 1, attempt + 1),
           if(fatal, 0, errors + (NOT good)::INT)
    FROM (SELECT *, coalesce(status < 400 AND total IS NOT NULL, false) AS good,
                 NOT good AND NOT coalesce(status >= 500 AND errors < 2, false) AS fatal
          FROM walk LEFT JOIN answers USING (run_id, page_offset, attempt))
    WHERE CASE WHEN good THEN page_offset + 5000 < total WHEN fatal THEN pass = 1 ELSE true END),
requests AS (
    SELECT *, coalesce(status < 400 AND total IS NOT NULL, false) AS good
    FROM walk LEFT JOIN answers USING (run_id, page_offset, attempt)),
accepted AS (
    SELECT run_id, (page_offset // 5000)::INT AS page, respondent, page_offset, attempt, total, doc,
           coalesce(start_day, run_ts::DATE - 1) AS first_day, coalesce(end_day, first_day) AS last_day,
           concat_ws('_', strftime(run_ts, '%Y-%m-%d_%H-%M-%S'), first_day, respondent, page)
               || '.json' AS file_name
    FROM requests JOIN extract_runs USING (run_id)
    WHERE pass = 1 AND good)"""


EXTRACT_RUN_OUTCOMES_SQL = f"""WITH RECURSIVE {_WALK}
SELECT run_id, respondent, count(*)::INT AS requests, count(*) FILTER (status >= 500)::INT AS server_errors,
       count(*) FILTER (good)::INT AS pages,
       last(CASE WHEN good THEN 'complete' WHEN status IS NULL THEN 'no_connection'
                 WHEN status >= 500 THEN 'server_errors' WHEN status >= 400 THEN 'client_error'
                 ELSE 'bad_body' END ORDER BY page_offset, attempt) AS outcome
FROM requests JOIN extract_runs USING (run_id)
WHERE pass = 1
GROUP BY ALL"""


def extract_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's outcome and request count under the pagination and retry rules."""
    runs = _started_runs(spark, data_dir)
    responses = read_table(spark, data_dir, "api_responses")
    outcomes = paging.run_outcomes(runs, paging.page_steps(runs, responses))
    return outcomes.select(
        "run_id", "respondent", "requests", "server_errors", "pages", "outcome"
    )


PAGE_PROGRESS_SQL = f"""WITH RECURSIVE {_WALK}
SELECT run_id, page, respondent, first_day, total, least(total, page_offset + 5000) AS downloaded
FROM accepted"""


def page_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted page with the cumulative number of records downloaded and the reported total."""
    return _accepted_pages(spark, data_dir).select(
        "run_id", "page", "respondent", "first_day", "total", "downloaded"
    )


PAGED_API_SCAN_SQL = f"""WITH RECURSIVE {_WALK}
SELECT run_id, page, respondent, first_day, last_day, attempt - 1 AS retries, total,
       {sql.record_count_sql("doc")} AS records
FROM accepted"""


def paged_api_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per accepted API page with its request parameters, retries and actual record count."""
    pages = paging.with_bodies(
        _accepted_pages(spark, data_dir), read_table(spark, data_dir, "api_responses")
    )
    pages_with_counts = with_envelope_counts(pages.drop("total"), col("body"))
    columns = [
        "run_id",
        "page",
        "respondent",
        "first_day",
        "last_day",
        "retries",
        "total",
        "records",
    ]
    return pages_with_counts.select(columns).distinct()


LAND_JSON_PAGES_SQL = f"""WITH RECURSIVE {_WALK}
SELECT file_name, strlen(regexp_replace(doc, '[\\r\\n][ \\t\\r\\n]*', '', 'g')) AS size_bytes FROM accepted"""


def land_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each accepted page to its own single-line JSON file and return the file names and sizes."""
    stage = create_empty_stage(read_table(spark, data_dir, "extract_runs"))
    pages = paging.with_bodies(
        _accepted_pages(spark, data_dir), read_table(spark, data_dir, "api_responses")
    )
    land_pages(pages, stage)
    return list_files(spark, stage).select("file_name", "size_bytes")


EXTRACT_AND_LAND_SQL = f"""WITH RECURSIVE {_WALK}
SELECT run_id, page, file_name, total, {sql.record_count_sql("doc")} AS records FROM accepted"""


def extract_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all extract runs and return each landed file's reported total and record count."""
    extract = _run_extract(spark, data_dir, _recorded_api(spark, data_dir))
    file_summaries = summarize_files(parse_files(read_stage(spark, extract.stage)))
    page_log = extract.page_log.read().select("run_id", "page", "file_name")
    return file_summaries.join(page_log, "file_name").select(
        "run_id", "page", "file_name", "total", "records"
    )


RESUME_FAILED_EXTRACTS_SQL = f"""WITH RECURSIVE {_WALK}
SELECT run_id, min(page_offset) AS resume_offset, (min(page_offset) // 5000)::INT AS pages_before,
       count(*) FILTER (good)::INT AS pages_added, last(good ORDER BY page_offset, attempt) AS completed
FROM requests
WHERE pass = 2
GROUP BY run_id"""


def resume_failed_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job, resume each failed run once from its failed offset, and report the pages added."""
    extract = _run_extract(spark, data_dir, _recorded_api(spark, data_dir))
    return extract.resume_failed().select(
        "run_id",
        col("start_offset").alias("resume_offset"),
        extract.rules.pages_in(col("start_offset")).alias("pages_before"),
        col("pages").alias("pages_added"),
        (col("outcome") == paging.COMPLETE).alias("completed"),
    )


API_TO_MONTHLY_ROLLUP_SQL = f"""WITH RECURSIVE {_WALK},
{sql.records_cte("(SELECT file_name, doc FROM accepted)")},
{sql.facts_ctes("records")}
{sql.rollup_sql("new_facts")}"""


def api_to_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from empty tables: extract, land files, load, append facts, publish the rollup."""
    extract = _run_extract(spark, data_dir, _recorded_api(spark, data_dir))
    warehouse = create_warehouse(spark, data_dir)
    warehouse.load_and_refresh(extract.stage)
    return warehouse.rollup.read()


def extract_from_endpoint(
    spark: SparkSession,
    data_dir: str,
    endpoint: Endpoint,
    rules: paging.PagingRules = paging.DEFAULT_RULES,
) -> DataFrame:
    """Execute all extract runs against an HTTP endpoint and return each run's outcome."""
    api = HttpApiClient(
        endpoint,
        new_work_folder(spark, "answers"),
        spark.sparkContext.defaultParallelism,
    )
    extract = _run_extract(spark, data_dir, api, rules)
    return extract.run_log.read().select(
        "run_id", "respondent", "requests", "server_errors", "pages", "outcome"
    )


BACKFILL_RUN_PLAN_SQL = f"""SELECT respondent_code AS respondent, gap_start + skipped::INT AS start_day,
       least(gap_end, start_day + 30) AS end_day
FROM (SELECT *, unnest(range(0, days, 31)) AS skipped FROM ({MISSING_DAY_GAPS_SQL}))"""


def backfill_run_plan(
    spark: SparkSession, data_dir: str, run_ts: datetime | None = None
) -> DataFrame:
    """Plan extract runs of at most 31 days each to backfill all days missing from the fact table."""
    missing_ranges = find_missing_ranges(read_facts(spark, data_dir))
    return plan_runs(missing_ranges, to_naive_utc(run_ts)).select(
        "respondent", "start_day", "end_day"
    )


REFETCHING_RUNS_SQL = """WITH asked AS (
    SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day
    FROM (SELECT *, coalesce(start_day, run_ts::DATE - 1) AS first_day, coalesce(end_day, first_day) AS last_day
          FROM extract_runs))
SELECT run_id, respondent, first_day, last_day, count(*)::INT AS days, count(*) FILTER (turn > 1)::INT AS refetched_days
FROM (SELECT *, row_number() OVER (PARTITION BY respondent, day ORDER BY run_ts, run_id) AS turn FROM asked)
GROUP BY ALL
HAVING refetched_days > 0"""


def refetching_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that refetch days requested by an earlier run, which the fact table would double-count."""
    return find_refetched_runs(_started_runs(spark, data_dir))


def _started_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return paging.start_runs(read_table(spark, data_dir, "extract_runs"))


def _accepted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return paging.evaluate_runs(
        _started_runs(spark, data_dir), read_table(spark, data_dir, "api_responses")
    ).pages


def _recorded_api(spark: SparkSession, data_dir: str) -> ApiClient:
    return RecordedApiClient(read_table(spark, data_dir, "api_responses"))


def _run_extract(
    spark: SparkSession,
    data_dir: str,
    api: ApiClient,
    rules: paging.PagingRules = paging.DEFAULT_RULES,
) -> Extract:
    runs = read_table(spark, data_dir, "extract_runs")
    extract = Extract(
        spark, api, create_empty_stage(runs), new_work_folder(spark, "extract"), rules
    )
    extract.run(runs)
    return extract

"""Extract job: paginate through the API for many runs in parallel and land each accepted page as a file."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from gridtally.audits.coverage import missing_day_gaps
from gridtally.functions.dates import to_naive_utc, utc_literal
from gridtally.operators import paging
from gridtally.operators.paging import COMPLETE, DEFAULT_RULES, PagingRules
from gridtally.operators.relational import greatest_per_key, with_global_row_number
from gridtally.session import checkpoint
from gridtally.sinks.landing import land_pages
from gridtally.sinks.table import TimePartitioning, Table
from gridtally.sources.api import ApiClient
from gridtally.sources.stage import Stage

log = logging.getLogger(__name__)

WRITE_FAILED = "write_failed"

RUN_LOG_SCHEMA = (
    "run_id bigint, job int, run_ts timestamp_ntz, respondent string, first_day date, last_day date, "
    "start_offset bigint, start_attempt int, requests int, server_errors int, pages int, outcome string, "
    "stop_offset bigint, next_attempt int, error string"
)
PAGE_LOG_SCHEMA = "run_id bigint, run_ts timestamp_ntz, page int, file_name string, retries int, total bigint, downloaded bigint"


class Extract:
    """Fetches runs from an API into a stage and maintains two log tables under ``log_path``.

    ``run_log`` has one row each time a run is started or resumed, with the ``job`` number, outcome and
    stop offset. ``page_log`` has one row per landed page, with its retry count and the run's progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        api: ApiClient,
        stage: Stage,
        log_path: str,
        rules: PagingRules = DEFAULT_RULES,
    ) -> None:
        self.api = api
        self.stage = stage
        self.rules = rules
        self.run_log = Table(spark, f"{log_path}/runs", RUN_LOG_SCHEMA)
        self.page_log = Table(
            spark, f"{log_path}/pages", PAGE_LOG_SCHEMA, TimePartitioning("run_ts")
        )

    def run(self, runs: DataFrame) -> DataFrame:
        """Execute the ``runs`` that are not yet in the run log, and return their log rows.

        A failed run keeps its landed pages and does not stop other runs. Runs are fetched, landed and
        logged in batches, so an interrupted job does not repeat completed batches.
        """
        return self._in_waves(
            paging.start_runs(runs).join(self.run_log.read(), "run_id", "anti")
        )

    def resume_failed(self) -> DataFrame:
        """Resume each failed run from its stop offset with its server error count reset; return the log rows."""
        return self._in_waves(checkpoint(paging.restart_runs(self.failed_runs())))

    def failed_runs(self) -> DataFrame:
        """Return the latest log row for each incomplete run."""
        log_rows = self.run_log.read()
        latest = greatest_per_key(
            log_rows, ["run_id"], ["job", *log_rows.drop("run_id", "job").columns]
        )
        return latest.filter(col("outcome") != COMPLETE)

    def _in_waves(self, runs: DataFrame) -> DataFrame:
        start_version = self.run_log.version
        batch_size = self.api.runs_per_wave
        if batch_size is None or (n_runs := runs.count()) <= batch_size:
            self._fetch_and_land(runs, start_version + 1)
        else:
            numbered_runs = with_global_row_number(runs, ["run_ts", "run_id"], "turn")
            for batch_start in range(1, n_runs + 1, batch_size):
                batch = numbered_runs.filter(
                    col("turn").between(batch_start, batch_start + batch_size - 1)
                ).drop("turn")
                self._fetch_and_land(checkpoint(batch), start_version + 1)
        log_rows = self.run_log.added_since(start_version)
        _log_summary(log_rows)
        return log_rows

    def _fetch_and_land(self, runs: DataFrame, job_id: int) -> None:
        responses = self.api.answers(runs, self.rules)
        outcomes, pages = paging.evaluate_runs(runs, responses, self.rules)

        failed_writes = land_pages(paging.with_bodies(pages, responses), self.stage)
        if failed_writes.isEmpty():
            outcomes = outcomes.withColumn("error", lit(None))
        else:
            outcomes, pages = self._end_at_failed_writes(outcomes, pages, failed_writes)

        # Write the run log last, so a batch interrupted before that point is retried.
        self.page_log.append_missing(pages)
        self.run_log.append(outcomes.withColumn("job", lit(job_id)))

    def _end_at_failed_writes(
        self, outcomes: DataFrame, pages: DataFrame, failed_writes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Truncate runs at the page whose write failed, so that resuming refetches it."""
        failures = pages.join(failed_writes, ["run_id", "page"]).select(
            "run_id",
            col("page_offset").alias("failed_offset"),
            col("attempt").alias("failed_attempt"),
            "error",
        )
        failed = col("error").isNotNull()
        overrides = {
            "outcome": lit(WRITE_FAILED),
            "pages": self.rules.pages_in(col("failed_offset") - col("start_offset")),
            "stop_offset": col("failed_offset"),
            "next_attempt": col("failed_attempt") + 1,
        }
        outcomes = outcomes.join(failures, "run_id", "left").withColumns(
            {
                name: when(failed, value).otherwise(col(name))
                for name, value in overrides.items()
            }
        )
        landed = pages.join(failures, "run_id", "left").filter(
            ~failed | (col("page_offset") < col("failed_offset"))
        )
        return outcomes, landed


def find_missing_ranges(facts: DataFrame) -> DataFrame:
    """Return the date ranges missing from a fact table, in the format ``plan_runs`` expects."""
    gaps = missing_day_gaps(facts).select("respondent_code", "gap_start", "gap_end")
    return gaps.toDF("respondent", "start_day", "end_day")


def plan_runs(
    date_ranges: DataFrame, run_ts: datetime, days_per_run: int = 31
) -> DataFrame:
    """Convert rows of ``respondent``, ``start_day`` and ``end_day`` into runs that start at ``run_ts``.

    Pages within a run must be fetched sequentially, so long ranges are split into runs of ``days_per_run``
    days that are fetched in parallel. ``run_id`` is deterministic for the same ranges and ``run_ts``.
    """
    started_at = utc_literal(to_naive_utc(run_ts).replace(microsecond=0))
    day_offsets = sequence(lit(0), datediff("end_day", "start_day"), lit(days_per_run))
    first_day = date_add("start_day", col("skipped_days"))
    chunks = (
        date_ranges.filter(col("start_day") <= col("end_day"))
        .withColumn("skipped_days", explode(day_offsets))
        .groupBy("respondent", first_day.alias("first_day"))
        .agg(
            F.max(least("end_day", date_add(first_day, days_per_run - 1))).alias(
                "end_day"
            )
        )
    )
    return chunks.select(
        xxhash64(started_at, "respondent", "first_day").alias("run_id"),
        started_at.alias("run_ts"),
        "respondent",
        col("first_day").alias("start_day"),
        "end_day",
    )


def _log_summary(outcomes: DataFrame) -> None:
    totals = outcomes.groupBy("outcome").agg(
        count("*"), F.sum("pages"), F.sum("server_errors")
    )
    for outcome, runs, pages, server_errors in sorted(totals.collect()):
        level = logging.INFO if outcome == COMPLETE else logging.WARNING
        log.log(
            level,
            "%s: %d runs, %d pages landed, %d server errors",
            outcome,
            runs,
            pages,
            server_errors,
        )

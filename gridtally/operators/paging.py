"""Pagination and retry rules, evaluated for all runs at once.

A run starts at offset 0 and advances by one page size while the offset is below the total reported by its
latest page. Server errors are retried at the same offset until the run reaches ``max_server_errors``,
counted across all its pages. Any other failure ends the run immediately.

Runs are not simulated sequentially. Each offset is evaluated independently (``page_steps``), and a run ends
at the first offset that meets a stop condition (``run_outcomes``). Responses beyond that point are never
requested and do not affect the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    call_function,
    coalesce,
    col,
    date_sub,
    get,
    inline,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
)

from gridtally.functions.file_names import page_file_name
from gridtally.operators.documents import with_envelope_counts
from gridtally.operators.relational import top_n_per_key, with_join_hint
from gridtally.session import checkpoint

ACCEPTED = "accepted"
COMPLETE = "complete"
SERVER_ERRORS = "server_errors"
CLIENT_ERROR = "client_error"
NO_CONNECTION = "no_connection"
BAD_BODY = "bad_body"

RESPONSE_KEY = ("run_id", "page_offset", "attempt")


@dataclass(frozen=True)
class PagingRules:
    """The feed's page size and the retry policy for server errors."""

    page_size: int = 5000
    max_server_errors: int = 3
    retry_wait_seconds: float = 10

    def __post_init__(self) -> None:
        if self.page_size < 1 or self.max_server_errors < 1:
            raise ValueError("page_size and max_server_errors must be at least 1")

    def pages_in(self, record_count: Column) -> Column:
        """Return the number of full pages in ``record_count``. For an offset, this is the 0-based page index."""
        return call_function("div", record_count, lit(self.page_size)).cast("int")


DEFAULT_RULES = PagingRules()


class PagingResult(NamedTuple):
    outcomes: DataFrame
    pages: DataFrame


def is_server_error(status: Column) -> Column:
    return status >= 500


def is_client_error(status: Column) -> Column:
    return status.between(400, 499)


def start_runs(runs: DataFrame) -> DataFrame:
    """Initialize each run's date range and first request. The range defaults to the day before the run."""
    first_day = coalesce("start_day", date_sub(col("run_ts").cast("date"), 1))
    return runs.select(
        "run_id",
        "run_ts",
        "respondent",
        first_day.alias("first_day"),
        coalesce("end_day", first_day).alias("last_day"),
        lit(0).cast("bigint").alias("start_offset"),
        lit(1).alias("start_attempt"),
    )


def restart_runs(outcomes: DataFrame) -> DataFrame:
    """Return the failed runs from ``run_outcomes``, set to resume with the next attempt at their last offset."""
    return outcomes.filter(col("outcome") != COMPLETE).select(
        "run_id",
        "run_ts",
        "respondent",
        "first_day",
        "last_day",
        col("stop_offset").alias("start_offset"),
        col("next_attempt").alias("start_attempt"),
    )


def evaluate_runs(
    runs: DataFrame, responses: DataFrame, rules: PagingRules = DEFAULT_RULES
) -> PagingResult:
    """Compute ``run_outcomes`` and ``accepted_pages`` in a single pass over the responses."""
    steps = checkpoint(page_steps(runs, responses, rules))
    outcomes = checkpoint(run_outcomes(runs, steps, rules))
    return PagingResult(outcomes, accepted_pages(steps, outcomes, rules))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's key, ``verdict`` and reported ``total``. Bodies are parsed here and then dropped."""
    status = col("status")
    verdict = (
        when(status.isNull(), NO_CONNECTION)
        .when(is_server_error(status), SERVER_ERRORS)
        .when(is_client_error(status), CLIENT_ERROR)
        .when(col("total").isNull(), BAD_BODY)
        .otherwise(ACCEPTED)
    )
    with_total = with_envelope_counts(responses, when(status < 400, col("body")))
    return with_total.select(*RESPONSE_KEY, "total", verdict.alias("verdict"))


def page_steps(
    runs: DataFrame, responses: DataFrame, rules: PagingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the result at each offset of each run, assuming the run reaches that offset.

    Returns one row per run and offset: the number of consecutive server errors (``retries``) and the following
    ``attempt`` with its ``verdict`` and ``total``. A request with no response counts as a connection failure.
    """
    offset = col("page_offset")
    first_attempt = when(offset == col("start_offset"), col("start_attempt")).otherwise(
        1
    )
    eligible = (
        classify_responses(responses)
        .join(runs.select("run_id", "start_offset", "start_attempt"), "run_id")
        .filter(
            (offset >= col("start_offset")) & (pmod(offset, lit(rules.page_size)) == 0)
        )
        .withColumn("first_attempt", first_attempt)
    )

    # Every offset that can be requested needs a row, even without a response: each run's start offset, and
    # the offset after each page that reports more records.
    response = struct(offset, "first_attempt", "attempt", "verdict", "total")
    next_request = struct(
        (offset + rules.page_size).alias("page_offset"),
        lit(1).alias("first_attempt"),
        *[lit(None).alias(name) for name in ("attempt", "verdict", "total")],
    )
    requests = when(_has_next_page(rules), array(response, next_request)).otherwise(
        array(response)
    )
    first_requests = runs.select(
        "run_id",
        col("start_offset").alias("page_offset"),
        col("start_attempt").alias("first_attempt"),
    )
    candidates = eligible.select("run_id", inline(requests)).unionByName(
        first_requests, allowMissingColumns=True
    )

    attempts = [
        F.max(
            when(
                col("attempt") == col("first_attempt") + retry,
                struct("verdict", "total"),
            )
        )
        for retry in range(rules.max_server_errors)
    ]
    server_error_flags = transform(
        "tries", lambda attempt: attempt["verdict"].eqNullSafe(SERVER_ERRORS)
    )
    retries = array_position(array_append(server_error_flags, False), False) - 1
    final_attempt = get("tries", col("retries"))
    return (
        candidates.groupBy("run_id", "page_offset", "first_attempt")
        .agg(array(*attempts).alias("tries"))
        .withColumn("retries", retries.cast("int"))
        .select(
            "run_id",
            "page_offset",
            "retries",
            (col("first_attempt") + col("retries")).alias("attempt"),
            coalesce(final_attempt["verdict"], lit(NO_CONNECTION)).alias("verdict"),
            final_attempt["total"].alias("total"),
        )
    )


def run_outcomes(
    runs: DataFrame, steps: DataFrame, rules: PagingRules = DEFAULT_RULES
) -> DataFrame:
    """Determine how each run ended.

    Adds each run's counts of ``requests``, ``server_errors`` and accepted ``pages``, its ``outcome``,
    the ``stop_offset`` of its last request and the ``next_attempt`` at that offset.
    """
    max_errors = rules.max_server_errors
    # Each of these steps ends the run or adds a server error, so the run stops within the first max_errors of them.
    stop_candidates = steps.filter((col("retries") > 0) | ~_has_next_page(rules))
    cumulative_errors = F.sum("retries").over(
        Window.partitionBy("run_id").orderBy("page_offset")
    )
    terminal_steps = (
        top_n_per_key(stop_candidates, ["run_id"], ["page_offset"], max_errors)
        .withColumn("errors", cumulative_errors)
        .filter((col("errors") >= max_errors) | ~_has_next_page(rules))
        .groupBy("run_id")
        .agg(F.min(struct("page_offset", "attempt", "errors", "verdict")).alias("stop"))
        .select("run_id", "stop.*")
    )

    exhausted = col("errors") >= max_errors
    outcome = (
        when(exhausted, SERVER_ERRORS)
        .when(col("verdict") == ACCEPTED, COMPLETE)
        .otherwise(col("verdict"))
    )
    server_errors = least("errors", lit(max_errors))
    earlier_pages = rules.pages_in(col("page_offset") - col("start_offset"))
    terminal_requests = (~exhausted).cast("int")
    excess_errors = col("errors") - server_errors
    return runs.join(terminal_steps, "run_id").select(
        *runs.columns,
        (earlier_pages + server_errors + terminal_requests)
        .cast("int")
        .alias("requests"),
        server_errors.cast("int").alias("server_errors"),
        (earlier_pages + (outcome == COMPLETE).cast("int")).cast("int").alias("pages"),
        outcome.alias("outcome"),
        col("page_offset").alias("stop_offset"),
        (col("attempt") - excess_errors + terminal_requests)
        .cast("int")
        .alias("next_attempt"),
    )


def accepted_pages(
    steps: DataFrame, outcomes: DataFrame, rules: PagingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per accepted page, including pages from runs that later failed.

    ``downloaded`` is the cumulative number of records fetched through this page, out of the run's ``total``.
    """
    offset = col("page_offset")
    completes_run = (offset == col("stop_offset")) & (col("outcome") == COMPLETE)
    page = rules.pages_in(offset)
    return (
        steps.join(outcomes, "run_id")
        .filter((offset < col("stop_offset")) | completes_run)
        .select(
            *RESPONSE_KEY,
            page.alias("page"),
            "run_ts",
            "respondent",
            "first_day",
            "last_day",
            "retries",
            "total",
            least("total", offset + rules.page_size).alias("downloaded"),
            page_file_name(
                col("run_ts"), col("first_day"), col("respondent"), page
            ).alias("file_name"),
        )
    )


def with_bodies(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Join accepted pages to their API response ``body``. Duplicate responses produce duplicate rows.

    If the pages are small enough to broadcast, the bodies are not shuffled.
    """
    bodies = responses.filter(col("status") < 400).select(*RESPONSE_KEY, "body")
    return bodies.join(with_join_hint(checkpoint(pages)), list(RESPONSE_KEY))


def _has_next_page(rules: PagingRules) -> Column:
    """Return whether a response is an accepted page with more records after it."""
    return (col("verdict") == ACCEPTED) & (
        col("page_offset") < col("total") - rules.page_size
    )

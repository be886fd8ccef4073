"""Streaming monitors over API responses.

Responses may be duplicated or arrive days out of order. Duplicates are counted once and late data is never
dropped, so there is no watermark. Response bodies are never read.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from gridtally.functions.dates import utc_literal
from gridtally.operators.paging import RESPONSE_KEY, is_client_error, is_server_error
from gridtally.operators.relational import with_global_row_number
from gridtally.sinks.table import SourceOffset, TimePartitioning, Table
from gridtally.streaming.runner import (
    StreamingTable,
    StreamJob,
    upsert,
    create_upsert_table,
)

# The time between the daily extract and the daily load.
EXTRACT_DEADLINE = timedelta(minutes=15)

HEALTH_SCHEMA = (
    "window_start timestamp_ntz, answers bigint, server_errors bigint, client_errors bigint, "
    "connection_failures bigint, mean_elapsed_ms double, max_elapsed_ms bigint"
)
DEADLINE_SCHEMA = (
    "run_id bigint, respondent string, ok_answers bigint, last_ok_at timestamp_ntz, verdict string, "
    "run_ts timestamp_ntz"
)
INCIDENT_SCHEMA = (
    "first_at timestamp_ntz, last_at timestamp_ntz, failures bigint, runs_hit bigint"
)

_FAILURE_WINDOW_SCHEMA = "slot_start timestamp_ntz, run_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, failures bigint"


def api_health(
    answers: DataFrame, folder: str, window: str = "15 minutes"
) -> StreamingTable:
    """Maintain error counts and latency for each tumbling window that contains a response."""
    status = col("status")
    window_metrics = (
        _deduplicate_responses(answers)
        .groupBy(F.window("received_at", window))
        .agg(
            count("*").alias("answers"),
            count_if(is_server_error(status)).alias("server_errors"),
            count_if(is_client_error(status)).alias("client_errors"),
            count_if(status.isNull()).alias("connection_failures"),
            avg("elapsed_ms").alias("mean_elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
        .withColumn("window_start", col("window.start"))
    )
    return create_upsert_table(
        window_metrics,
        folder,
        HEALTH_SCHEMA,
        ["window_start"],
        TimePartitioning("window_start"),
    )


def run_deadlines(
    runs: DataFrame,
    answers: DataFrame,
    folder: str,
    deadline: timedelta = EXTRACT_DEADLINE,
) -> StreamingTable:
    """Classify each run as ``in_time``, ``late`` or ``unanswered`` based on its last HTTP 200 response.

    The two streams are unioned and aggregated by run. A stream-stream join would keep every response in state;
    the aggregate keeps one row per run, needs no watermark to report unanswered runs, and handles responses
    that arrive before their run.
    """
    ok_responses = _deduplicate_responses(answers.filter(col("status") == 200)).select(
        "run_id", "received_at"
    )
    events = runs.select("run_id", "run_ts", "respondent").unionByName(
        ok_responses, allowMissingColumns=True
    )
    deadline_status = (
        when(col("last_ok_at").isNull(), "unanswered")
        .when(col("last_ok_at") <= col("run_ts") + deadline, "in_time")
        .otherwise("late")
    )
    run_statuses = (
        events.groupBy("run_id")
        .agg(
            F.max("run_ts").alias("run_ts"),
            F.max("respondent").alias("respondent"),
            count("received_at").alias("ok_answers"),
            F.max("received_at").alias("last_ok_at"),
        )
        .filter(col("run_ts").isNotNull())
        .withColumn("verdict", deadline_status)
    )
    return create_upsert_table(
        run_statuses,
        folder,
        DEADLINE_SCHEMA,
        ["run_id", "run_ts"],
        TimePartitioning("run_ts"),
    )


def outage_episodes(
    answers: DataFrame, folder: str, gap: timedelta = timedelta(minutes=5)
) -> StreamingTable:
    """Sessionize server errors and connection failures across all runs into incidents.

    Consecutive failures at most ``gap`` apart belong to the same incident. An unkeyed session window would
    send all failures to one task. Instead, the stream aggregates them by run and tumbling window of length
    ``gap``, and each micro-batch re-merges the windows from the earliest incident it can affect. A
    late-arriving failure can therefore still merge two incidents.
    """
    spark = answers.sparkSession
    window_table = Table(
        spark, f"{folder}/slots", _FAILURE_WINDOW_SCHEMA, TimePartitioning("slot_start")
    )
    incident_table = Table(spark, f"{folder}/table", INCIDENT_SCHEMA)

    failures = _deduplicate_responses(
        answers.filter(col("status").isNull() | is_server_error(col("status")))
    )

    def write_batch(batch: DataFrame, offset: SourceOffset) -> None:
        updated_windows = upsert(window_table, ["slot_start", "run_id"], batch, offset)
        (earliest_failure_at,) = updated_windows.agg(F.min("first_at")).first()
        if earliest_failure_at is None:
            return
        unaffected_incidents = incident_table.read().filter(
            col("last_at") < utc_literal(earliest_failure_at - gap)
        )
        (cutoff,) = unaffected_incidents.agg(F.max("last_at")).first()
        windows_to_merge = window_table.read().filter(
            col("first_at") > utc_literal(cutoff or datetime.min)
        )
        incident_table.replace(
            unaffected_incidents.unionByName(
                merge_failure_windows(windows_to_merge, gap)
            ),
            offset,
        )

    job = StreamJob(
        "stream",
        aggregate_failures_by_window(failures, gap),
        write_batch,
        f"{folder}/checkpoint",
        "update",
    )
    return StreamingTable(incident_table, job)


def aggregate_failures_by_window(failures: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate failures by run and window. A window is ``gap`` long, so all its failures belong to one incident."""
    window = F.window("received_at", f"{gap // timedelta(microseconds=1)} microseconds")
    return (
        failures.groupBy(window, "run_id")
        .agg(
            *_time_range_aggs("received_at", "received_at"),
            count("*").alias("failures"),
        )
        .select(
            col("window.start").alias("slot_start"),
            "run_id",
            "first_at",
            "last_at",
            "failures",
        )
    )


def merge_failure_windows(failure_windows: DataFrame, gap: timedelta) -> DataFrame:
    """Merge the output of ``aggregate_failures_by_window`` into incidents matching ``INCIDENT_SCHEMA``.

    Only adjacent windows can be merged. A window starts an incident if it does not merge with the previous
    window, and ends one if it does not merge with the next, so starts and ends alternate in time order.
    """
    window_ranges = failure_windows.groupBy("slot_start").agg(
        *_time_range_aggs("first_at", "last_at")
    )
    window_starts = window_ranges.select(
        col("slot_start").alias("border"), col("first_at").alias("after")
    )
    window_ends = window_ranges.select(
        (col("slot_start") + gap).alias("border"), col("last_at").alias("before")
    )
    is_within_gap = coalesce(col("after") <= col("before") + gap, lit(False))
    closing_window = when(col("before").isNotNull(), col("border") - gap)
    opening_window = when(col("after").isNotNull(), col("border"))
    incident_boundaries = (
        window_starts.unionByName(window_ends, allowMissingColumns=True)
        .groupBy("border")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .filter(~is_within_gap)
        .select(
            "border",
            explode(array_compact(array(closing_window, opening_window))).alias(
                "slot_start"
            ),
        )
    )
    incident_windows = (
        with_global_row_number(incident_boundaries, ["slot_start", "border"])
        .groupBy(ceil(col("position") / 2).alias("episode"))
        .agg(
            sequence(F.min("slot_start"), F.max("slot_start"), lit(gap)).alias("slots")
        )
        .select("episode", explode("slots").alias("slot_start"))
    )
    return (
        failure_windows.join(incident_windows, "slot_start")
        .groupBy("episode")
        .agg(
            *_time_range_aggs("first_at", "last_at"),
            F.sum("failures").alias("failures"),
            count_distinct("run_id").alias("runs_hit"),
        )
        .drop("episode")
    )


def _deduplicate_responses(answers: DataFrame) -> DataFrame:
    return answers.drop("body").dropDuplicates(list(RESPONSE_KEY))


def _time_range_aggs(start_column: str, end_column: str) -> list[Column]:
    return [F.min(start_column).alias("first_at"), F.max(end_column).alias("last_at")]

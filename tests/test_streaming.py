"""Test streaming jobs by stopping them after each input batch and restarting them from their checkpoints."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gridtally.schemas import DATASET_TABLES
from gridtally.sinks.table import Table
from gridtally.streaming import facts, monitors
from tests.support import (
    LOADED_AT,
    make_api_response,
    count_row_occurrences,
    make_envelope,
    fact,
    make_df,
    record,
    run,
)

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / name), DATASET_TABLES[name])


@pytest.fixture
def deliver(spark, inbox):
    return lambda name, *rows: inbox(name).append(make_df(spark, rows, name))


@pytest.fixture
def catch_up(inbox, tmp_path):
    return lambda job, *names: job(
        *[inbox(name).read_stream() for name in names], str(tmp_path / "job")
    ).catch_up()


def at(minutes, seconds=0):
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def test_late_arriving_fact_updates_its_event_month(deliver, catch_up):
    def refresh_totals():
        return count_row_occurrences(
            catch_up(facts.live_rollup, "generation_facts"),
            "month",
            "amount_generated",
            "fact_rows",
        )

    deliver(
        "generation_facts",
        fact(date(2020, 1, 5), amount=None),
        fact(date(2024, 6, 1), amount=7),
    )
    assert refresh_totals() == Counter(
        [(date(2020, 1, 1), None, 1), (date(2024, 6, 1), 7, 1)]
    )
    deliver("generation_facts", fact(date(2020, 1, 6), amount=3), fact(None, amount=1))
    assert (
        refresh_totals()
        == refresh_totals()
        == Counter([(date(2020, 1, 1), 3, 2), (date(2024, 6, 1), 7, 1), (None, 1, 1)])
    )


def test_batch_replayed_after_failure_is_not_double_counted(
    deliver, catch_up, monkeypatch
):
    original_upsert = Table.upsert

    def upsert_and_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    deliver("generation_facts", fact(amount=1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "upsert", upsert_and_fail)
        catch_up(facts.live_rollup, "generation_facts")
    deliver("generation_facts", fact(amount=10))
    assert count_row_occurrences(
        catch_up(facts.live_rollup, "generation_facts"), "amount_generated"
    ) == Counter([11])


def test_job_runs_with_processing_time_trigger(deliver, inbox, tmp_path):
    rollup = facts.live_rollup(
        inbox("generation_facts").read_stream(), str(tmp_path / "job")
    )
    query = rollup.job.start(every="100 milliseconds")
    try:
        for expected_total in (100, 200):
            deliver("generation_facts", fact())
            query.processAllAvailable()
            assert count_row_occurrences(
                rollup.table.read(), "amount_generated"
            ) == Counter([expected_total])
    finally:
        query.stop()


@pytest.mark.parametrize(
    "replacements", [[fact(amount=2)], []], ids=["replaced", "deleted"]
)
def test_open_stream_fails_without_writing_after_source_rewrite(
    spark, deliver, inbox, tmp_path, replacements
):
    deliver("generation_facts", fact(amount=1))
    source = inbox("generation_facts")
    rollup = facts.live_rollup(source.read_stream(), str(tmp_path / "job"))
    rows_before = count_row_occurrences(rollup.catch_up())
    source.replace_keys(
        source.read().select("period"), make_df(spark, replacements, "generation_facts")
    )
    with pytest.raises(StreamingQueryException, match="was rewritten"):
        rollup.catch_up()
    assert count_row_occurrences(rollup.table.read()) == rows_before


def test_single_key_update_rewrites_one_bucket_of_latest_readings(
    deliver, inbox, tmp_path
):
    deliver("generation_facts", *[fact(respondent=f"R{i}") for i in range(100)])
    latest = facts.latest_readings(
        inbox("generation_facts").read_stream(), str(tmp_path / "job"), buckets=8
    )
    latest.catch_up()
    folders_before = set(latest.table.current_folders())
    deliver("generation_facts", fact(date(2024, 2, 1), respondent="R7", amount=1))
    assert count_row_occurrences(latest.catch_up(), "amount_generated") == {
        100: 99,
        1: 1,
    }
    assert (
        len(folders_before),
        len(set(latest.table.current_folders()) - folders_before),
    ) == (8, 1)


def test_latest_readings_are_not_overwritten_by_older_facts(deliver, catch_up):
    deliver(
        "generation_facts",
        fact(amount=5),
        fact(fuel="WAT", amount=6),
        fact(fuel=None, amount=7),
    )
    catch_up(facts.latest_readings, "generation_facts")
    late_fact = fact(date(2024, 1, 1), amount=50, loaded_at=NOON)
    deliver(
        "generation_facts",
        late_fact,
        fact(None, amount=51),
        fact(fuel="WAT", amount=None, loaded_at=NOON),
    )
    latest_df = catch_up(facts.latest_readings, "generation_facts")
    assert count_row_occurrences(
        latest_df, "fuel_type_code", "amount_generated"
    ) == Counter([("NG", 5), ("WAT", None), (None, 7)])


def test_deduplicates_across_restarts_and_keeps_revisions(
    spark, tmp_path, deliver, catch_up
):
    for name, values in {
        "first": ["13", "13", "n/a"],
        "rerun": [12.5, "14", "n/a", None],
    }.items():
        document = make_envelope(*[record(value=value) for value in values])
        deliver(
            "raw_documents",
            {"file_name": name, "json_data": document, "loaded_at": LOADED_AT},
        )
        deduplicated_df = catch_up(facts.distinct_facts, "raw_documents")
    assert count_row_occurrences(deduplicated_df, "amount_generated") == Counter(
        [13, 14, None]
    )
    assert count_row_occurrences(
        facts.get_quarantine_table(spark, str(tmp_path / "job")).read(), "file_name"
    ) == Counter(["first", "rerun"])


def test_api_health_deduplicates_responses_regardless_of_lateness(deliver, catch_up):
    failure = make_api_response(1, status=None, elapsed_ms=None, received_at=at(14, 59))
    deliver(
        "api_responses",
        failure,
        make_api_response(2, status=503, received_at=at(15)),
        make_api_response(3, received_at=at(100_005)),
    )
    catch_up(monitors.api_health, "api_responses")
    deliver(
        "api_responses",
        failure,
        make_api_response(4, status=429, elapsed_ms=150, received_at=at(29)),
    )
    assert sorted(catch_up(monitors.api_health, "api_responses").collect()) == [
        (at(0), 1, 0, 0, 1, None, None),
        (at(15), 2, 1, 1, 0, 100.0, 150),
        (at(100_005), 1, 0, 0, 0, 50.0, 50),
    ]


def test_run_deadlines_handle_out_of_order_events_and_update_verdicts(
    deliver, catch_up
):
    def refresh_verdicts():
        return count_row_occurrences(
            catch_up(monitors.run_deadlines, "extract_runs", "api_responses"),
            "run_id",
            "ok_answers",
            "verdict",
        )

    deliver(
        "api_responses",
        make_api_response(1, received_at=at(15)),
        make_api_response(2, received_at=at(1)),
        make_api_response(9),
    )
    deliver("extract_runs", run(2, run_ts=NOON))
    assert refresh_verdicts() == Counter([(2, 1, "in_time")])
    deliver(
        "api_responses",
        make_api_response(1, received_at=at(15)),
        make_api_response(2, 5000, received_at=at(15, 1)),
    )
    deliver("api_responses", make_api_response(3, status=204))
    deliver("extract_runs", run(1, run_ts=NOON), run(3, run_ts=NOON))
    assert refresh_verdicts() == Counter(
        [(1, 1, "in_time"), (2, 2, "late"), (3, 0, "unanswered")]
    )


def test_late_arriving_failure_merges_two_outage_episodes(deliver, catch_up):
    def process_failures(*failures):
        rows = [
            make_api_response(run_id, int(ts.timestamp()), status=500, received_at=ts)
            for run_id, ts in failures
        ]
        deliver("api_responses", make_api_response(0), *rows)
        return sorted(catch_up(monitors.outage_episodes, "api_responses").collect())

    unchanged_episode = (at(-60), at(-60), 1, 1)
    assert process_failures() == []
    assert process_failures(
        (1, at(-60)), (1, at(0)), (2, at(0)), (1, at(10)), (1, at(15, 1))
    ) == [
        unchanged_episode,
        (at(0), at(0), 2, 2),
        (at(10), at(10), 1, 1),
        (at(15, 1), at(15, 1), 1, 1),
    ]
    assert process_failures((3, at(5)), (1, at(10))) == [
        unchanged_episode,
        (at(0), at(10), 4, 3),
        (at(15, 1), at(15, 1), 1, 1),
    ]

"""Tests for pagination, the extract job and the HTTP client. No test opens a socket, and the API key is fake."""

import io
import math
from collections import Counter
from datetime import date, datetime
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.errors import PythonException

from gridtally.operators import paging
from gridtally.operators.paging import PagingRules
from gridtally.plans.extract import Extract, plan_runs
from gridtally.plans.warehouse import Warehouse
from gridtally.queries.extracts import EXTRACT_RUN_OUTCOMES_SQL, extract_from_endpoint
from gridtally.sources import http
from gridtally.sources.api import HttpApiClient, RecordedApiClient
from gridtally.sources.http import RateLimitedConnection, Endpoint
from gridtally.sources.stage import Stage, list_files
from tests.awkward_data import generate_edge_case_tables
from tests.object_store import make_object_store
from tests.support import (
    make_api_response,
    assert_matches_sql,
    count_row_occurrences,
    make_envelope,
    get_file_mtimes,
    make_df,
    record,
    run,
    write_dataset,
)

URL = "https://feed.invalid/data"
FAKE_API_KEY = "not/a real+key"
NO_WAIT_RULES = PagingRules(retry_wait_seconds=0)
SAMPLE_RUN = {
    "run_id": 1,
    "respondent": "NY",
    "first_day": date(2024, 2, 29),
    "last_day": date(2024, 3, 1),
    "start_offset": 0,
    "start_attempt": 1,
}


def make_responses(run_id, *pages):
    """Build API responses from one list of attempts per page: each is a status or, on success, the total as a string."""

    def to_status_and_body(spec):
        return (
            (200, make_envelope(record(), total=spec))
            if isinstance(spec, str)
            else (spec, None)
        )

    return [
        make_api_response(run_id, 5000 * page, attempt, *to_status_and_body(spec))
        for page, specs in enumerate(pages)
        for attempt, spec in enumerate(specs, start=1)
    ]


def make_fake_transport(responses):
    """Return a transport that replays the recorded responses."""
    responses_by_request_id = {
        "{run_id}_{page_offset}_{attempt}".format_map(row): row for row in responses
    }

    def transport(url, headers, timeout):
        response = responses_by_request_id.get(headers["X-Request-Id"])
        if response is None or response["status"] is None:
            raise ConnectionError(f"cannot reach {url}")
        return response["status"], (response["body"] or "").encode()

    return transport


def make_recorded_extract(spark, tmp_path, responses):
    api = RecordedApiClient(make_df(spark, responses, "api_responses"))
    return Extract(
        spark, api, Stage.at(spark, str(tmp_path / "stage")), str(tmp_path / "log")
    )


def test_run_outcomes_follow_paging_rules(spark):
    cases = [
        ([["0"], ["0"]], (1, 0, 1, "complete")),
        ([["5000"], ["5000"]], (1, 0, 1, "complete")),
        ([["5001"], ["5001"]], (2, 0, 2, "complete")),
        ([["6000"], ["11000"], ["11000"]], (3, 0, 3, "complete")),
        ([["12001"], ["3"], ["12001"]], (2, 0, 2, "complete")),
        ([[500, 503, "1"]], (3, 2, 1, "complete")),
        ([[500, 500, 500, "1"]], (3, 3, 0, "server_errors")),
        ([[500, "12001"], [500, "12001"], [500, "12001"]], (5, 3, 2, "server_errors")),
        ([[500, 500, "12001"], [500, 500, 403]], (4, 3, 1, "server_errors")),
        ([[429, "1"]], (1, 0, 0, "client_error")),
        ([[500, None, "1"]], (2, 1, 0, "no_connection")),
        ([["12001"], [], ["12001"]], (2, 0, 1, "no_connection")),
        ([], (1, 0, 0, "no_connection")),
        ([[204, "1"]], (1, 0, 0, "bad_body")),
        ([["unknown"]], (1, 0, 0, "bad_body")),
    ]
    runs_df = paging.start_runs(
        make_df(spark, [run(run_id) for run_id in range(len(cases))], "extract_runs")
    )
    responses = [
        row
        for run_id, (pages, _) in enumerate(cases)
        for row in make_responses(run_id, *pages)
    ]
    outcomes_df = paging.run_outcomes(
        runs_df,
        paging.page_steps(runs_df, make_df(spark, responses * 2, "api_responses")),
    )
    actual = (
        outcomes_df.orderBy("run_id")
        .select("requests", "server_errors", "pages", "outcome")
        .collect()
    )
    assert actual == [expected for _, expected in cases]


def test_daily_run_stages_previous_day_in_timestamped_files(spark, tmp_path):
    extract = make_recorded_extract(
        spark, tmp_path, make_responses(1, [503, "5001"], ["5001"])
    )
    extract.run(make_df(spark, [run(1)], "extract_runs"))
    file_names = [f"2024-03-01_16-10-00_2024-02-29_NY_{page}.json" for page in (0, 1)]
    assert sorted(path.name for path in (tmp_path / "stage").iterdir()) == file_names
    logged_pages = count_row_occurrences(
        extract.page_log.read(), "file_name", "retries", "downloaded"
    )
    assert logged_pages == Counter([(file_names[0], 1, 5000), (file_names[1], 0, 5001)])


def test_failed_run_is_logged_and_resumes_from_stop_offset(spark, tmp_path, caplog):
    responses = make_responses(
        1, ["12001"], [429, 500, 500, "12001"], [None, "12001"]
    ) + make_responses(2, ["1"])
    runs_df = make_df(spark, [run(1), run(2, "CA")], "extract_runs")
    make_recorded_extract(spark, tmp_path, responses).run(runs_df)
    assert "client_error: 1 runs, 1 pages landed" in caplog.text
    initial_mtimes = get_file_mtimes(tmp_path / "stage")

    extract = make_recorded_extract(spark, tmp_path, responses)
    assert extract.run(runs_df).isEmpty()
    assert count_row_occurrences(
        extract.resume_failed(), "start_offset", "pages", "outcome"
    ) == Counter([(5000, 1, "no_connection")])
    assert count_row_occurrences(
        extract.failed_runs(), "run_id", "stop_offset"
    ) == Counter([(1, 10000)])
    assert count_row_occurrences(
        extract.resume_failed(), "start_offset", "pages", "outcome"
    ) == Counter([(10000, 1, "complete")])
    assert extract.failed_runs().isEmpty()
    assert initial_mtimes.items() < get_file_mtimes(tmp_path / "stage").items()
    assert count_row_occurrences(extract.page_log.read(), "run_id", "page") == Counter(
        [(1, 0), (1, 1), (1, 2), (2, 0)]
    )


def test_run_resumes_after_write_failure(spark, tmp_path):
    conflicting_dir = tmp_path / "stage" / "2024-03-01_16-10-00_2024-02-29_NY_1.json"
    conflicting_dir.mkdir(parents=True)
    extract = make_recorded_extract(
        spark, tmp_path, make_responses(1, ["12001"], ["12001", "12001"], ["12001"])
    )
    (failed_run,) = extract.run(make_df(spark, [run(1)], "extract_runs")).collect()
    assert (failed_run.outcome, failed_run.pages, failed_run.stop_offset) == (
        "write_failed",
        1,
        5000,
    )
    assert "folder" in failed_run.error
    assert count_row_occurrences(extract.page_log.read(), "page") == Counter([0])

    conflicting_dir.rmdir()
    assert count_row_occurrences(
        extract.resume_failed(), "pages", "outcome"
    ) == Counter([(2, "complete")])
    assert len(get_file_mtimes(tmp_path / "stage")) == 3


@pytest.mark.parametrize(
    "rules", [NO_WAIT_RULES, PagingRules(2500, 2, 0)], ids=["default", "other rules"]
)
def test_http_client_requests_match_paging_rules(spark, tmp_path, rules):
    tables = generate_edge_case_tables()
    runs_df = make_df(spark, tables["extract_runs"], "extract_runs")
    endpoint = Endpoint(
        URL, None, math.inf, transport=make_fake_transport(tables["api_responses"])
    )
    started_runs_df = paging.start_runs(runs_df)

    live_df = HttpApiClient(endpoint, str(tmp_path), connections=3).answers(
        started_runs_df, rules
    )
    recorded_df = make_df(spark, tables["api_responses"], "api_responses")
    outcomes = [
        paging.evaluate_runs(started_runs_df, responses_df, rules).outcomes
        for responses_df in (live_df, recorded_df)
    ]
    assert count_row_occurrences(outcomes[0]) == count_row_occurrences(outcomes[1])
    assert count_row_occurrences(live_df, "run_id") == dict(
        outcomes[1].select("run_id", "requests").collect()
    )


def test_interrupted_extract_keeps_completed_batches_in_object_store_without_refetching(
    spark, tmp_path
):
    responses = [
        row for run_id in range(5) for row in make_responses(run_id, ["5001"], ["5001"])
    ]
    runs_df = make_df(
        spark, [run(run_id, f"R{run_id}") for run_id in range(5)], "extract_runs"
    )
    stage = Stage(
        "bucket/stage", shards=2, filesystem=make_object_store(tmp_path / "objects")
    )

    def make_extract(*blocked_run_ids):
        fake_transport = make_fake_transport(responses)

        def transport(url, headers, timeout):
            if headers["X-Request-Id"].startswith(blocked_run_ids):
                raise RuntimeError("this run must not be asked for")
            return fake_transport(url, headers, timeout)

        api = HttpApiClient(
            Endpoint(URL, None, math.inf, transport=transport),
            str(tmp_path / "answers"),
            2,
            runs_per_wave=2,
        )
        return Extract(spark, api, stage, str(tmp_path / "log"))

    with pytest.raises(PythonException, match="must not be asked"):
        make_extract("3").run(runs_df)
    assert list_files(spark, stage).count() == 4
    assert count_row_occurrences(
        make_extract("0", "1").run(runs_df), "run_id", "outcome"
    ) == {(run_id, "complete"): 1 for run_id in (2, 3, 4)}

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert [warehouse.load_new_files(stage) for _ in range(2)] == [True, False]
    assert count_row_occurrences(
        warehouse.raw.read(), "file_name"
    ) == count_row_occurrences(make_extract().page_log.read(), "file_name")
    assert len(get_file_mtimes(tmp_path / "objects")) == 10


def test_stage_resolves_filesystem_from_uri():
    filesystem, path = Stage("mock:///bucket/stage/").open()
    assert (filesystem.type_name, path) == ("mock", "bucket/stage")


def test_live_extract_outcomes_match_recorded_responses(spark, tmp_path):
    tables = generate_edge_case_tables()
    endpoint = Endpoint(
        URL, None, math.inf, transport=make_fake_transport(tables["api_responses"])
    )
    outcomes_df = extract_from_endpoint(
        spark, str(write_dataset(tmp_path, tables)), endpoint, NO_WAIT_RULES
    )
    assert_matches_sql(outcomes_df, EXTRACT_RUN_OUTCOMES_SQL, tmp_path)


def test_request_has_expected_query_params_and_does_not_leak_api_key(
    monkeypatch, caplog
):
    monkeypatch.setenv("GRIDTALLY_API_KEY", FAKE_API_KEY)
    caplog.set_level("INFO", logger="gridtally")
    sent_params = []

    def transport(url, headers, timeout):
        sent_params.append(dict(parse_qsl(urlsplit(url).query)))
        if len(sent_params) == 2:
            raise ConnectionError(f"cannot reach {url}")
        return 200, make_envelope({"echo": [url, FAKE_API_KEY]}, total=5001).encode()

    endpoint = Endpoint(URL, requests_per_second=math.inf, transport=transport)
    responses = list(RateLimitedConnection(endpoint, NO_WAIT_RULES).follow(SAMPLE_RUN))
    assert sent_params[1] == {
        "api_key": FAKE_API_KEY,
        "frequency": "daily",
        "data[0]": "value",
        "offset": "5000",
        "length": "5000",
        "start": "2024-02-29",
        "end": "2024-03-01",
        "facets[respondent][]": "NY",
    }
    assert [row["status"] for row in responses] == [200, None]
    assert "request 1_5000_1 got no answer" in caplog.text
    assert "real" not in f"{responses} {endpoint} {caplog.text}"


def test_missing_api_key_raises(monkeypatch):
    monkeypatch.delenv("GRIDTALLY_API_KEY", raising=False)
    with pytest.raises(RuntimeError, match="GRIDTALLY_API_KEY"):
        RateLimitedConnection(Endpoint(URL), NO_WAIT_RULES)


def test_requests_respect_rate_limit_and_retry_delay(monkeypatch):
    class Clock:
        now = 0.0

        def monotonic(self):
            return self.now

        def sleep(self, seconds):
            self.now += seconds

    clock = Clock()
    monkeypatch.setattr(http, "time", clock)
    endpoint = Endpoint(
        URL,
        None,
        2.0,
        transport=make_fake_transport(
            make_responses(1, ["12001"], [500, "12001"], ["12001"])
        ),
    )
    assert [
        clock.now
        for _ in RateLimitedConnection(endpoint, PagingRules(), shared_by=4).follow(
            SAMPLE_RUN
        )
    ] == [0, 2, 12, 14]


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(request, timeout):
        raise HTTPError(request.full_url, 503, "busy", {}, io.BytesIO(b"later"))

    monkeypatch.setattr(http, "urlopen", raise_http_error)
    assert http.http_get(URL, {}, 1) == (503, b"later")


def test_plan_runs_splits_long_date_range(spark):
    requested_runs = [run(start_day=date(2024, 1, 1), end_day=date(2024, 1, 21))] * 2
    planned_df = plan_runs(
        make_df(spark, requested_runs, "extract_runs"),
        datetime(2025, 1, 1, 1, 2, 3, 4),
        days_per_run=10,
    )
    expected_ranges = [
        (date(2024, 1, first), date(2024, 1, last))
        for first, last in [(1, 10), (11, 20), (21, 21)]
    ]
    assert count_row_occurrences(planned_df, "start_day", "end_day") == Counter(
        expected_ranges
    )
    assert len(count_row_occurrences(planned_df, "run_id")) == 3
    assert set(count_row_occurrences(planned_df, "run_ts")) == {
        datetime(2025, 1, 1, 1, 2, 3)
    }

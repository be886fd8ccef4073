"""Executor-side HTTP client that fetches the pages for one partition of runs."""

from __future__ import annotations

import json
import logging
import os
import re
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from decimal import Decimal
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa

from gridtally.functions.dates import to_naive_utc
from gridtally.operators.paging import PagingRules

log = logging.getLogger(__name__)

# Takes (url, headers, timeout) and returns (status, body). Raises OSError if no response is received.
Transport = Callable[[str, Mapping[str, str], float], tuple[int, bytes]]

_ANSWER = pa.schema(
    {
        "run_id": pa.int64(),
        "page_offset": pa.int64(),
        "attempt": pa.int32(),
        "received_at": pa.timestamp("us"),
        "status": pa.int32(),
        "elapsed_ms": pa.int64(),
        "body": pa.string(),
    }
)
_CHARACTERS_PER_BATCH = 4 * 2**20


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, bytes]:
    try:
        with urlopen(Request(url, headers=dict(headers)), timeout=timeout) as response:
            return response.status, response.read()
    except HTTPError as error:
        with error:
            return error.code, error.read()


@dataclass(frozen=True)
class Endpoint:
    """The API's URL and request settings.

    Executors read the API key from the environment variable named by ``key_variable``, so it never appears in
    query plans, rows or messages. Use None if the API needs no key. ``extra_parameters`` are sent with every
    request; include a sort order to prevent overlapping pages.
    """

    url: str
    key_variable: str | None = "GRIDTALLY_API_KEY"
    requests_per_second: float = 2.0
    timeout_seconds: float = 120.0
    frequency: str = "daily"
    measures: tuple[str, ...] = ("value",)
    extra_parameters: tuple[tuple[str, str], ...] = ()
    transport: Transport = http_get

    def page_url(
        self, run: Mapping, offset: int, page_size: int, key: str | None
    ) -> str:
        # Query parameter names are defined by the API.
        parameters = [
            *([("api_key", key)] if key else []),
            ("frequency", self.frequency),
            *[
                (f"data[{index}]", measure)
                for index, measure in enumerate(self.measures)
            ],
            ("offset", offset),
            ("length", page_size),
            ("start", run["first_day"]),
            ("end", run["last_day"]),
            ("facets[respondent][]", run["respondent"]),
            *self.extra_parameters,
        ]
        return f"{self.url}?{urlencode(parameters)}"


class RateLimitedConnection:
    """Sends requests sequentially, throttled to its share of the endpoint's rate limit."""

    def __init__(
        self, endpoint: Endpoint, rules: PagingRules, shared_by: int = 1
    ) -> None:
        self._endpoint = endpoint
        self._rules = rules
        self._key = _get_api_key(endpoint.key_variable)
        self._spacing = shared_by / endpoint.requests_per_second
        self._not_before = time.monotonic()

    def follow(self, run: Mapping) -> Iterator[dict]:
        """Paginate through one run, retrying server errors, and yield each response as it arrives."""
        offset = run["start_offset"]
        attempt = run["start_attempt"]
        retries_left = self._rules.max_server_errors - 1
        while True:
            response = self._ask(run, offset, attempt)
            yield response
            status = response["status"]
            if status is None:
                return
            if status >= 500 and retries_left:
                retries_left = retries_left - 1
                attempt = attempt + 1
                self._not_before = max(
                    self._not_before, time.monotonic() + self._rules.retry_wait_seconds
                )
            elif (
                status < 400
                and _parse_total_count(response["body"])
                > offset + self._rules.page_size
            ):
                offset = offset + self._rules.page_size
                attempt = 1
            else:
                return

    def _ask(self, run: Mapping, offset: int, attempt: int) -> dict:
        time.sleep(max(0.0, self._not_before - time.monotonic()))
        sent_at = time.monotonic()
        self._not_before = sent_at + self._spacing

        request_id = f"{run['run_id']}_{offset}_{attempt}"
        url = self._endpoint.page_url(run, offset, self._rules.page_size, self._key)
        response = {
            "run_id": run["run_id"],
            "page_offset": offset,
            "attempt": attempt,
            "status": None,
        }
        try:
            status, body = self._endpoint.transport(
                url, {"X-Request-Id": request_id}, self._endpoint.timeout_seconds
            )
        except (OSError, HTTPException) as error:
            # Log only the exception type: the message may include the URL, which contains the API key.
            log.info("request %s got no answer: %s", request_id, type(error).__name__)
        else:
            log.info("request %s: status %d", request_id, status)
            elapsed_ms = int((time.monotonic() - sent_at) * 1000)
            response |= {
                "status": status,
                "elapsed_ms": elapsed_ms,
                "body": self._as_text(body),
            }
        return response | {"received_at": to_naive_utc()}

    def _as_text(self, body: bytes) -> str | None:
        """Decode the body and redact the API key, which the server may echo. Return None for invalid UTF-8."""
        try:
            text = body.decode("utf-8-sig")
        except UnicodeDecodeError:
            return None
        if self._key:
            for key_variant in (
                self._key,
                quote_plus(self._key),
                json.dumps(self._key)[1:-1],
            ):
                text = text.replace(key_variant, "REDACTED")
        return text


def fetch_runs(
    endpoint: Endpoint,
    rules: PagingRules,
    connections: int,
    runs: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fetch runs over one of ``connections`` parallel connections, buffering only a few pages at a time."""
    connection = RateLimitedConnection(endpoint, rules, connections)
    for batch in runs:
        responses, buffered_chars = [], 0
        for response in (
            response for run in batch.to_pylist() for response in connection.follow(run)
        ):
            responses.append(response)
            buffered_chars += len(response.get("body") or "")
            if buffered_chars >= _CHARACTERS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(responses, _ANSWER)
                responses, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(responses, _ANSWER)


def _get_api_key(env_var: str | None) -> str | None:
    if env_var is not None and not os.environ.get(env_var):
        raise RuntimeError(
            f"the executors have no API key in the environment variable {env_var}"
        )
    return env_var and os.environ[env_var]


def _parse_total_count(body: str | None) -> int:
    """Return the total record count reported by a valid page, or 0 for any other body, which ends pagination."""
    try:
        envelope = json.loads(
            body,
            object_pairs_hook=_reject_duplicate_keys,
            parse_float=Decimal,
            parse_constant=int,
        )
        total = envelope["response"]["total"]
        text = f"{total.normalize():f}" if isinstance(total, Decimal) else str(total)
    except (ValueError, TypeError, KeyError, ArithmeticError, RecursionError):
        return 0
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else 0


def _reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("an object repeats a key")
    return members

"""Live and recorded clients for the paginated API.

Both clients turn runs into a table of responses (``schemas.RESPONSE_SCHEMA``). Responses are interpreted in
one place, ``operators.paging``, so a replayed run has exactly the same outcome as the live run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame

from gridtally.operators.paging import PagingRules
from gridtally.operators.relational import fits_broadcast
from gridtally.schemas import RESPONSE_SCHEMA
from gridtally.sinks.table import Table
from gridtally.sources.http import Endpoint, fetch_runs


class ApiClient(Protocol):
    # Batch size: how many runs an extract completes and logs before starting more. None means a single batch.
    runs_per_wave: int | None

    def answers(self, runs: DataFrame, rules: PagingRules) -> DataFrame:
        """Return all responses for ``runs``, and possibly others. Reading the result never repeats a request."""


@dataclass(frozen=True)
class RecordedApiClient:
    """Replays recorded responses. No requests are sent, so retries need no backoff."""

    recording: DataFrame
    runs_per_wave: int | None = None

    def answers(self, runs: DataFrame, rules: PagingRules) -> DataFrame:
        run_ids = runs.select("run_id")
        # Filtering by run avoids parsing unrelated responses, but is not worth shuffling the response bodies.
        if fits_broadcast(run_ids):
            return self.recording.join(run_ids.hint("broadcast"), "run_id", "semi")
        return self.recording


@dataclass(frozen=True)
class HttpApiClient:
    """Fetches responses over HTTP using ``connections`` tasks that share the endpoint's rate limit.

    Each batch of responses is appended to the table at ``recording_path`` before it is processed. That table
    also feeds the stream monitors and later replays. A failure repeats at most one batch of requests.
    """

    endpoint: Endpoint
    recording_path: str
    connections: int = 8
    runs_per_wave: int = 500

    def answers(self, runs: DataFrame, rules: PagingRules) -> DataFrame:
        recording = Table(runs.sparkSession, self.recording_path, RESPONSE_SCHEMA)
        fetch = partial(fetch_runs, self.endpoint, rules, self.connections)
        previous_version = recording.version
        recording.append(
            runs.repartition(self.connections, "run_id").mapInArrow(
                fetch, RESPONSE_SCHEMA
            )
        )
        return recording.added_since(previous_version)

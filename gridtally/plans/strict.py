"""All-or-nothing fact loads, for tables where completeness matters more than freshness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_string, lit, when

from gridtally.functions.dates import utc_literal
from gridtally.operators.records import OK, bad_records, cast_raw, select_valid_facts
from gridtally.operators.relational import with_join_hint
from gridtally.plans.warehouse import RefreshResult, Warehouse
from gridtally.schemas import AMOUNT, RAW_SCHEMA
from gridtally.session import cached, checkpoint
from gridtally.sinks.table import SourceOffset

LOAD_LOG_SCHEMA = (
    "loaded_at timestamp_ntz, documents bigint, records bigint, bad_records bigint, committed boolean, "
    f"facts_appended bigint, amount_appended {AMOUNT}, reason string"
)

_REPLAYS = "replays"


class StrictLoads:
    """A strict replacement for ``Warehouse.append_new_facts``. A load is all raw rows with the same ``loaded_at``.

    A load with any bad record is rejected without blocking other loads. ``log`` records each load's validation
    result, and ``rejected`` holds the raw rows of rejected loads, with the reason, until they are replayed.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.log = warehouse.table("load_log", LOAD_LOG_SCHEMA)
        self.rejected = warehouse.table(
            "quarantine/loads", f"{RAW_SCHEMA}, reason string"
        )
        self.replayed = warehouse.table("replayed_loads", "loaded_at timestamp_ntz")

    def refresh(self) -> RefreshResult:
        """Refresh like ``Warehouse.refresh``, but commit or reject each pending load as a whole."""
        return RefreshResult(self.append_new_facts(), self.warehouse.publish_rollup())

    def append_new_facts(self) -> int:
        """Validate and write the pending loads, and return their raw row count."""
        return self.warehouse.consume_raw(self._store)

    def replay(self, loaded_at: datetime | None = None) -> None:
        """Commit one rejected load, or all by default, and quarantine the bad records. A rerun is a no-op.

        The selected loads are recorded first, so the next call can complete an interrupted replay.
        """
        self._finish_replay()
        is_selected = (
            lit(True)
            if loaded_at is None
            else col("loaded_at") == utc_literal(loaded_at)
        )
        rejected_loads = self.rejected.read().filter(is_selected).select("loaded_at")
        if not rejected_loads.isEmpty():
            self.replayed.append(rejected_loads.distinct())
            self._finish_replay()
        elif (
            loaded_at is not None and self.replayed.read().filter(is_selected).isEmpty()
        ):
            raise LookupError(f"no load of {loaded_at} was rejected")

    def _finish_replay(self) -> None:
        offset = SourceOffset(_REPLAYS, self.replayed.version)
        if offset.position == (self.rejected.position(_REPLAYS) or 0):
            return
        loads = self.replayed.added_since(offset.position - 1)
        raw = self.rejected.read_keys(loads).drop("reason")
        with cached(cast_raw(raw, self.warehouse.fields)) as records:
            validation_results = checkpoint(validate_loads(raw, records, lenient=True))
            self.warehouse.append_records(records, offset)
        self.log.replace_keys(loads, validation_results, offset)
        self.rejected.replace_keys(loads, self.rejected.read().limit(0), offset)

    def _store(self, raw: DataFrame, offset: SourceOffset) -> None:
        with cached(self.warehouse.cast_pending(raw)) as records:
            validation_results = checkpoint(validate_loads(raw, records))
            load_statuses = with_join_hint(
                validation_results.select("loaded_at", "committed", "reason")
            )
            accepted = records.join(load_statuses, "loaded_at").filter("committed")
            self.warehouse.facts.append(select_valid_facts(accepted), offset)
            self.warehouse.bad_records.append(
                bad_records(accepted).hint("rebalance"), offset
            )
        self.rejected.append(
            raw.join(load_statuses, "loaded_at").filter(~col("committed")), offset
        )
        self.log.append(validation_results, offset)


def validate_loads(
    raw: DataFrame, records: DataFrame, lenient: bool = False
) -> DataFrame:
    """Return one ``LOAD_LOG_SCHEMA`` row per load, computed from its raw rows and their cast records.

    ``lenient`` accepts every load, excluding its bad records. A non-JSON raw row has no records, so none count as bad.
    """
    is_bad = col("status") != OK
    error_message = format_string(
        "%s, record %d: %s '%s'", "file_name", "pos", "status", "bad_text"
    )
    document_counts = raw.groupBy("loaded_at").agg(count("*").alias("documents"))
    record_stats = (
        records.dropna(subset="pos")
        .groupBy("loaded_at")
        .agg(
            count("*").alias("records"),
            count_if(is_bad).alias("bad_records"),
            F.sum(when(~is_bad, col("amount_generated"))).alias("amount"),
            F.min(when(is_bad, error_message)).alias("reason"),
        )
    )
    committed = (col("bad_records") == 0) | lit(lenient)
    return (
        document_counts.join(record_stats, "loaded_at", "left")
        .fillna(0, ["records", "bad_records"])
        .select(
            "loaded_at",
            "documents",
            "records",
            "bad_records",
            committed.alias("committed"),
            when(committed, col("records") - col("bad_records"))
            .otherwise(0)
            .alias("facts_appended"),
            when(committed, col("amount")).alias("amount_appended"),
            "reason",
        )
    )

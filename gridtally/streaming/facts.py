"""Tables maintained incrementally from the fact and raw document streams.

Facts can arrive months late and must still be counted, so there is no watermark. Each job's result is
independent of input order and micro-batch boundaries, and it resumes from its folder after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtally.operators.filters import get_affected_days
from gridtally.operators.records import (
    BAD_RECORD_SCHEMA,
    bad_records,
    cast_raw,
    select_valid_facts,
)
from gridtally.operators.relational import greatest_per_key, null_safe_join
from gridtally.operators.rollup import rollup_with_counts
from gridtally.schemas import (
    AMOUNT,
    FACT_SCHEMA,
    RECORD_KEY,
    ROLLUP_KEY,
    ROLLUP_SCHEMA,
    SERIES,
    text_schema,
)
from gridtally.session import cached, checkpoint
from gridtally.sinks.table import (
    HashPartitioning,
    Grain,
    SourceOffset,
    TimePartitioning,
    Table,
)
from gridtally.streaming.runner import StreamingTable, StreamJob, create_upsert_table

LATEST_READINGS_SCHEMA = f"{text_schema(SERIES)}, period date, amount_generated {AMOUNT}, loaded_at timestamp_ntz"
DEDUP_KEY = (*RECORD_KEY, "amount_generated")


def live_rollup(facts: DataFrame, folder: str) -> StreamingTable:
    """Maintain the monthly rollup with ``fact_rows`` counts. A micro-batch rewrites only the affected months."""
    schema = f"{ROLLUP_SCHEMA}, fact_rows bigint"
    return create_upsert_table(
        rollup_with_counts(facts), folder, schema, ROLLUP_KEY, TimePartitioning("month")
    )


def latest_readings(facts: DataFrame, folder: str, buckets: int = 16) -> StreamingTable:
    """Maintain the latest day and amount per series. Late rows for older days never overwrite newer readings.

    Series are hashed into ``buckets`` partitions, and a micro-batch rewrites only the affected partitions.
    """
    dated_facts = facts.filter(col("period").isNotNull())
    latest_facts = greatest_per_key(
        dated_facts, SERIES, ["period", "loaded_at", "amount_generated"]
    )
    return create_upsert_table(
        latest_facts,
        folder,
        LATEST_READINGS_SCHEMA,
        SERIES,
        HashPartitioning(SERIES, buckets),
    )


def distinct_facts(
    raw: DataFrame, folder: str, grain: Grain = "month"
) -> StreamingTable:
    """Extract and deduplicate facts from raw documents, so rerunning an extract does not double-count a day.

    Duplicates share the same period, series and amount; a revised amount is a new fact. Each micro-batch is
    anti-joined against the target table, reading only the affected day or month partitions. A state store
    would have to retain an uncompressed second copy of every fact indefinitely.
    """
    facts = Table(
        raw.sparkSession,
        f"{folder}/table",
        FACT_SCHEMA,
        TimePartitioning("period", grain),
    )
    quarantine = get_quarantine_table(raw.sparkSession, folder)
    non_key_columns = [name for name in facts.schema.names if name not in DEDUP_KEY]

    def write_batch(batch: DataFrame, offset: SourceOffset) -> None:
        with cached(batch) as records:
            incoming_facts = checkpoint(
                greatest_per_key(
                    select_valid_facts(records), DEDUP_KEY, non_key_columns
                )
            )
            quarantine.append(bad_records(records).hint("rebalance"), offset)
        existing_facts = facts.read_keys(get_affected_days(incoming_facts))
        facts.append(
            null_safe_join(
                incoming_facts, existing_facts.hint("merge"), DEDUP_KEY, "anti"
            ),
            offset,
        )

    return StreamingTable(
        facts, StreamJob("stream", cast_raw(raw), write_batch, f"{folder}/checkpoint")
    )


def get_quarantine_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of bad records that ``distinct_facts`` quarantines under ``folder``."""
    return Table(spark, f"{folder}/quarantine", BAD_RECORD_SCHEMA)

"""Tables maintained by upserting new facts instead of rebuilding. A merge reads only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from gridtally.operators.filters import get_affected_days
from gridtally.operators.records import (
    BAD_RECORD_SCHEMA,
    bad_records,
    cast_raw,
    select_valid_facts,
)
from gridtally.operators.relational import (
    greatest_per_key_sorted,
    null_safe_join,
    rows_without_keys,
)
from gridtally.operators.rollup import rollup_with_counts, monthly_rollup
from gridtally.schemas import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    RECORD_KEY,
    ROLLUP_KEY,
    ROLLUP_SCHEMA,
    SERIES,
)
from gridtally.session import cached, checkpoint, overridden, checkpoint_to_parquet
from gridtally.sinks.table import (
    UNSORTED_WRITE_SETTINGS,
    Grain,
    SourceOffset,
    TimePartitioning,
    Table,
)

# Labels are only tiebreakers, making the result deterministic regardless of merge order.
_LABELS = [
    name for name in FACT_COLUMNS if name not in (*RECORD_KEY, "amount_generated")
]
_PRECEDENCE = ["loaded_at", "amount_generated", *_LABELS]


class KeyedFacts:
    """A fact table deduplicated by period and series, in which a refetched day overwrites its old values.

    Conflicts resolve to the latest load, then the largest amount, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, root: str, grain: Grain = "month") -> None:
        self.table = Table(
            spark, f"{root}/keyed_facts", FACT_SCHEMA, TimePartitioning("period", grain)
        )
        self.bad_records = Table(spark, f"{root}/quarantine/records", BAD_RECORD_SCHEMA)

    def rebuild(self, facts: DataFrame) -> None:
        """Rebuild the table by deduplicating an append-only fact history."""
        with overridden(self.table.spark, UNSORTED_WRITE_SETTINGS):
            self.table.replace(
                greatest_per_key_sorted(facts, RECORD_KEY, _PRECEDENCE), in_order=True
            )

    def merge_documents(self, raw: DataFrame) -> DataFrame:
        """Cast raw rows, ``merge`` the valid facts and quarantine the bad records."""
        with cached(cast_raw(raw)) as records:
            self.bad_records.append_missing(bad_records(records))
            return self.merge(select_valid_facts(records))

    def merge(self, facts: DataFrame) -> DataFrame:
        """Upsert facts in a single commit, and return the merged table with the ``action`` taken on each key.

        The action is ``inserted`` for a new key, ``updated`` if the amount changed, and otherwise ``kept``.
        Only stored rows for the batch's respondent days are merged. A large batch may include a few other
        rows, reported as ``kept``, since filtering them out would require additional table scans.
        """
        start_version = self.table.version
        days = get_affected_days(facts, coarsen=False)
        payload = struct(*_PRECEDENCE)
        stored = self.table.read_keys(days, exact=False).select(
            *RECORD_KEY, payload.alias("stored")
        )
        action = (
            when(col("stored").isNull(), "inserted")
            .when(
                col("winner.amount_generated").eqNullSafe(
                    col("stored.amount_generated")
                ),
                "kept",
            )
            .otherwise("updated")
        )
        resolved = (
            stored.unionByName(
                facts.select(*RECORD_KEY, payload.alias("offered")),
                allowMissingColumns=True,
            )
            .groupBy(*SERIES, "period")
            .agg(F.max("stored").alias("stored"), F.max("offered").alias("offered"))
            .withColumn("winner", greatest("stored", "offered"))
            .select(*RECORD_KEY, "winner.*", action.alias("action"))
        )
        merged = checkpoint_to_parquet(resolved, "merged-facts")
        self.table.replace_keys(days, merged, exact=False)
        copied, _ = rows_without_keys(
            self.table.added_since(start_version), days, exact=False
        )
        return merged.unionByName(
            copied.union(self.table.kept_since(start_version)).withColumn(
                "action", lit("kept")
            )
        )


class MergedRollup:
    """The monthly rollup, updated incrementally from new facts without rescanning the history."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, ROLLUP_SCHEMA, TimePartitioning("month"))

    def rebuild(self, facts: DataFrame) -> None:
        """Rebuild the rollup from the full fact history."""
        self.table.replace(monthly_rollup(facts))

    def merge(self, new_facts: DataFrame, offset: SourceOffset) -> DataFrame:
        """Merge a batch of facts and return the affected groups, or no rows if ``offset`` was already applied.

        Each group includes its ``action`` (``insert`` or ``update``), its ``new_facts`` count, and its
        ``old_amount`` and ``new_amount``.
        """
        increments = checkpoint(rollup_with_counts(new_facts))
        stored = self.table.read_keys(increments.select(*ROLLUP_KEY)).select(
            *ROLLUP_KEY,
            lit("update").alias("action"),
            col("amount_generated").alias("old_amount"),
        )
        new_amount = coalesce(
            col("old_amount") + col("amount_generated"),
            "old_amount",
            "amount_generated",
        )
        changes = checkpoint(
            null_safe_join(increments, stored.hint("merge"), ROLLUP_KEY, "left").select(
                *ROLLUP_KEY,
                coalesce("action", lit("insert")).alias("action"),
                col("fact_rows").alias("new_facts"),
                "old_amount",
                new_amount.alias("new_amount"),
            )
        )
        merged = changes.withColumnRenamed("new_amount", "amount_generated")
        return (
            changes
            if self.table.upsert(merged, ROLLUP_KEY, offset)
            else changes.limit(0)
        )

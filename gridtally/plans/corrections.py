"""Fact table corrections that appends cannot handle: missed days, refetched days, rewritten files and new columns.

Each job is idempotent, updates the fact table in a single commit, and touches only the affected days or months.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from gridtally.functions.dates import utc_literal
from gridtally.operators.documents import (
    explode_documents,
    filter_page_files,
    parse_files,
)
from gridtally.operators.records import (
    bad_records,
    cast_documents,
    cast_feed,
    cast_raw,
    select_valid_facts,
)
from gridtally.operators.relational import greatest_per_key, with_join_hint
from gridtally.plans.warehouse import RAW_VERSION, Warehouse
from gridtally.schemas import RESPONDENT_DAY, Field
from gridtally.session import cached, checkpoint
from gridtally.sinks.table import SourceOffset
from gridtally.sources.stage import Stage, list_files, read_files

_COPIES_PER_BLOCK = 2**16


class Backfill(NamedTuple):
    """The respondent days that were missing, and the facts appended for them."""

    missed_days: DataFrame
    appended: DataFrame


def backfill_missed_days(
    warehouse: Warehouse, feed: DataFrame, loaded_at: datetime | None = None
) -> Backfill:
    """Append the feed's records for each respondent day that has no rows in the fact table.

    The daily extract never retries a missed day. Partially loaded days are skipped,
    since appending to them would create duplicates.
    """
    facts = warehouse.facts
    start_version = facts.version
    with cached(cast_feed(feed, warehouse.fields)) as records:
        warehouse.bad_records.append_missing(bad_records(records))
        incoming = select_valid_facts(records).dropna(subset=RESPONDENT_DAY)
        loaded_days = (
            facts.read_spans(facts.spans_of(incoming)).select(RESPONDENT_DAY).distinct()
        )
        missed_days = checkpoint(
            incoming.select(RESPONDENT_DAY)
            .distinct()
            .join(loaded_days, RESPONDENT_DAY, "anti")
        )
        if not missed_days.isEmpty():
            new_facts = incoming.join(
                with_join_hint(missed_days), RESPONDENT_DAY, "semi"
            )
            facts.append(new_facts.withColumn("loaded_at", utc_literal(loaded_at)))
    return Backfill(missed_days, facts.added_since(start_version))


def replace_refetched_days(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite each respondent day in the staged page files with the records from its latest run.

    Run names begin with their start time, so they sort chronologically. New facts use their file's
    modification time as ``loaded_at``, so a rerun writes identical rows. Returns one row per
    respondent day: the selected ``run_name``, and the row counts and amounts deleted and inserted.
    """
    facts = warehouse.facts
    with (
        cached(parse_files(filter_page_files(files))) as parsed,
        cached(cast_documents(explode_documents(parsed), warehouse.fields)) as records,
    ):
        warehouse.bad_files.append_missing(parsed.filter(col("reason").isNotNull()))
        warehouse.bad_records.append_missing(bad_records(records))

        staged = (
            select_valid_facts(records)
            .dropna(subset=RESPONDENT_DAY)
            .withColumnRenamed("modified_at", "loaded_at")
        )
        per_run = staged.groupBy(*RESPONDENT_DAY, "run_name").agg(
            count("*").alias("rows_inserted"),
            F.sum("amount_generated").alias("amount_after"),
        )
        latest = checkpoint(
            greatest_per_key(
                per_run, RESPONDENT_DAY, ["run_name", "rows_inserted", "amount_after"]
            )
        )
        latest_run_keys = with_join_hint(latest.select(*RESPONDENT_DAY, "run_name"))
        days = latest.select(RESPONDENT_DAY)
        deleted = facts.read_keys(days)
        facts.replace_keys(
            days, staged.join(latest_run_keys, latest_run_keys.columns, "semi")
        )

    deleted_totals = deleted.groupBy(RESPONDENT_DAY).agg(
        count("*").alias("rows_deleted"),
        F.sum("amount_generated").alias("amount_before"),
    )
    return (
        latest.join(deleted_totals, RESPONDENT_DAY, "left")
        .fillna(0, ["rows_deleted"])
        .select(
            *RESPONDENT_DAY,
            "run_name",
            "rows_deleted",
            "rows_inserted",
            "amount_before",
            "amount_after",
        )
    )


def reload_rewritten_files(warehouse: Warehouse, stage: Stage) -> None:
    """Replace the raw rows and facts of each file modified since it was loaded, and republish the rollup.

    Requires file lineage on the fact table. New rows use the file's modification time as ``loaded_at``, so a
    rerun is a no-op. A malformed file is quarantined and its existing rows are retained. The raw table is
    updated last, so an interrupted job can safely be retried.
    """
    if "file_name" not in warehouse.facts.schema.names:
        raise ValueError(
            "facts without file lineage cannot be taken back; add it with replay_raw"
        )
    warehouse.append_new_facts()
    load_times = (
        warehouse.raw.read()
        .groupBy("file_name")
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    rewritten = (
        list_files(warehouse.spark, stage)
        .join(load_times, "file_name")
        .filter("modified_at > loaded_at")
    )
    files = read_files(
        rewritten.join(
            warehouse.bad_files.read(), ["file_name", "modified_at"], "anti"
        ),
        stage,
    )
    if files is not None:
        parsed = checkpoint(parse_files(files))
        _replace_files(warehouse, parsed.filter(col("reason").isNull()))
        warehouse.bad_files.append(
            parsed.filter(col("reason").isNotNull()).hint("rebalance")
        )
    warehouse.publish_rollup()


def replay_raw(
    warehouse: Warehouse, fields: Sequence[Field], file_lineage: bool = True
) -> Warehouse:
    """Rebuild the fact table in a single write, using an extended key-to-column mapping.

    Raw documents retain unmapped keys, so new columns can be backfilled. All existing facts are preserved and
    only those from pending raw rows are added: imported and corrected facts get nulls in the new columns, and
    facts deleted by a correction are not restored. The old table stays readable until the new one is
    committed. Returns the warehouse to use for subsequent operations.
    """
    if changed := {field.column for field in set(warehouse.fields) - set(fields)} & {
        field.column for field in fields
    }:
        raise ValueError(
            f"a replay cannot change what {sorted(changed)} mean; add columns under new names"
        )
    warehouse.finish_interrupted_refresh()
    evolved = Warehouse(
        warehouse.spark, warehouse.root, fields, warehouse.grain, file_lineage
    )
    raw = warehouse.raw
    consumed = warehouse.consumed_version()
    with cached(evolved.cast_pending(raw.added_since(consumed))) as pending:
        warehouse.bad_records.append_missing(bad_records(pending))
        facts = select_valid_facts(pending).select(evolved.facts.schema.names)
        if warehouse.facts.version:
            replayed = select_valid_facts(cast_raw(raw.read(consumed), fields)).select(
                facts.columns
            )
            facts = facts.unionByName(
                _with_new_columns(warehouse.facts.read(), replayed)
            )
        evolved.facts.replace(
            facts,
            SourceOffset(RAW_VERSION, raw.version) if raw.version > consumed else None,
        )
    return evolved


def _replace_files(warehouse: Warehouse, parsed: DataFrame) -> None:
    file_names = parsed.select("file_name")
    if file_names.isEmpty():
        return
    new_raw = explode_documents(parsed).withColumnRenamed("modified_at", "loaded_at")
    old_records = cast_raw(warehouse.raw.read_keys(file_names), warehouse.fields)
    with cached(cast_documents(new_raw, warehouse.fields)) as records:
        warehouse.bad_records.append_missing(bad_records(records))
        keys = [
            select_valid_facts(df).select("file_name", "period")
            for df in (old_records, records)
        ]
        warehouse.facts.replace_keys(
            checkpoint(keys[0].union(keys[1]).distinct()), select_valid_facts(records)
        )
    warehouse.raw.replace_keys(
        file_names, new_raw, SourceOffset(RAW_VERSION, warehouse.raw.version + 1)
    )


def _with_new_columns(stored: DataFrame, replayed: DataFrame) -> DataFrame:
    """Add the new columns to each stored fact from one matching replayed fact, or nulls if no match remains.

    Facts have no unique key, so identical rows are counted, matched one-to-one by count, and exploded back into rows.
    """
    common_cols = [name for name in replayed.columns if name in stored.columns]
    counts = [stored.groupBy(common_cols).agg(count("*").alias("_stored"))]
    counts.append(replayed.groupBy(replayed.columns).agg(count("*").alias("_replayed")))
    window = Window.partitionBy(*common_cols)
    n_stored, n_replayed = (
        coalesce(F.sum(name).over(window), lit(0)) for name in ("_stored", "_replayed")
    )
    n_remaining = (
        n_stored
        - F.sum("_replayed").over(window.orderBy(*replayed.columns))
        + col("_replayed")
    )
    n_copies = when(col("_stored").isNull(), least("_replayed", n_remaining)).otherwise(
        n_stored - n_replayed
    )
    counted = (
        counts[0]
        .unionByName(counts[1], allowMissingColumns=True)
        .withColumn("_copies", n_copies)
    )

    blocks = explode(sequence("_copies", lit(1), lit(-_COPIES_PER_BLOCK)))
    index = explode(sequence(lit(1), least("_left", lit(_COPIES_PER_BLOCK))))
    return (
        counted.filter("_copies > 0")
        .withColumn("_left", blocks)
        .withColumn("_copy", index)
        .select(replayed.columns)
    )

"""The daily load and refresh, end to end and step by step, with simulations of no-op runs and failures."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, raise_error

from gridtally.audits.stage import build_load_report
from gridtally.functions.dates import utc_literal
from gridtally.functions.file_names import run_partitioned_path
from gridtally.operators.documents import with_envelope_counts
from gridtally.operators.records import cast_feed, select_valid_facts
from gridtally.operators.rollup import monthly_rollup
from gridtally.plans.strict import StrictLoads
from gridtally.plans.warehouse import UNCHANGED, UPDATED, Warehouse
from gridtally.queries import shared_sql as sql
from gridtally.queries.workspace import (
    create_empty_stage,
    create_warehouse,
    create_restored_stage,
)
from gridtally.schemas import FACT_COLUMNS
from gridtally.session import new_work_folder
from gridtally.sinks.landing import restore_files
from gridtally.sinks.table import Table
from gridtally.sources.dataset import read_facts, read_table
from gridtally.sources.stage import list_files

_NEW_DOCUMENTS = f"""{sql.STAGED_DOCUMENTS},
unloaded AS (SELECT file_name, doc FROM staged ANTI JOIN raw_documents USING (file_name))"""
_ALL_FACTS = f"(SELECT {sql.FACT_LIST} FROM generation_facts UNION ALL SELECT {sql.FACT_LIST} FROM new_facts)"
_ROLLUP_GROUP = f"row({sql.MONTH}, {sql.LABEL_LIST})"


LOAD_NEW_FILES_SQL = f"""WITH {_NEW_DOCUMENTS}
SELECT file_name, {sql.reported_total_sql("doc")} AS total, {sql.record_count_sql("doc")} AS records FROM unloaded"""


def load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed files not yet in the raw table and return the envelope counts of the new rows."""
    warehouse = create_warehouse(spark, data_dir, raw=True)
    previous_version = warehouse.raw.version
    warehouse.load_new_files(create_restored_stage(spark, data_dir))
    return _envelope_counts(warehouse.raw.added_since(previous_version)).drop(
        "loaded_at"
    )


LOAD_STAGE_TREE_SQL = f"""WITH {_NEW_DOCUMENTS}, {sql.RAW_DOCUMENTS},
stored AS (SELECT file_name, doc FROM raw UNION ALL FROM unloaded)
SELECT if(regexp_full_match(file_name, '(?s)[0-9].*_[0-9]+[.]json'),
          regexp_replace(file_name, '(?s)^(.*)_([0-9]+[.]json)$', 'runs/\\1/\\2'),
          'uploads/' || file_name) AS file_path,
       CASE WHEN file_name IN (SELECT file_name FROM raw) THEN 'already_loaded'
            WHEN file_name IN (FROM malformed) THEN 'malformed'
            WHEN count(stored.file_name) = 0 THEN 'empty' ELSE 'loaded' END AS status,
       count(stored.file_name) AS documents, sum({sql.record_count_sql("doc")})::BIGINT AS records
FROM landed_files LEFT JOIN stored USING (file_name)
GROUP BY file_name"""


def load_stage_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stage partitioned by run, where file names repeat across directories, and report each file's status."""
    files, raw = (
        read_table(spark, data_dir, name).withColumn(
            "file_name", run_partitioned_path(col("file_name"))
        )
        for name in ("landed_files", "raw_documents")
    )
    stage = create_empty_stage(files)
    warehouse = create_warehouse(spark, data_dir)
    restore_files(files, stage)
    warehouse.raw.append(raw)
    previous_version = warehouse.raw.version
    warehouse.load_new_files(stage)
    existing_and_new_rows = warehouse.raw.read(
        previous_version
    ), warehouse.raw.added_since(previous_version)
    report = build_load_report(
        list_files(spark, stage), *existing_and_new_rows, warehouse.bad_files.read()
    )
    return report.withColumnRenamed("file_name", "file_path")


CONSUME_NEW_ROWS_SQL = f"""WITH {sql.RAW_DOCUMENTS}
SELECT file_name, loaded_at, {sql.reported_total_sql("doc")} AS total, {sql.record_count_sql("doc")} AS records FROM raw"""


def consume_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each pending raw row once with a custom transform that builds an envelope index."""
    warehouse = create_warehouse(spark, data_dir, raw=True)
    index = warehouse.table(
        "envelopes",
        "file_name string, loaded_at timestamp_ntz, total bigint, records bigint",
    )
    warehouse.consume_raw(
        lambda raw, offset: index.append(_envelope_counts(raw), offset)
    )
    return index.read()


APPEND_NEW_FACTS_SQL = f"WITH {sql.RAW_FACTS}\nSELECT {sql.FACT_LIST} FROM new_facts"


def append_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending raw rows into an empty fact table and return its contents."""
    warehouse = create_warehouse(spark, data_dir, raw=True)
    warehouse.append_new_facts()
    return warehouse.facts.read().select(*FACT_COLUMNS)


APPEND_FACTS_SQL = f"WITH {sql.facts_ctes('feed_records')}\nSELECT * FROM {_ALL_FACTS}"


def append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid feed records to the fact table without deduplication and return the full table."""
    facts = create_warehouse(spark, data_dir, facts=True).facts
    records = cast_feed(read_table(spark, data_dir, "feed_records"))
    facts.append(select_valid_facts(records).withColumn("loaded_at", utc_literal()))
    return facts.read().select(*FACT_COLUMNS)


REPLACE_TABLE_SQL = sql.rollup_sql("generation_facts")


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rollup without the latest load, overwrite it with the current rollup, and return the result."""
    facts = read_facts(spark, data_dir)
    rollup_table = create_warehouse(spark, data_dir).rollup
    rollup_table.replace(
        monthly_rollup(
            facts.filter(col("loaded_at") < facts.agg(F.max("loaded_at")).scalar())
        )
    )
    rollup_table.replace(monthly_rollup(facts))
    return rollup_table.read()


REFRESH_TABLES_SQL = f"WITH {sql.RAW_FACTS}\n{sql.rollup_sql(_ALL_FACTS)}"


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append facts from the pending raw rows to the fact table and return the republished rollup."""
    warehouse = create_warehouse(spark, data_dir, raw=True, facts=True)
    warehouse.refresh()
    return warehouse.rollup.read()


LOAD_AND_REFRESH_SQL = f"""WITH {_NEW_DOCUMENTS}, {sql.RAW_DOCUMENTS},
{sql.records_cte("(SELECT file_name, doc FROM raw UNION ALL FROM unloaded)")},
{sql.facts_ctes("records")}
{sql.rollup_sql(_ALL_FACTS)}"""


def load_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job: load new landed files, append all pending facts, and return the republished rollup."""
    warehouse = create_warehouse(spark, data_dir, raw=True, facts=True)
    warehouse.load_and_refresh(create_restored_stage(spark, data_dir))
    return warehouse.rollup.read()


REFRESH_PIPELINE_SQL = f"""WITH {sql.STAGED_FACTS}
SELECT if(new_documents > 0, '{UPDATED}', '{UNCHANGED}') AS status, *
FROM (SELECT count(*) AS new_documents FROM staged),
     (SELECT count(*) AS bad_files FROM malformed),
     (SELECT count(*) AS bad_records FROM cast_records WHERE status <> 'ok'),
     (SELECT count(*) AS fact_rows, count(DISTINCT {_ROLLUP_GROUP}) AS rollup_rows,
             sum(amount_generated) AS rollup_total
      FROM new_facts)"""


def refresh_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on a new warehouse and report its status with stored and quarantined row counts."""
    warehouse = create_warehouse(spark, data_dir)
    refresh_result = warehouse.load_and_refresh(create_restored_stage(spark, data_dir))
    return _snapshot_table_stats(
        warehouse,
        lit(refresh_result.status).alias("status"),
        lit(refresh_result.new_documents).cast("bigint").alias("new_documents"),
        _row_count(warehouse.bad_files).alias("bad_files"),
        _row_count(warehouse.bad_records).alias("bad_records"),
    )


STRICT_FACT_APPEND_SQL = f"""WITH {sql.RAW_FACTS}
SELECT loaded_at, documents, count(status) AS records, count(*) FILTER (status <> 'ok') AS bad_records,
       bad_records = 0 AS committed, if(committed, records, 0) AS facts_appended,
       CASE WHEN committed THEN sum(amount_generated) END AS amount_appended
FROM (SELECT loaded_at, count(*) AS documents FROM raw_documents GROUP BY loaded_at)
LEFT JOIN cast_records USING (loaded_at)
GROUP BY loaded_at, documents"""


def strict_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each pending load only if all its records are valid, and return each load's commit status."""
    strict_loads = StrictLoads(create_warehouse(spark, data_dir, raw=True))
    strict_loads.append_new_facts()
    return strict_loads.log.read().drop("reason")


REPLAY_REJECTED_LOADS_SQL = f"""WITH {sql.RAW_FACTS}
SELECT loaded_at, count(*) FILTER (status <> 'ok') > 0 AS replayed, count(*) FILTER (status = 'ok') AS fact_rows,
       sum(amount_generated) FILTER (status = 'ok') AS amount_total,
       count(*) FILTER (status = 'bad_period') AS bad_periods, count(*) FILTER (status = 'bad_value') AS bad_values
FROM (SELECT DISTINCT loaded_at FROM raw_documents) LEFT JOIN cast_records USING (loaded_at)
GROUP BY loaded_at"""


def replay_rejected_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay loads rejected by the strict append (twice, to show idempotency) and report stored counts per load."""
    warehouse = create_warehouse(spark, data_dir, raw=True)
    strict_loads = StrictLoads(warehouse)
    strict_loads.append_new_facts()
    strict_loads.replay()
    strict_loads.replay()
    fact_aggs = [
        count("*").alias("fact_rows"),
        F.sum("amount_generated").alias("amount_total"),
    ]
    error_aggs = [
        count_if(col("reason") == f"bad_{key}").alias(f"bad_{key}s")
        for key in ("period", "value")
    ]
    report_parts = [
        strict_loads.log.read().select("loaded_at"),
        strict_loads.replayed.read().withColumn("replayed", lit(True)),
        warehouse.facts.read().groupBy("loaded_at").agg(*fact_aggs),
        warehouse.bad_records.read().groupBy("loaded_at").agg(*error_aggs),
    ]
    report = reduce(
        lambda left, right: left.join(right, "loaded_at", "left"), report_parts
    )
    return report.fillna(
        {"replayed": False, "fact_rows": 0, "bad_periods": 0, "bad_values": 0}
    )


REFRESH_IF_CHANGED_SQL = f"""WITH {sql.RAW_FACTS},
runs(run_number, since, until) AS (VALUES
    (1, TIMESTAMP '-infinity', TIMESTAMP '2025-01-19'), (2, TIMESTAMP '2025-01-19', TIMESTAMP '2025-01-21'),
    (3, TIMESTAMP '2025-01-21', TIMESTAMP 'infinity'), (4, TIMESTAMP 'infinity', TIMESTAMP 'infinity'))
SELECT run_number, new_documents, new_documents > 0 AS refreshed, stored.*
FROM runs,
     LATERAL (SELECT count(*) AS new_documents FROM raw WHERE loaded_at >= since AND loaded_at < until),
     LATERAL (SELECT count(*) AS fact_rows, count(DISTINCT {_ROLLUP_GROUP}) AS rollup_rows,
                     sum(amount_generated) AS rollup_total
              FROM new_facts WHERE loaded_at < until) stored"""


def refresh_if_changed(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (datetime(2025, 1, 19), datetime(2025, 1, 21)),
) -> DataFrame:
    """Replay the scheduled refresh over the raw table's history to show that runs without new data are no-ops.

    The refresh runs at each of ``run_times`` on the rows loaded before that time, then on all rows, and
    once more with no new rows. Returns the table statistics after each run.
    """
    raw = read_table(spark, data_dir, "raw_documents")
    root = new_work_folder(spark, "warehouse")
    batches = [
        raw.filter(_in_time_range("loaded_at", *bounds))
        for bounds in pairwise([None, *run_times, None])
    ]
    reports = []
    for run_number, batch in enumerate([*batches, None], start=1):
        warehouse = Warehouse(spark, root)
        if batch is not None:
            warehouse.raw.append(batch)
        refresh_result = warehouse.refresh()
        reports.append(
            _snapshot_table_stats(
                warehouse,
                lit(run_number).alias("run_number"),
                lit(refresh_result.new_documents).cast("bigint").alias("new_documents"),
                lit(refresh_result.refreshed).alias("refreshed"),
            )
        )
    return reduce(DataFrame.union, reports)


RESTART_AFTER_STOP_SQL = f"""WITH {sql.STAGED_FACTS}
SELECT step::INT AS step,
       (SELECT count(*) FROM staged WHERE step >= 2 OR modified_at < '2025-03-01') AS raw_rows,
       (SELECT count(*) FROM new_facts WHERE step >= 3 OR modified_at < '2025-03-01') AS fact_rows,
       published.*
FROM range(1, 5) steps(step),
     LATERAL (SELECT count(DISTINCT {_ROLLUP_GROUP}) AS rollup_rows, sum(amount_generated) AS rollup_total
              FROM new_facts WHERE step = 4 OR modified_at < '2025-03-01') published"""


def restart_after_stop(
    spark: SparkSession, data_dir: str, second_delivery: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Simulate failure recovery for the daily job and report the committed table state after each of four runs.

    The first run completes on the files modified before ``second_delivery``. The second stops after loading
    the remaining files. The third fails while rebuilding the rollup. The fourth completes with no new files.
    Each run relies only on persisted state.
    """
    files = read_table(spark, data_dir, "landed_files")
    stage = create_empty_stage(files)
    root = new_work_folder(spark, "warehouse")

    def run_initial_load(warehouse: Warehouse) -> None:
        restore_files(
            files.filter(_in_time_range("modified_at", None, second_delivery)), stage
        )
        warehouse.load_and_refresh(stage)

    def stop_after_load(warehouse: Warehouse) -> None:
        restore_files(
            files.filter(_in_time_range("modified_at", second_delivery, None)), stage
        )
        warehouse.load_new_files(stage)

    def fail_in_rebuild(warehouse: Warehouse) -> None:
        warehouse.load_new_files(stage)
        warehouse.append_new_facts()
        with suppress(SparkRuntimeException):
            warehouse.publish_rollup(_failing_rollup)

    def recover(warehouse: Warehouse) -> None:
        warehouse.load_and_refresh(stage)

    reports = []
    for step, run_step in enumerate(
        [run_initial_load, stop_after_load, fail_in_rebuild, recover], start=1
    ):
        run_step(Warehouse(spark, root))
        state = Warehouse(spark, root)
        reports.append(
            _snapshot_table_stats(
                state, lit(step).alias("step"), _row_count(state.raw).alias("raw_rows")
            )
        )
    return reduce(DataFrame.union, reports)


def _failing_rollup(facts: DataFrame) -> DataFrame:
    """Return the monthly rollup with an injected error that fails its write tasks."""
    failure = raise_error("the recovery drill stops this rebuild on purpose")
    return monthly_rollup(facts).withColumn(
        "amount_generated", coalesce(failure, "amount_generated")
    )


def _envelope_counts(raw: DataFrame) -> DataFrame:
    return with_envelope_counts(raw, col("json_data")).drop("json_data")


def _in_time_range(column: str, start: datetime | None, end: datetime | None) -> Column:
    start_condition = lit(True) if start is None else col(column) >= utc_literal(start)
    return (
        start_condition
        if end is None
        else start_condition & (col(column) < utc_literal(end))
    )


def _row_count(table: Table) -> Column:
    return table.read().agg(count("*")).scalar()


def _snapshot_table_stats(warehouse: Warehouse, *leading_columns: Column) -> DataFrame:
    """Return one row of statistics pinned to the current table versions, unaffected by later writes."""
    rollup_stats = warehouse.rollup.read().agg(
        count("*").alias("rollup_rows"), F.sum("amount_generated").alias("rollup_total")
    )
    return rollup_stats.select(
        *leading_columns, _row_count(warehouse.facts).alias("fact_rows"), "*"
    )

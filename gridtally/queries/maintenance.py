"""Jobs that correct, merge into, rebuild or export stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators.records import cast_raw, select_valid_facts
from gridtally.operators.relational import null_safe_join
from gridtally.operators.rollup import rollup_with_counts
from gridtally.plans import corrections
from gridtally.plans.export import MonthlyExport
from gridtally.plans.merges import KeyedFacts, MergedRollup
from gridtally.plans.warehouse import Warehouse
from gridtally.queries import shared_sql as sql
from gridtally.queries.workspace import create_warehouse, create_restored_stage
from gridtally.schemas import FIELDS, RECORD_KEY, ROLLUP_KEY, Field
from gridtally.session import new_work_folder
from gridtally.sinks.table import SourceOffset
from gridtally.sources.dataset import read_facts, read_table

FIELDS_WITH_QUALITY = (*FIELDS, Field("quality", "quality"))


UPSERT_FACTS_SQL = f"""WITH {sql.RAW_FACTS},
offers AS (
    SELECT period, {sql.SERIES_LIST}, amount_generated AS amount, loaded_at AS loaded, true AS stored
    FROM generation_facts
    UNION ALL
    SELECT period, {sql.SERIES_LIST}, amount_generated, loaded_at, false FROM new_facts)
SELECT period, {sql.SERIES_LIST},
       first(amount ORDER BY loaded DESC, amount DESC NULLS LAST) AS amount_generated,
       max(loaded) AS loaded_at,
       CASE WHEN NOT bool_or(stored) THEN 'inserted'
            WHEN amount_generated IS DISTINCT FROM
                 first(amount ORDER BY loaded DESC, amount DESC NULLS LAST) FILTER (stored) THEN 'updated'
            ELSE 'kept' END AS action
FROM offers
GROUP BY period, {sql.SERIES_LIST}"""


def upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw documents into a deduplicated copy of the fact table and return the merge action per key."""
    keyed_facts = KeyedFacts(spark, new_work_folder(spark, "keyed-facts"))
    keyed_facts.rebuild(read_facts(spark, data_dir))
    merged = keyed_facts.merge_documents(read_table(spark, data_dir, "raw_documents"))
    return merged.select(*RECORD_KEY, "amount_generated", "loaded_at", "action")


BACKFILL_MISSED_DAYS_SQL = f"""WITH {sql.facts_ctes("feed_records")}
SELECT {sql.FACT_LIST}
FROM new_facts ANTI JOIN generation_facts USING (respondent_code, period)
WHERE respondent_code IS NOT NULL AND period IS NOT NULL"""


def backfill_missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table's missing respondent-days from the feed and return the appended facts."""
    warehouse = create_warehouse(spark, data_dir, facts=True)
    backfill = corrections.backfill_missed_days(
        warehouse, read_table(spark, data_dir, "feed_records")
    )
    return backfill.appended.drop("loaded_at")


REPLACE_REFETCHED_DAYS_SQL = f"""WITH {sql.STAGED_FACTS},
offers AS (
    SELECT respondent_code, period, {sql.RUN_NAME} AS run_name,
           count(*) AS rows_inserted, sum(amount_generated) AS amount_after
    FROM new_facts
    WHERE {sql.IS_PAGE_FILE} AND respondent_code IS NOT NULL AND period IS NOT NULL
    GROUP BY ALL),
stored AS (
    SELECT respondent_code, period, count(*) AS stored_rows, sum(amount_generated) AS amount_before
    FROM generation_facts GROUP BY ALL)
SELECT respondent_code, period, run_name, coalesce(stored_rows, 0) AS rows_deleted, rows_inserted,
       amount_before, amount_after
FROM offers LEFT JOIN stored USING (respondent_code, period)
QUALIFY run_name = max(run_name) OVER (PARTITION BY respondent_code, period)"""


def replace_refetched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each refetched respondent-day with facts from its latest landed run and report the days replaced."""
    warehouse = create_warehouse(spark, data_dir, facts=True)
    return corrections.replace_refetched_days(
        warehouse, read_table(spark, data_dir, "landed_files")
    )


RELOAD_REWRITTEN_FILES_SQL = f"""WITH {sql.STAGED_DOCUMENTS}, {sql.RAW_DOCUMENTS},
replaced AS (
    SELECT file_name FROM landed_files JOIN raw USING (file_name) ANTI JOIN malformed USING (file_name)
    GROUP BY file_name HAVING bool_and(modified_at > loaded_at)),
present AS (
    SELECT file_name, doc FROM raw ANTI JOIN replaced USING (file_name)
    UNION ALL SELECT file_name, doc FROM staged SEMI JOIN replaced USING (file_name)),
{sql.records_cte("present")},
{sql.facts_ctes("records")}
SELECT {sql.MONTH} AS month, {sql.LABEL_LIST}, sum(amount_generated) AS amount_generated, count(*) AS fact_rows
FROM new_facts GROUP BY ALL"""


def reload_rewritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload files modified since ingestion, replacing their existing rows, and return the corrected rollup."""
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"), file_lineage=True)
    warehouse.raw.append(read_table(spark, data_dir, "raw_documents"))
    warehouse.refresh()
    corrections.reload_rewritten_files(
        warehouse, create_restored_stage(spark, data_dir)
    )
    counts = rollup_with_counts(warehouse.facts.read()).drop("amount_generated")
    return null_safe_join(warehouse.rollup.read(), counts.hint("merge"), ROLLUP_KEY)


MERGE_ROLLUP_CHANGES_SQL = f"""WITH {sql.RAW_FACTS}
SELECT {sql.MONTH} AS month, {sql.LABEL_LIST}, if(bool_and(is_new), 'insert', 'update') AS action,
       count(*) FILTER (is_new) AS new_facts, sum(amount_generated) FILTER (NOT is_new) AS old_amount,
       sum(amount_generated) AS new_amount
FROM (SELECT {sql.FACT_LIST}, false AS is_new FROM generation_facts
      UNION ALL SELECT {sql.FACT_LIST}, true FROM new_facts)
GROUP BY ALL
HAVING bool_or(is_new)"""


def merge_rollup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge facts from the raw documents into the stored rollup and report the affected groups."""
    rollup = MergedRollup(spark, new_work_folder(spark, "rollup"))
    rollup.rebuild(read_facts(spark, data_dir))
    new_facts = select_valid_facts(
        cast_raw(read_table(spark, data_dir, "raw_documents"))
    )
    return rollup.merge(new_facts, SourceOffset("raw_documents", 1))


REPLAY_RAW_WITH_NEW_COLUMNS_SQL = f"""WITH {sql.RAW_FACTS}
SELECT {sql.FACT_LIST}, element ->> '$.quality' AS quality, file_name FROM new_facts"""


def replay_raw_with_new_columns(
    spark: SparkSession, data_dir: str, fields: Sequence[Field] = FIELDS_WITH_QUALITY
) -> DataFrame:
    """Rebuild the fact table from the raw documents with an extended schema and source file lineage."""
    rebuilt_warehouse = corrections.replay_raw(
        create_warehouse(spark, data_dir, raw=True), fields
    )
    return rebuilt_warehouse.facts.read().drop("loaded_at")


EXPORT_FACTS_BY_MONTH_SQL = f"""SELECT {sql.MONTH} AS month, count(*) AS fact_rows,
       count(DISTINCT respondent_code) AS respondents, min(period) AS first_period, max(period) AS last_period,
       sum(amount_generated) AS amount_total
FROM generation_facts GROUP BY ALL"""


def export_facts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table partitioned by month and return a manifest computed from the written data."""
    export = MonthlyExport(spark, new_work_folder(spark, "export"))
    export.write(read_facts(spark, data_dir))
    return export.manifest()

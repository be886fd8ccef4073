"""Queries that list, read, validate and archive landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gridtally.audits import stage as audits
from gridtally.operators.documents import (
    explode_documents,
    summarize_files,
    parse_files,
)
from gridtally.operators.filters import filter_by_facet, prefilter_files_by_values
from gridtally.operators.records import cast_documents, select_valid_facts
from gridtally.operators.rollup import monthly_rollup, published_order
from gridtally.plans.archive import Archive, compute_checksums
from gridtally.queries import shared_sql as sql
from gridtally.queries.workspace import create_restored_stage
from gridtally.session import new_work_folder
from gridtally.sources.dataset import read_table
from gridtally.sources.stage import list_files, read_stage

_FILE_SUMMARIES = f"""SELECT file_name, file_name NOT IN (FROM malformed) AS readable,
       count(staged.file_name) AS documents, sum({sql.record_count_sql("doc")})::BIGINT AS records
FROM landed_files LEFT JOIN staged USING (file_name)
GROUP BY file_name"""


LIST_STAGE_FILES_SQL = (
    "SELECT file_name, strlen(content) AS size_bytes FROM landed_files"
)


def list_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name and size of each file in the landing folder without reading its contents."""
    return list_files(spark, create_restored_stage(spark, data_dir)).select(
        "file_name", "size_bytes"
    )


JSON_STAGE_SCAN_SQL = f"WITH {sql.STAGED_DOCUMENTS}\n{_FILE_SUMMARIES}"


def json_stage_scan(
    spark: SparkSession, data_dir: str, multiline: bool = False
) -> DataFrame:
    """Read the landing folder, as JSON Lines by default, and count the documents and records in each file."""
    files = parse_files(
        read_stage(spark, create_restored_stage(spark, data_dir)), multiline=multiline
    )
    return summarize_files(files).select(
        "file_name", "readable", "documents", "records"
    )


JSON_STAGE_SCAN_MULTILINE_SQL = (
    f"WITH {sql.staged_documents_ctes('[content]')}\n{_FILE_SUMMARIES}"
)


def json_stage_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing folder as multiline JSON (one value per file) to support pretty-printed documents."""
    return json_stage_scan(spark, data_dir, multiline=True)


NY_MONTHLY_GENERATION_SQL = f"""WITH {sql.STAGED_FACTS}
{sql.rollup_sql("(FROM new_facts WHERE respondent_code = 'NY')")}"""


def ny_monthly_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly generation by fuel for respondent NY directly from the landed files."""
    files = prefilter_files_by_values(read_table(spark, data_dir, "landed_files"))
    facts = filter_by_facet(_parse_facts(files), "respondent_code")
    return monthly_rollup(facts).orderBy(published_order())


FILE_LINEAGE_SQL = f"""WITH {sql.STAGED_FACTS}
SELECT respondent_code, period, file_name, count(*) AS facts FROM new_facts GROUP BY ALL"""


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts by respondent, day and landed file, to trace a value back to its source files."""
    facts = _parse_facts(read_table(spark, data_dir, "landed_files"))
    return facts.groupBy("respondent_code", "period", "file_name").agg(
        count("*").alias("facts")
    )


FILE_LOAD_STATUS_SQL = """SELECT file_name, modified_at, max(raw.loaded_at) AS loaded_at,
       count(raw.loaded_at) AS documents,
       CASE WHEN documents = 0 THEN 'not_loaded' WHEN modified_at IS NULL THEN 'left_stage'
            WHEN bool_and(modified_at > raw.loaded_at) THEN 'rewritten' ELSE 'loaded' END AS status
FROM landed_files FULL JOIN raw_documents raw USING (file_name)
GROUP BY file_name, modified_at"""


def file_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each file is loaded, still waits, has left the stage, or was rewritten after its load."""
    return audits.get_load_status(
        read_table(spark, data_dir, "landed_files"),
        read_table(spark, data_dir, "raw_documents"),
    )


PAGE_COMPLETENESS_AUDIT_SQL = f"""WITH {sql.STAGED_DOCUMENTS},
totals AS (SELECT file_name, max({sql.reported_total_sql("doc")}) AS file_total FROM staged GROUP BY file_name),
files AS (
    SELECT {sql.RUN_NAME} AS run_name, {sql.PAGE} AS page, readable, records AS file_records,
           max(file_total) OVER (PARTITION BY run_name) AS total
    FROM ({_FILE_SUMMARIES}) LEFT JOIN totals USING (file_name)
    WHERE {sql.IS_PAGE_FILE})
SELECT run_name, count(*) AS files, count(*) FILTER (NOT readable) AS malformed_files, total, expected_pages,
       expected_pages - count(DISTINCT page) FILTER (readable AND page < expected_pages) AS missing_pages,
       sum(file_records)::BIGINT AS records,
       missing_pages = 0 AND records IS NOT DISTINCT FROM total AS complete
FROM (SELECT *, greatest((coalesce(total, 0) + 4999) // 5000, 1) AS expected_pages FROM files)
GROUP BY run_name, total, expected_pages"""


def page_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each landed run against the API's reported total to find extracts with missing pages."""
    return audits.check_page_completeness(read_table(spark, data_dir, "landed_files"))


PAGE_OVERLAPS_SQL = f"""WITH {sql.STAGED_RECORDS}
SELECT {sql.RUN_NAME} AS run_name, period, respondent, fueltype, timezone,
       min({sql.PAGE})::INT AS first_page, max({sql.PAGE})::INT AS last_page, count(*) AS occurrences
FROM records
WHERE {sql.IS_PAGE_FILE} AND period || respondent || fueltype || timezone IS NOT NULL
GROUP BY ALL
HAVING first_page < last_page"""


def page_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that appear on more than one page of the same run."""
    return audits.page_overlaps(read_table(spark, data_dir, "landed_files"))


REPEATED_DELIVERIES_SQL = f"""WITH {sql.STAGED_RECORDS},
bags AS (SELECT file_name, list_sort(list([{sql.FEED_LIST}])) AS bag FROM records GROUP BY file_name)
SELECT file_name, min(file_name) OVER same AS first_file, count(*) OVER same AS copies, len(bag) AS records
FROM bags
WINDOW same AS (PARTITION BY bag)
QUALIFY copies > 1"""


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate landed files, which contain the same records under different file names."""
    return audits.repeated_deliveries(read_table(spark, data_dir, "landed_files"))


VALIDATE_STAGE_SQL = f"""WITH {sql.STAGED_FACTS}
SELECT file_name, status AS reason, bad_text, count(*) AS occurrences
FROM cast_records WHERE status <> 'ok' GROUP BY ALL
UNION ALL
SELECT file_name, 'malformed_file', NULL, 1 FROM malformed"""


def validate_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and report the files and records that would be rejected, with reasons."""
    return audits.summarize_rejections(read_table(spark, data_dir, "landed_files"))


COMPACT_LANDED_FILES_SQL = """SELECT file_name, modified_at::DATE AS landed_day, strlen(content) AS size_bytes,
       sha256(content) AS sha256
FROM landed_files"""


def compact_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact landed files into a verified archive and read back each file's landing date, size and checksum."""
    archive = Archive(spark, new_work_folder(spark, "archive"))
    archive.add(read_table(spark, data_dir, "landed_files"))
    landed_day = col("modified_at").cast("date").alias("landed_day")
    return compute_checksums(archive.table.read()).select(
        "file_name", landed_day, "size_bytes", "sha256"
    )


def _parse_facts(files: DataFrame) -> DataFrame:
    return select_valid_facts(cast_documents(explode_documents(parse_files(files))))

"""Queries that run each row-level transformation between the feed and the fact table in isolation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import records
from gridtally.operators.documents import filter_valid_documents
from gridtally.operators.filters import HOME_RESPONDENT, filter_by_facet, keep_prior_day
from gridtally.operators.rollup import with_month
from gridtally.plans.parsed_raw import ParsedRaw, value_counts
from gridtally.queries import shared_sql as sql
from gridtally.schemas import FACT_COLUMNS, Field
from gridtally.session import new_work_folder
from gridtally.sources.dataset import read_table

NEW_YEAR_RUN = datetime(2025, 1, 1, 16, 10, tzinfo=UTC)
PROFILED_PATHS = (
    "response.total",
    "request.respondent",
    "response.data",
    "response.data[].value",
    "response.data[].flags.checked",
    "response.data[].flags.codes[]",
)


FILTER_PRIOR_DAY_SQL = "SELECT * FROM feed_records WHERE period = '2024-12-31'"


def filter_prior_day(
    spark: SparkSession, data_dir: str, run_ts: datetime = NEW_YEAR_RUN
) -> DataFrame:
    """Filter feed records to the day before ``run_ts``, matching what the daily extract requests."""
    return keep_prior_day(read_table(spark, data_dir, "feed_records"), run_ts)


FILTER_FACET_SQL = "SELECT * FROM feed_records WHERE respondent = 'NY'"


def filter_facet(
    spark: SparkSession,
    data_dir: str,
    column: str = "respondent",
    values: Sequence[str] = (HOME_RESPONDENT,),
) -> DataFrame:
    """Return the feed records whose ``column`` (the respondent by default) is in ``values``."""
    return filter_by_facet(read_table(spark, data_dir, "feed_records"), column, values)


FLATTEN_RECORDS_SQL = (
    f"WITH {sql.RAW_RECORDS}\nSELECT file_name, pos, {sql.FEED_LIST} FROM records"
)


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw documents to one row per record, with its file name, position and nine string fields."""
    return records.flatten_records(_raw_documents(spark, data_dir))


EXTRACT_FIELDS_SQL = f"""WITH {sql.RAW_RECORDS}
SELECT file_name, pos, element ->> '$.quality' AS quality, element ->> '$.note' AS note FROM records"""


def extract_fields(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("quality", "note")
) -> DataFrame:
    """Extract ``keys`` from raw records as strings, defaulting to two source fields that the fact table omits."""
    return records.extract_fields(
        _raw_documents(spark, data_dir), [Field(key, key) for key in keys]
    )


_FINDS = " UNION ALL ".join(
    f"""SELECT file_name, '{path}' AS path,
           unnest(json_extract('[' || doc || ']', '$[*].{path.replace("[]", "[*]")}')) AS found FROM raw"""
    for path in PROFILED_PATHS
)
PARSED_RAW_TABLE_SQL = f"""WITH {sql.RAW_DOCUMENTS}, finds AS ({_FINDS}),
typed AS (
    SELECT *, CASE WHEN json_type(found) = 'VARCHAR' THEN 'string'
                   WHEN json_type(found) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(coalesce(json_type(found), 'null')) END AS kind
    FROM finds)
SELECT path, kind AS json_type,
       CASE WHEN kind = 'number' THEN regexp_replace(found ->> '$', '[.]0$', '')
            WHEN kind IN ('string', 'boolean') THEN found ->> '$' END AS value,
       count(*) AS occurrences, count(DISTINCT file_name) AS files
FROM typed GROUP BY ALL"""


def parsed_raw_table(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = PROFILED_PATHS
) -> DataFrame:
    """Write the parsed raw documents to a table, read it back and count the values at each JSON path."""
    parsed = ParsedRaw(spark, new_work_folder(spark, "parsed-raw"))
    parsed.append(read_table(spark, data_dir, "raw_documents"))
    return value_counts(parsed.table.read(), paths)


TYPED_CASTS_SQL = f"WITH {sql.facts_ctes('feed_records')}\nSELECT {sql.FACT_LIST}, status FROM cast_records"


def typed_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast feed records to the fact schema, with a status of ``ok``, ``bad_period`` or ``bad_value``."""
    return records.cast_feed(read_table(spark, data_dir, "feed_records")).select(
        *FACT_COLUMNS, "status"
    )


MONTH_BUCKET_SQL = f"SELECT *, {sql.MONTH} AS month FROM generation_facts"


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rollup month to each fact, for drilling down from a monthly total."""
    return with_month(read_table(spark, data_dir, "generation_facts"))


def _raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_documents(
        read_table(spark, data_dir, "raw_documents").drop("loaded_at")
    )

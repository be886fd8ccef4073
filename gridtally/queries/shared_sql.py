"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB queries in this package."""

from __future__ import annotations

from gridtally.schemas import FACT_COLUMNS, FIELDS, ROLLUP_LABELS, SERIES

FACT_LIST = ", ".join(FACT_COLUMNS)
FEED_LIST = ", ".join(field.feed_column for field in FIELDS)
LABEL_LIST = ", ".join(ROLLUP_LABELS)
SERIES_LIST = ", ".join(SERIES)
MONTH = "date_trunc('month', period)::DATE"
FAMILY = "split_part(fuel_type_code, '-', 1)"


def valid_json_sql(text: str) -> str:
    """Build an expression that returns ``text`` if it is a single JSON value with no duplicate keys, else null."""
    return f"""CASE WHEN json_valid({text}) THEN CASE WHEN list_bool_and(list_transform(
        [json_keys({text})] || json_keys({text}, '$.**'), lambda keys: len(keys) = list_unique(keys)))
        THEN {text} END END"""


def reported_total_sql(document: str) -> str:
    return f"try_cast(regexp_extract({document} ->> '$.response.total', '^[0-9]{{1,18}}$') AS BIGINT)"


def record_count_sql(document: str) -> str:
    return f"coalesce(json_array_length({document}, '$.response.data'), 0)::BIGINT"


def records_cte(documents_table: str) -> str:
    """Build the ``records`` CTE: the source columns except ``doc``, ``pos``, ``element`` and nine string fields."""
    field_exprs = ", ".join(
        f"""element ->> '$."{field.key}"' AS {field.feed_column}""" for field in FIELDS
    )
    return f"""records AS (
    SELECT *, {field_exprs}
    FROM (SELECT * EXCLUDE (list), generate_subscripts(list, 1)::INT - 1 AS pos, unnest(list) AS element
          FROM (SELECT * EXCLUDE (doc), json_extract(doc, '$.response.data[*]') AS list FROM {documents_table})))"""


def facts_ctes(records_table: str) -> str:
    """Build the ``cast_records`` (typed rows with a ``status``) and ``new_facts`` (valid rows only) CTEs."""
    return f"""cast_records AS (
    SELECT * EXCLUDE ({FEED_LIST}, day, amount),
           day AS period, fueltype AS fuel_type_code, type_name AS fuel_type_name,
           respondent AS respondent_code, respondent_name, timezone, timezone_description,
           amount AS amount_generated, value_units AS units,
           CASE WHEN texts.period IS NOT NULL AND day IS NULL THEN 'bad_period'
                WHEN value IS NOT NULL AND amount IS NULL THEN 'bad_value' ELSE 'ok' END AS status,
           CASE status WHEN 'bad_period' THEN texts.period WHEN 'bad_value' THEN value END AS bad_text
    FROM (SELECT *,
                 CASE WHEN regexp_full_match(period, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND period >= '0001'
                      THEN try_cast(period AS DATE) END AS day,
                 CASE WHEN regexp_full_match(value, '[+-]?[0-9]{{1,30}}([.][0-9]+)?')
                      THEN try_cast(value AS DECIMAL(38, 0)) END AS amount
          FROM {records_table}) texts),
new_facts AS (SELECT * EXCLUDE (status, bad_text) FROM cast_records WHERE status = 'ok')"""


def rollup_sql(facts_table: str) -> str:
    return f"""SELECT {MONTH} AS month, {LABEL_LIST}, sum(amount_generated) AS amount_generated
FROM {facts_table} GROUP BY ALL"""


def staged_documents_ctes(split_expr: str = "string_split(content, chr(10))") -> str:
    """Build the ``malformed`` (names of unparseable landed files) and ``staged`` (other files' documents) CTEs."""
    return f"""pieces AS MATERIALIZED (
    SELECT file_name, modified_at, {valid_json_sql("piece")} AS value
    FROM (SELECT file_name, modified_at, unnest({split_expr}) AS piece FROM landed_files)
    WHERE NOT regexp_full_match(piece, '[ \\t\\r\\n]*')),
malformed AS (SELECT DISTINCT file_name FROM pieces WHERE value IS NULL),
staged AS (
    SELECT file_name, modified_at,
           unnest(if(json_type(value) = 'ARRAY', json_extract(value, '$[*]'), [value::JSON])) AS doc
    FROM pieces ANTI JOIN malformed USING (file_name))"""


STAGED_DOCUMENTS = staged_documents_ctes()
STAGED_RECORDS = f"{STAGED_DOCUMENTS},\n{records_cte('staged')}"
STAGED_FACTS = f"{STAGED_RECORDS},\n{facts_ctes('records')}"

RAW_DOCUMENTS = f"raw AS (SELECT file_name, loaded_at, {valid_json_sql('json_data')} AS doc FROM raw_documents)"
RAW_RECORDS = f"{RAW_DOCUMENTS},\n{records_cte('raw')}"
RAW_FACTS = f"{RAW_RECORDS},\n{facts_ctes('records')}"

READINGS = f"""readings AS (
    SELECT {SERIES_LIST}, period, amount_generated AS amount
    FROM generation_facts
    WHERE period IS NOT NULL
    QUALIFY amount_generated IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY {SERIES_LIST}, period ORDER BY loaded_at DESC, amount_generated DESC NULLS LAST))"""

ZONE_PREFERENCE = "timezone IS DISTINCT FROM 'Eastern', timezone NULLS LAST"
RUN_NAME = "regexp_extract(file_name, '(?s)^(.*)_[0-9]+[.]json$', 1)"
PAGE = "try_cast(regexp_extract(file_name, '_([0-9]+)[.]json$', 1) AS BIGINT)"
IS_PAGE_FILE = "regexp_matches(file_name, '_[0-9]+[.]json$')"

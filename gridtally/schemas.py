"""Feed field definitions, and the schemas and keys of the tables derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

TEXT = "string"
DATE = "date"
AMOUNT = "decimal(38,0)"


@dataclass(frozen=True)
class Field:
    """Maps one key of a JSON record to a fact column of type ``TEXT``, ``DATE`` or ``AMOUNT``."""

    key: str
    column: str
    type: str = TEXT

    def __post_init__(self) -> None:
        if self.type not in (TEXT, DATE, AMOUNT):
            raise ValueError(
                f"field {self.key!r} has the unsupported type {self.type!r}"
            )

    @property
    def feed_column(self) -> str:
        """The column name for this field in tables that store records as raw strings."""
        return self.key.replace("-", "_")


# Mapping from the JSON keys of each feed record to fact table columns.
FIELDS = (
    Field("period", "period", DATE),
    Field("fueltype", "fuel_type_code"),
    Field("type-name", "fuel_type_name"),
    Field("respondent", "respondent_code"),
    Field("respondent-name", "respondent_name"),
    Field("timezone", "timezone"),
    Field("timezone-description", "timezone_description"),
    Field("value", "amount_generated", AMOUNT),
    Field("value-units", "units"),
)

FACT_COLUMNS = tuple(field.column for field in FIELDS)
SERIES = ("respondent_code", "fuel_type_code", "timezone", "units")
RECORD_KEY = ("period", *SERIES)
RESPONDENT_DAY = ["respondent_code", "period"]
ROLLUP_LABELS = (
    "fuel_type_code",
    "fuel_type_name",
    "respondent_code",
    "respondent_name",
    "units",
)
ROLLUP_KEY = ("month", *ROLLUP_LABELS)


def text_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema in which all ``columns`` are strings."""
    return ", ".join(f"{column} {TEXT}" for column in columns)


def fact_schema(fields: Sequence[Field] = FIELDS, file_lineage: bool = False) -> str:
    """Build a fact table's DDL schema: one column per field, then ``loaded_at`` and optionally ``file_name``."""
    lineage_columns = [
        "loaded_at timestamp_ntz",
        *(["file_name string"] if file_lineage else []),
    ]
    return ", ".join(
        [f"{field.column} {field.type}" for field in fields] + lineage_columns
    )


RUN_SCHEMA = "run_id bigint, run_ts timestamp_ntz, respondent string, start_day date, end_day date"
RESPONSE_SCHEMA = (
    "run_id bigint, page_offset bigint, attempt int, received_at timestamp_ntz, status int, "
    "elapsed_ms bigint, body string"
)
RAW_SCHEMA = "file_name string, json_data string, loaded_at timestamp_ntz"
FACT_SCHEMA = fact_schema()
ROLLUP_SCHEMA = f"month date, {text_schema(ROLLUP_LABELS)}, amount_generated {AMOUNT}"

DATASET_TABLES = {
    "extract_runs": RUN_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "feed_records": text_schema([field.feed_column for field in FIELDS]),
    "landed_files": "file_name string, modified_at timestamp_ntz, content string",
    "raw_documents": RAW_SCHEMA,
    "generation_facts": FACT_SCHEMA,
    "generation_history": FACT_SCHEMA,
}
# Folder names for the two dataset tables that a warehouse also stores.
WAREHOUSE_FOLDERS = {"raw_documents": "raw", "generation_facts": "facts"}

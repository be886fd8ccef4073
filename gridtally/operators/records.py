"""Parse JSON documents into typed facts. Every step is shuffle-free and also supports streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnotnull,
    isnull,
    lit,
    posexplode,
    to_json,
    when,
)

from gridtally.functions.casts import STRICT_CASTS
from gridtally.functions.json_values import (
    extract_field_texts,
    json_error_reason,
    parse_record_structs,
)
from gridtally.operators.relational import with_expensive_columns
from gridtally.schemas import FIELDS, Field

OK = "ok"
BAD_RECORD_SCHEMA = "file_name string, pos int, reason string, bad_text string, record string, loaded_at timestamp_ntz"

_ONE_EMPTY_RECORD = '{"response": {"data": [{}]}}'


def extract_fields(documents: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Explode valid ``json_data`` into one row per record, with its 0-based ``pos`` and ``fields`` as strings."""
    records = posexplode(parse_record_structs(col("json_data"), fields)).alias(
        "pos", "_record"
    )
    string_cols = extract_field_texts(col("_record"), fields)
    return (
        documents.select("*", records)
        .select("*", *string_cols)
        .drop("json_data", "_record")
    )


def flatten_records(
    documents: DataFrame, fields: Sequence[Field] = FIELDS
) -> DataFrame:
    """Apply ``extract_fields`` with the feed's column names, as used in tables of uncast records."""
    return extract_fields(
        documents, [replace(field, column=field.feed_column) for field in fields]
    )


def cast_documents(documents: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Explode ``documents`` into one row per record, then cast and validate with ``cast_records``."""
    return cast_records(extract_fields(documents, fields), fields)


def cast_raw(raw: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Apply ``cast_documents`` to unvalidated raw rows.

    An unparseable row has no records. It yields a single quarantine row with a null ``pos``, the error reason
    in ``status`` and the full raw text in ``record``.
    """
    text = col("json_data")
    is_parseable = col("_fault").isNull()
    documents = with_expensive_columns(
        raw, {"_fault": json_error_reason(text)}
    ).withColumns(
        {
            "_unread": when(~is_parseable, text),
            "json_data": when(is_parseable, text).otherwise(_ONE_EMPTY_RECORD),
        }
    )
    error_overrides = {
        "pos": when(is_parseable, col("pos")),
        "status": coalesce("_fault", "status"),
        "record": coalesce("_unread", "record"),
    }
    return (
        cast_documents(documents, fields)
        .withColumns(error_overrides)
        .drop("_fault", "_unread")
    )


def cast_feed(feed: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Rename the feed's string columns to fact column names, then cast and validate with ``cast_records``."""
    return cast_records(
        feed.withColumnsRenamed({field.feed_column: field.column for field in fields}),
        fields,
    )


def cast_records(records: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Cast string columns to their fact types in place and flag records that fail a cast.

    Nulls are valid and stay null. A value that cannot be cast becomes null and invalidates the record:
    ``status`` is ``bad_<key>`` for the first failing field instead of ``ok``, ``bad_text`` holds that
    field's raw value, and ``record`` preserves all original fields so the record can be repaired.
    """
    temp_names = {
        field: f"_typed_{field.column}"
        for field in fields
        if field.type in STRICT_CASTS
    }
    casts = {
        name: STRICT_CASTS[field.type](col(field.column))
        for field, name in temp_names.items()
    }
    failures = {
        field: isnotnull(field.column) & isnull(name)
        for field, name in temp_names.items()
    }
    status = coalesce(
        *[when(failed, f"bad_{field.key}") for field, failed in failures.items()],
        lit(OK),
    )
    bad_text = coalesce(
        *[when(failed, col(field.column)) for field, failed in failures.items()]
    )
    raw_record = to_json(
        create_map(
            *[part for field in fields for part in (lit(field.key), field.column)]
        )
    )
    return (
        with_expensive_columns(records, casts)
        .withColumns(
            {
                "status": status,
                "bad_text": bad_text,
                "record": when(bad_text.isNotNull(), raw_record),
            }
        )
        .withColumns({field.column: col(name) for field, name in temp_names.items()})
        .drop(*casts)
    )


def select_valid_facts(records: DataFrame) -> DataFrame:
    """Return the valid records from ``cast_records`` as facts."""
    return records.filter(col("status") == OK).drop(
        "status", "bad_text", "record", "pos"
    )


def bad_records(records: DataFrame) -> DataFrame:
    """Return the invalid records from ``cast_records`` for quarantine, with their source, reason and raw content."""
    lineage_types = {"file_name": "string", "pos": "int", "loaded_at": "timestamp_ntz"}
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in lineage_types.items()
        if name not in records.columns
    }
    invalid = records.filter(col("status") != OK).withColumns(
        missing | {"reason": col("status")}
    )
    return invalid.select(
        "file_name", "pos", "reason", "bad_text", "record", "loaded_at"
    )

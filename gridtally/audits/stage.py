"""Audits of staged files, passed as rows of ``file_name`` and ``content``. No data is loaded into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    flatten,
    greatest,
    lit,
    pmod,
    sha2,
    shiftright,
    size,
    sort_array,
    to_json,
    transform,
    when,
    xxhash64,
)

from gridtally.functions.json_values import extract_field_texts, parse_record_structs
from gridtally.operators.documents import (
    explode_documents,
    summarize_files,
    filter_page_files,
    parse_files,
    with_envelope_counts,
)
from gridtally.operators.paging import DEFAULT_RULES
from gridtally.operators.records import OK, cast_records, flatten_records
from gridtally.operators.relational import with_expensive_columns, with_group_totals
from gridtally.schemas import FIELDS, TEXT, Field
from gridtally.session import checkpoint

MALFORMED_FILE = "malformed_file"

_RECORD_KEY = ("period", "respondent", "fueltype", "timezone")
_DUPLICATE_SALT_BUCKETS = 1024


def get_load_status(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each file's load status by comparing the stage with the raw table.

    ``status`` is ``not_loaded``, ``loaded``, ``left_stage`` or ``rewritten``. A rewritten file was modified after
    its load, and later loads do not pick up the change. A file listing is sufficient, as no content is read.
    """
    loads = raw.groupBy("file_name").agg(
        F.max("loaded_at").alias("loaded_at"), count("*").alias("documents")
    )
    status = (
        when(col("loaded_at").isNull(), "not_loaded")
        .when(col("modified_at").isNull(), "left_stage")
        .when(col("modified_at") > col("loaded_at"), "rewritten")
        .otherwise("loaded")
    )
    joined = files.select("file_name", "modified_at").join(loads, "file_name", "full")
    return joined.fillna(0, ["documents"]).withColumn("status", status)


def build_load_report(
    files: DataFrame, old_raw: DataFrame, new_raw: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Report each file's load outcome and its current ``documents`` and ``records`` counts in the raw table.

    ``status`` is ``already_loaded``, ``malformed``, ``empty`` or ``loaded``.
    """
    raw = old_raw.withColumn("is_old", lit(True)).union(
        new_raw.withColumn("is_old", lit(False))
    )
    raw_counts = (
        with_envelope_counts(raw, col("json_data"))
        .groupBy("file_name")
        .agg(
            F.max("is_old").alias("is_old"),
            count("*").alias("documents"),
            F.sum("records").alias("records"),
        )
    )
    status = (
        when(col("is_old"), "already_loaded")
        .when(col("reason").isNotNull(), "malformed")
        .when(col("documents").isNull(), "empty")
        .otherwise("loaded")
    )
    joined = files.join(raw_counts, "file_name", "left").join(
        quarantined, ["file_name", "modified_at"], "left"
    )
    return joined.select(
        "file_name", status.alias("status"), "documents", "records"
    ).fillna(0)


def check_page_completeness(
    files: DataFrame, page_size: int = DEFAULT_RULES.page_size
) -> DataFrame:
    """Check each staged run against the maximum record total that the API reported for it.

    A page is missing if it has no file or only malformed files. A run is ``complete`` if no page is missing
    and its record count equals the reported total.
    """
    pages = (
        summarize_files(parse_files(filter_page_files(files)))
        .groupBy("run_name", "page")
        .agg(
            count("*").alias("files"),
            count("reason").alias("malformed_files"),
            F.sum("records").alias("records"),
            F.max("total").alias("page_total"),
        )
    )
    # Consecutive pages share a salt, so only very long runs are split across tasks.
    with_run_total = with_group_totals(
        checkpoint(pages),
        ["run_name"],
        shiftright("page", 16),
        {"total": (F.max, col("page_total"))},
    )
    expected_pages = greatest(
        call_function("div", col("total") + page_size - 1, lit(page_size)), lit(1)
    )
    is_present = (col("page") < col("expected_pages")) & (
        col("malformed_files") < col("files")
    )
    missing_pages = col("expected_pages") - col("present_pages")
    return (
        with_run_total.withColumn("expected_pages", expected_pages)
        .groupBy("run_name", "total", "expected_pages")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("files", "malformed_files", "records")
            ],
            count_if(is_present).alias("present_pages"),
        )
        .select(
            "run_name",
            "files",
            "malformed_files",
            "total",
            "expected_pages",
            missing_pages.alias("missing_pages"),
            "records",
            ((missing_pages == 0) & col("records").eqNullSafe(col("total"))).alias(
                "complete"
            ),
        )
    )


def page_overlaps(files: DataFrame) -> DataFrame:
    """Find records duplicated across pages of a run, as happens when the API paginates without a stable order."""
    key_fields = [field for field in FIELDS if field.key in _RECORD_KEY]
    records = flatten_records(
        explode_documents(parse_files(filter_page_files(files))), key_fields
    )
    return (
        records.dropna(subset=list(_RECORD_KEY))
        .groupBy("run_name", *_RECORD_KEY)
        .agg(
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
            count("*").alias("occurrences"),
        )
        .filter(col("first_page") < col("last_page"))
        .withColumns(
            {name: col(name).try_cast("int") for name in ("first_page", "last_page")}
        )
    )


def repeated_deliveries(files: DataFrame) -> DataFrame:
    """Find files that contain the same multiset of records, in any order, and would be double-counted.

    Files are compared by a SHA-256 of their sorted records, which avoids shuffling records or pairwise comparison.
    Each row includes its duplicate group's ``first_file`` by name and number of ``copies``.
    """
    record_texts = transform(
        _parse_file_records(FIELDS),
        lambda record: array(*extract_field_texts(record, FIELDS)),
    )
    fingerprint = sha2(to_json(sort_array("texts")), 256)
    fingerprints = (
        with_expensive_columns(parse_files(files), {"texts": record_texts})
        .filter(size("texts") > 0)
        .select(
            "file_name",
            size("texts").cast("bigint").alias("records"),
            fingerprint.alias("fingerprint"),
        )
    )
    with_copy_counts = with_group_totals(
        checkpoint(fingerprints),
        ["fingerprint"],
        pmod(xxhash64("file_name"), lit(_DUPLICATE_SALT_BUCKETS)),
        {"first_file": (F.min, col("file_name")), "copies": (F.sum, lit(1))},
    )
    return with_copy_counts.filter(col("copies") > 1).select(
        "file_name", "first_file", "copies", "records"
    )


def summarize_rejections(files: DataFrame) -> DataFrame:
    """Count the records and files that a load would reject, by file, ``reason`` and offending ``bad_text``."""
    typed_fields = [field for field in FIELDS if field.type != TEXT]
    # explode_outer keeps a null row for files without records, so malformed files are reported in the same pass.
    structs = parse_files(files).withColumn(
        "struct", explode_outer(_parse_file_records(typed_fields))
    )
    records = cast_records(
        structs.select(
            "file_name", "reason", *extract_field_texts(col("struct"), typed_fields)
        ),
        typed_fields,
    )
    return (
        records.withColumn(
            "reason",
            when(col("reason").isNull(), col("status")).otherwise(MALFORMED_FILE),
        )
        .filter(col("reason") != OK)
        .groupBy("file_name", "reason", "bad_text")
        .agg(count("*").alias("occurrences"))
    )


def _parse_file_records(fields: Sequence[Field]) -> Column:
    return flatten(
        transform(
            "documents",
            lambda text: coalesce(parse_record_structs(text, fields), array()),
        )
    )

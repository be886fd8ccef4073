"""Staged page file names: ``RUN_PAGE.json``, where RUN is ``TIMESTAMP_DAY_RESPONDENT`` or just a timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    when,
)

_PAGE_FILE_PATTERN = r"(?s)\A(.*)_([0-9]+)\.json\z"


def format_run_timestamp(run_ts: Column) -> Column:
    """Format a run's start time as ``YYYY-MM-DD_HH-MM-SS``."""
    # Avoid date_format: it converts through the session time zone, shifting timestamps that fall in a DST gap.
    return translate(substring(run_ts.cast("string"), 1, 19), " :", "_-")


def page_file_name(
    run_ts: Column, first_day: Column, respondent: Column, page: Column
) -> Column:
    """Build a page's file name. The day and respondent prevent collisions between runs with the same start time."""
    stem = concat_ws(
        "_",
        format_run_timestamp(run_ts),
        first_day.cast("string"),
        respondent,
        page.cast("string"),
    )
    return concat(stem, lit(".json"))


def is_page_file(file_name: Column) -> Column:
    return file_name.rlike(_PAGE_FILE_PATTERN)


def extract_run_name(file_name: Column) -> Column:
    return regexp_extract(file_name, _PAGE_FILE_PATTERN, 1)


def extract_page_number(file_name: Column) -> Column:
    """Extract the page number from a page file name, or return null if it overflows a bigint."""
    return regexp_extract(file_name, _PAGE_FILE_PATTERN, 2).try_cast("bigint")


def run_partitioned_path(file_name: Column) -> Column:
    """Return a file's path in a run-partitioned stage: ``runs/RUN/PAGE.json`` for run pages, else ``uploads/NAME``."""
    is_run_page = is_page_file(file_name) & file_name.rlike(r"\A[0-9]")
    run_path = regexp_replace(file_name, _PAGE_FILE_PATTERN, "runs/$1/$2.json")
    return when(is_run_page, run_path).otherwise(concat(lit("uploads/"), file_name))

"""Parse file contents into JSON documents without assuming a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    explode,
    flatten,
    format_string,
    get,
    is_valid_utf8,
    isnull,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from gridtally.functions.arrays import evaluate_once
from gridtally.functions.file_names import (
    is_page_file,
    extract_page_number,
    extract_run_name,
)
from gridtally.functions.json_values import (
    split_json_array,
    envelope_figures,
    first_non_whitespace_char,
    is_valid_json,
    why_unreadable,
)
from gridtally.operators.relational import with_expensive_columns, with_struct_fields


def parse_files(
    files: DataFrame, *, multiline: bool = False, strip_outer_array: bool = True
) -> DataFrame:
    """Replace each file's ``content`` with ``documents`` (JSON strings) and an error ``reason`` if it is malformed.

    Each non-blank line, or the whole file with ``multiline``, must be one JSON value. With ``strip_outer_array``,
    a top-level array yields one document per element. Parsing is all-or-nothing, so a malformed file has no
    documents.
    """
    text = col("content").cast("string")
    chunks = array(text)
    if not multiline:
        chunks = when(text.contains("\n"), split(text, r"\r?\n")).otherwise(chunks)
    is_utf8 = (
        is_valid_utf8(text) if dict(files.dtypes)["content"] == "binary" else lit(True)
    )

    def parse_chunk(chunk: Column) -> Column:
        """Return the documents in a chunk, or null if it is invalid JSON."""
        first_char = first_non_whitespace_char(chunk)
        return (
            when(first_char == "", array())
            .when((first_char == "[") & strip_outer_array, split_json_array(chunk))
            .when(is_valid_json(chunk), array(chunk))
        )

    def build_result(parsed_chunks: Column) -> Column:
        error_line = array_position(transform(parsed_chunks, isnull), True).cast("int")
        parse_error = evaluate_once(get(chunks, error_line - 1), why_unreadable)
        reason = when(
            error_line > 0, format_string("%s from line %d", parse_error, error_line)
        )
        return struct(
            reason.alias("reason"),
            coalesce(flatten(parsed_chunks), array()).alias("documents"),
        )

    encoding_error = struct(
        lit("not UTF-8").alias("reason"), array().alias("documents")
    )
    parsed = when(
        is_utf8, evaluate_once(transform(chunks, parse_chunk), build_result)
    ).otherwise(encoding_error)
    return with_struct_fields(files, parsed).drop("content")


def explode_documents(parsed_files: DataFrame) -> DataFrame:
    """Explode ``parse_files`` output into one row per document, with its ``json_data`` and the file's other columns."""
    return parsed_files.withColumn("json_data", explode("documents")).drop(
        "documents", "reason"
    )


def summarize_files(parsed_files: DataFrame) -> DataFrame:
    """Summarize each file in the output of ``parse_files``.

    Returns whether the file is ``readable``, its ``documents`` and ``records`` counts, and the maximum
    ``total`` reported by its documents.
    """
    record_count = aggregate(
        "_figures.records", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    summary = {
        "readable": col("reason").isNull(),
        "documents": size("_figures").cast("bigint"),
        "records": record_count,
        "total": array_max("_figures.total"),
    }
    counts_df = with_expensive_columns(
        parsed_files, {"_figures": transform("documents", envelope_figures)}
    )
    return counts_df.withColumns(summary).drop("_figures")


def filter_valid_documents(raw_df: DataFrame) -> DataFrame:
    """Keep rows whose ``json_data`` is valid JSON. The load job writes only valid rows, but other writers may not."""
    return raw_df.filter(is_valid_json(col("json_data")))


def with_envelope_counts(df: DataFrame, json_text: Column) -> DataFrame:
    """Add the ``total`` and the ``records`` count of the envelope in ``json_text``."""
    return with_struct_fields(df, envelope_figures(json_text))


def filter_page_files(files: DataFrame) -> DataFrame:
    """Keep files whose names match the page file pattern, and add their ``run_name`` and ``page``."""
    name = col("file_name")
    return files.filter(is_page_file(name)).withColumns(
        {"run_name": extract_run_name(name), "page": extract_page_number(name)}
    )

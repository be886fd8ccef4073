"""Raw documents stored as variants, so that any key can be queried without reparsing the JSON."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from gridtally.functions.json_values import (
    json_type,
    try_parse_variant,
    variant_to_text,
    why_unreadable,
)
from gridtally.operators.relational import with_expensive_columns
from gridtally.schemas import RAW_SCHEMA
from gridtally.session import cached
from gridtally.sinks.table import SourceOffset, Table

PARSED_SCHEMA = "file_name string, document variant, loaded_at timestamp_ntz"

_ARRAY_WILDCARD = "[]"


class ParsedRaw:
    """Stores documents as schemaless variants in ``table``, and unparseable rows in ``quarantine``.

    Use ``Warehouse.consume_raw(parsed.append)`` to load it incrementally from a raw table.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = Table(spark, f"{root}/parsed", PARSED_SCHEMA)
        self.quarantine = Table(
            spark, f"{root}/quarantine/documents", f"{RAW_SCHEMA}, reason string"
        )

    def append(self, raw: DataFrame, offset: SourceOffset | None = None) -> None:
        """Parse each raw row once and append it to ``table`` or ``quarantine``, without deduplicating."""
        json_col = col("json_data")
        parsed = with_expensive_columns(raw, {"document": try_parse_variant(json_col)})
        is_invalid = col("document").isNull()
        with cached(parsed.withColumn("json_data", when(is_invalid, json_col))) as df:
            self.table.append(df.filter(~is_invalid), offset)
            invalid_rows = (
                df.filter(is_invalid)
                .withColumn("reason", why_unreadable(json_col))
                .drop("document")
            )
            self.quarantine.append(invalid_rows.hint("rebalance"), offset)


def extract_path_values(document: Column, path: str) -> Column:
    """Return all values at a path such as ``response.data[].value``, where ``[]`` matches every array element.

    Keys are matched exactly. A missing key or a type mismatch along the path yields no values.
    """
    return reduce(_apply_path_step, re.findall(r"\[\]|[^.\[]+", path), array(document))


def value_counts(parsed: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Count the ``occurrences`` and distinct ``files`` for each ``path``, ``json_type`` and ``value``.

    ``value`` is null for arrays, objects and JSON null. All paths are evaluated in a single scan.
    """
    lookups = [
        struct(
            lit(path).alias("path"),
            extract_path_values(col("document"), path).alias("finds"),
        )
        for path in dict.fromkeys(paths)
    ]
    matches = parsed.select("file_name", inline(array(*lookups))).withColumn(
        "found", explode("finds")
    )
    value = when(
        ~col("json_type").isin("array", "object"), variant_to_text(col("found"))
    )
    return (
        matches.withColumn("json_type", json_type(col("found")))
        .groupBy("path", "json_type", value.alias("value"))
        .agg(
            count("*").alias("occurrences"), count_distinct("file_name").alias("files")
        )
    )


def _apply_path_step(values: Column, step: str) -> Column:
    if step == _ARRAY_WILDCARD:
        return flatten(
            F.filter(
                transform(values, lambda value: value.try_cast("array<variant>")),
                isnotnull,
            )
        )

    def get_field(value: Column) -> Column:
        if re.fullmatch(r"[\w -]+", step):
            return try_variant_get(value, f'$["{step}"]', "variant")
        # Variant path syntax cannot express every key, so fall back to a map lookup.
        return try_element_at(value.try_cast("map<string, variant>"), lit(step))

    return F.filter(transform(values, get_field), isnotnull)

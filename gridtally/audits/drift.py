"""Source schema drift detection, needed because the fact projection silently ignores unknown keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode

from gridtally.functions.json_values import json_type, parse_record_maps
from gridtally.operators.documents import filter_valid_documents
from gridtally.schemas import FIELDS, Field


def detect_schema_drift(raw: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Report record and file counts and first and last load times for each top-level record key and JSON type.

    ``mapped`` indicates whether the key maps to a fact table column.
    """
    return (
        filter_valid_documents(raw)
        .select(
            "file_name",
            "loaded_at",
            explode(parse_record_maps(col("json_data"))).alias("members"),
        )
        .select("file_name", "loaded_at", explode("members").alias("json_key", "value"))
        .groupBy("json_key", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("records"),
            count_distinct("file_name").alias("files"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .withColumn("mapped", col("json_key").isin([field.key for field in fields]))
    )

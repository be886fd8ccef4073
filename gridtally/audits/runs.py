"""Extract run checks that need no API response, so they can run before any data is fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    sequence,
    struct,
    unix_date,
)


def find_refetched_runs(runs: DataFrame) -> DataFrame:
    """Find runs from ``paging.start_runs`` whose date range overlaps an earlier run for the same respondent.

    The fact table has no unique key, so ``refetched_days`` are double-counted if both runs succeed. To avoid
    pairwise comparison, each day is assigned to the first run that requests it; a run's other days are refetches.
    """
    non_empty_runs = runs.withColumn(
        "days", datediff("last_day", "first_day") + 1
    ).filter(col("days") > 0)
    new_day_counts = (
        non_empty_runs.withColumn(
            "day", explode(sequence(unix_date("first_day"), unix_date("last_day")))
        )
        .groupBy("respondent", "day")
        .agg(F.min(struct("run_ts", "run_id"))["run_id"].alias("run_id"))
        .groupBy("run_id")
        .agg(count("*").cast("int").alias("new_days"))
    )
    refetched_days = col("days") - coalesce("new_days", lit(0))
    return (
        non_empty_runs.join(new_day_counts, "run_id", "left")
        .select(
            "run_id",
            "respondent",
            "first_day",
            "last_day",
            "days",
            refetched_days.alias("refetched_days"),
        )
        .filter(col("refetched_days") > 0)
    )

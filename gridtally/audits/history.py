"""Change history of the append-only fact table across loads.

Rows are first deduplicated by key and load. A key's loads are processed in one task only if the load count is small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from gridtally.functions.dates import month_start
from gridtally.operators.readings import ALL_ZONES, preferred_timezone_amount
from gridtally.operators.relational import repartition_if_small, with_lag_and_lead
from gridtally.schemas import RECORD_KEY

LABEL_HISTORY_SCHEMA = "kind string, code string, version int, name string, valid_from timestamp_ntz, valid_to timestamp_ntz"

LOADS_PER_TASK = 50_000

_LABELLED_CODES = {
    "fuel": ("fuel_type_code", "fuel_type_name"),
    "respondent": ("respondent_code", "respondent_name"),
}


def revision_history(facts: DataFrame) -> DataFrame:
    """Return one row each time a record's amount differs from its previous load."""
    loads = (
        repartition_if_small(facts.filter(col("period").isNotNull()), RECORD_KEY)
        .groupBy(*RECORD_KEY, "loaded_at")
        .agg(F.max("amount_generated").alias("new_amount"))
    )
    apply_load_window = _make_load_order_window_fn(facts, RECORD_KEY)
    revisions = (
        apply_load_window(loads, "new_amount")
        .filter((col("turn") > 1) & ~col("new_amount").eqNullSafe(col("before")))
        .select(
            *RECORD_KEY, "loaded_at", col("before").alias("old_amount"), "new_amount"
        )
    )
    revision = col("turn").cast("int").alias("revision")
    return apply_load_window(revisions, "loaded_at").select(
        *RECORD_KEY, revision, "loaded_at", "old_amount", "new_amount"
    )


def label_history(facts: DataFrame) -> DataFrame:
    """Build SCD Type 2 fuel and respondent dimensions, in ``LABEL_HISTORY_SCHEMA``.

    Each code takes its most frequent name in each load, with ties broken by ascending name. A new version
    starts when that name changes; the current version has a null ``valid_to``.
    """
    label_structs = [
        struct(
            lit(kind).alias("kind"),
            col(code_col).alias("code"),
            col(name_col).alias("name"),
        )
        for kind, (code_col, name_col) in _LABELLED_CODES.items()
    ]
    labels_per_load = (
        facts.select("loaded_at", inline(array(*label_structs)))
        .dropna(subset=["code", "name"])
        .groupBy("loaded_at", "kind", "code", "name")
        .count()
        .groupBy("loaded_at", "kind", "code")
        .agg(F.min(struct(-col("count"), "name"))["name"].alias("name"))
    )
    apply_load_window = _make_load_order_window_fn(facts, ["kind", "code"])
    versions = (
        apply_load_window(labels_per_load, "name")
        .filter(~col("name").eqNullSafe(col("before")))
        .select(labels_per_load.columns)
    )
    return apply_load_window(versions, "loaded_at").select(
        "kind",
        "code",
        col("turn").cast("int").alias("version"),
        "name",
        col("loaded_at").alias("valid_from"),
        col("after").alias("valid_to"),
    )


def find_restatements(facts: DataFrame) -> DataFrame:
    """Find monthly totals with late-arriving rows, returning the amount at month close and the current amount.

    A month closes at the start of the second day of the next month, after the regular load of its last day.
    """
    month = month_start("period")
    is_late = col("loaded_at").cast("date") > add_months(month, 1)
    return (
        facts.filter(col("period").isNotNull())
        .groupBy(month.alias("month"), "respondent_code", "fuel_type_code", "units")
        .agg(
            count_if(is_late).alias("late_rows"),
            F.sum(when(~is_late, col("amount_generated"))).alias("amount_at_close"),
            F.sum("amount_generated").alias("amount_now"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(col("late_rows") > 0)
    )


def measure_overcount(facts: DataFrame) -> DataFrame:
    """Compute each respondent's monthly total at three levels of deduplication.

    ``published`` sums all rows, ``without_repeats`` keeps the latest row per key, and ``one_zone`` also keeps
    only the preferred time zone. All three are computed in one pass by rolling up the previous level's sums.
    """
    latest_amount = F.max(struct("loaded_at", "amount_generated"))["amount_generated"]
    readings = (
        repartition_if_small(facts.filter(col("period").isNotNull()), ALL_ZONES)
        .groupBy(*ALL_ZONES, "period", "timezone")
        .agg(
            count("*").alias("fact_rows"),
            F.sum("amount_generated").alias("published"),
            latest_amount.alias("without_repeats"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("fact_rows", "published", "without_repeats")
    ]
    daily_totals = readings.groupBy(*ALL_ZONES, "period").agg(
        *sum_exprs, preferred_timezone_amount(col("without_repeats")).alias("one_zone")
    )
    return daily_totals.groupBy(
        month_start("period").alias("month"), "respondent_code", "units"
    ).agg(*sum_exprs, F.sum("one_zone").alias("one_zone"))


def _make_load_order_window_fn(
    facts: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that applies ``with_lag_and_lead`` in load order, with the strategy chosen by load count."""
    has_many_loads = facts.select("loaded_at").distinct().count() > LOADS_PER_TASK
    return lambda df, value_col: with_lag_and_lead(
        df, keys, "loaded_at", value_col, has_many_loads
    )

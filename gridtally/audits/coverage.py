"""Fact table audits for date coverage per respondent, arrival lag and source reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    least,
    lit,
    row_number,
    sha2,
    struct,
    when,
)

from gridtally.functions.dates import month_start
from gridtally.operators.records import cast_feed, select_valid_facts
from gridtally.operators.relational import hash_prefixed_keys
from gridtally.schemas import RECORD_KEY, RESPONDENT_DAY


def missing_day_gaps(facts: DataFrame) -> DataFrame:
    """Find missing date ranges between each respondent's first day and the latest day across all respondents.

    A gap is ``ongoing`` if it extends to that latest day.
    """
    respondent_days = _group_by_respondent_day(facts).count().select(RESPONDENT_DAY)
    latest_period = respondent_days.agg(F.max("period")).scalar()
    next_period = lead("period").over(
        Window.partitionBy("respondent_code").orderBy("period")
    )
    gap_end = coalesce(date_sub("following", 1), latest_period)
    return (
        respondent_days.withColumn("following", next_period)
        .withColumn("gap_end", gap_end)
        .filter(col("gap_end") > col("period"))
        .select(
            "respondent_code",
            date_add("period", 1).alias("gap_start"),
            "gap_end",
            datediff("gap_end", "period").alias("days"),
            col("following").isNull().alias("ongoing"),
        )
    )


def arrival_lag(facts: DataFrame, target_days: int = 1) -> DataFrame:
    """Summarize the lag in days from ``period`` to first load, and count reloaded days, per respondent and month."""
    load_times = _group_by_respondent_day(facts).agg(
        F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")
    )
    lag_days = datediff(col("first").cast("date"), "period")
    return load_times.groupBy(
        "respondent_code", month_start("period").alias("month")
    ).agg(
        count("*").cast("int").alias("days"),
        count_if(lag_days <= target_days).cast("int").alias("on_time_days"),
        avg(lag_days).alias("mean_lag"),
        F.max(lag_days).alias("max_lag"),
        count_if(col("first") != col("last")).cast("int").alias("reloaded_days"),
    )


def spot_check_sample(facts: DataFrame, days_per_month: int = 3) -> DataFrame:
    """Deterministically sample days per respondent and month to refetch and compare.

    Days are selected by a hash of respondent and day. ``weight`` is the number of days each sampled day represents.
    """
    sample_hash = sha2(
        concat_ws("|", "respondent_code", col("period").cast("string")), 256
    )
    sample_window = Window.partitionBy(
        "respondent_code", month_start("period")
    ).orderBy(sample_hash)
    candidate_count = count("*").over(
        sample_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    weight = col("candidates") / least("candidates", lit(days_per_month))
    return (
        _group_by_respondent_day(facts)
        .agg(count("*").alias("fact_rows"))
        .withColumns(
            {"place": row_number().over(sample_window), "candidates": candidate_count}
        )
        .filter(col("place") <= days_per_month)
        .select("respondent_code", "period", "fact_rows", weight.alias("weight"))
    )


def reconcile_with_source(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Return records that differ between the fact table and the source, within the source's date range.

    For each key, the maximum source amount is compared with the most recently loaded fact amount. ``status`` is
    ``missing_in_facts``, ``missing_in_source`` or ``amount_differs``.
    """
    source = select_valid_facts(cast_feed(feed)).filter(col("period").isNotNull())
    # Collect the bounds as literals so predicate pushdown can skip the rest of the history.
    first_day, last_day = source.agg(F.min("period"), F.max("period")).first()
    facts_in_range = facts.filter(col("period").between(first_day, last_day))

    combined = source.select(
        *RECORD_KEY, struct("amount_generated").alias("source")
    ).unionByName(
        facts_in_range.select(
            *RECORD_KEY, struct("loaded_at", "amount_generated").alias("fact")
        ),
        allowMissingColumns=True,
    )
    source_amount = col("source.amount_generated")
    fact_amount = col("fact.amount_generated")
    status = (
        when(col("fact").isNull(), "missing_in_facts")
        .when(col("source").isNull(), "missing_in_source")
        .when(~source_amount.eqNullSafe(fact_amount), "amount_differs")
    )
    return (
        combined.groupBy(*hash_prefixed_keys(RECORD_KEY))
        .agg(F.max("source").alias("source"), F.max("fact").alias("fact"))
        .withColumns(
            {
                "source_amount": source_amount,
                "fact_amount": fact_amount,
                "status": status,
            }
        )
        .filter(col("status").isNotNull())
        .select(*RECORD_KEY, "source_amount", "fact_amount", "status")
    )


def _group_by_respondent_day(facts: DataFrame) -> GroupedData:
    """Group facts by respondent and day, dropping null keys.

    Aggregating at this grain first limits each respondent to one row per calendar day.
    """
    valid_facts = facts.filter(
        col("respondent_code").isNotNull() & col("period").isNotNull()
    )
    return valid_facts.groupBy(RESPONDENT_DAY)

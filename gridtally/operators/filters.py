"""Filters by day and respondent, designed to drop rows before they are parsed or shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridtally.functions.dates import prior_day
from gridtally.functions.json_values import may_contain_values
from gridtally.operators.relational import fits_broadcast
from gridtally.schemas import RESPONDENT_DAY
from gridtally.session import checkpoint

# Default region to extract.
HOME_RESPONDENT = "NY"


def keep_prior_day(
    feed: DataFrame, run_ts: datetime, column: str = "period"
) -> DataFrame:
    """Filter uncast records to the day before ``run_ts``. Only periods formatted as YYYY-MM-DD match."""
    return feed.filter(col(column) == prior_day(run_ts).isoformat())


def filter_by_facet(
    rows: DataFrame,
    column: str = "respondent",
    values: Sequence[str] = (HOME_RESPONDENT,),
) -> DataFrame:
    """Return the rows whose ``column`` exactly matches one of ``values``."""
    return rows.filter(col(column).isin(list(values)))


def prefilter_files_by_values(
    files: DataFrame, values: Sequence[str] = (HOME_RESPONDENT,)
) -> DataFrame:
    """Return the files that may contain a field equal to one of ``values``.

    Uses a text search, which is much cheaper than parsing but can return false positives.
    """
    return files.filter(may_contain_values(col("content").cast("string"), values))


def get_affected_days(facts: DataFrame, coarsen: bool = True) -> DataFrame:
    """Return a batch's distinct respondent-day keys, or only its periods if the keys are too large to broadcast.

    The number of periods is bounded by the calendar, so for any batch size the potentially affected stored rows
    can be selected without shuffling the rest. If ``coarsen`` is false, always return respondent-day keys.
    """
    days = checkpoint(facts.select(RESPONDENT_DAY).distinct())
    return (
        days
        if not coarsen or fits_broadcast(days)
        else checkpoint(days.select("period").distinct())
    )

"""Calendar arithmetic that depends on neither the machine's clock nor the session's time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, trunc, weekday

DAYS_PER_YEAR = 365.25


def month_start(day: Column | str) -> Column:
    """The first day of a date's month."""
    return trunc(day, "month")


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= 5


def to_naive_utc(moment: datetime | None = None) -> datetime:
    """``moment``, or now, as a UTC clock time without a zone. A time without a zone is taken to be UTC."""
    moment = moment or datetime.now(UTC)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_literal(moment: datetime | None = None) -> Column:
    """``utc_clock_time(moment)`` as a ``timestamp_ntz`` column."""
    return lit(to_naive_utc(moment).isoformat()).cast("timestamp_ntz")


def prior_day(run_ts: datetime) -> date:
    """The day that a daily run asks for: the one before its UTC date."""
    return to_naive_utc(run_ts).date() - timedelta(days=1)

"""Strict casts for the feed's string values. Each accepts a single format and returns null for anything else.

Spark's built-in casts are more lenient: they parse ``2024-12`` as a date and `` 1e3`` as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from gridtally.schemas import AMOUNT, DATE

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PLAIN_DECIMAL_PATTERN = r"\A[+-]?[0-9]{1,30}(\.[0-9]+)?\z"


def strict_date(text: Column) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast(DATE))


def strict_amount(text: Column) -> Column:
    """Parse a plain decimal with up to 30 integer digits and round it to an integer, half away from zero."""
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast(AMOUNT))


STRICT_CASTS = {DATE: strict_date, AMOUNT: strict_amount}

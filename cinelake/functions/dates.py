"""Date parsing and week boundary expressions for the weekly schedule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_DAYS = 7
SCHEDULE_ANCHOR = date(2024, 11, 29)


def iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def modern_page_date(text: Column) -> Column:
    """Parse a date such as `Mar 5, 2024`, returning null if it is invalid."""
    matches_format = text.rlike(r"\A[A-Za-z]{3} \d\d?, (?!0000)\d{4}\z")
    return F.when(matches_format, F.try_to_date(text, "MMM d, yyyy"))


def legacy_page_date(text: Column) -> Column:
    """Parse a date such as `5 March 2024`, returning null if it is invalid."""
    matches_format = text.rlike(r"\A\d\d? [A-Za-z]+ (?!0000)\d{4}\z")
    return F.when(matches_format, F.try_to_date(text, "d MMMM yyyy"))


def week_start(end_date: Column) -> Column:
    """Return the first day of the seven-day window ending on `end_date`."""
    return F.date_sub(end_date, WEEK_DAYS - 1)


def week_end(day: Column, anchor: date = SCHEDULE_ANCHOR) -> Column:
    """Return the last day of the schedule week containing `day`. Weeks end on the anchor's weekday."""
    return F.date_add(day, F.pmod(F.datediff(F.lit(anchor), day), F.lit(WEEK_DAYS)))

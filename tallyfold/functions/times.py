"""Times without a zone that mean UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(column: str) -> Column:
    """The moment that a zoneless UTC time names.

    A cast would read it in the session's zone, where an hour can occur twice.
    """
    c = F.col(column)
    whole = F.unix_date(F.to_date(c)).cast("long") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
    return F.timestamp_seconds(whole + F.expr(f"extract(SECOND FROM `{column}`)"))


def utc_hour(column: str) -> Column:
    """Start of the hour of a zoneless UTC time."""
    c = F.col(column)
    return F.timestamp_seconds(F.unix_date(F.to_date(c)).cast("long") * 86_400 + F.hour(c) * 3_600)

"""Time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the ``width``-sized bucket since the epoch containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / width.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 job parameter, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)

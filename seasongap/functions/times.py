"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_interval(duration: timedelta) -> Column:
    return F.make_dt_interval(days=F.lit(duration.days), secs=F.lit(duration.seconds))


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the timestamp's tumbling window index. ``duration`` is floored to whole minutes."""
    epoch_days = F.unix_date(timestamp.cast("date")).cast("bigint")
    epoch_minutes = (epoch_days * 24 + F.hour(timestamp)) * 60 + F.minute(timestamp)
    return F.floor(epoch_minutes / (duration // timedelta(minutes=1)))


def hour_start(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )

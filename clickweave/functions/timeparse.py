"""Strict ISO 8601 instant parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shape of an accepted instant: date, upper-case T, time, an
# optional fraction of 1 to 6 digits, then Z or a +HH:MM / -HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"

# Spark datetime pattern for the same shape; the parser rejects dates and
# times that do not exist (April 31, hour 25) and converts offsets to UTC.
_SPARK_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_event_time(text: Column) -> Column:
    """UTC instant of an ISO 8601 date-time with zone, or null.

    The regular expression enforces the exact layout (the Spark parser alone
    would accept a lower-case z); ``try_to_timestamp`` then checks that the
    calendar date and clock time exist.  Both run inside the JVM.
    """
    parsed = F.try_to_timestamp(text, F.lit(_SPARK_PATTERN))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), parsed)


# Further layouts in which some clients send times, and Spark's patterns for them.
# They name no zone and are taken as UTC.
REPAIRABLE = {
    r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z": "yyyy-MM-dd HH:mm:ssXXX",
    r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}\z": "yyyy/MM/dd HH:mm:ssXXX",
}
EPOCH_SECONDS = r"^[0-9]{10}\z"


def repair_event_time(text: Column) -> Column:
    """``text`` in the layout of :func:`parse_event_time` if it is a time in one of
    the further layouts or ten digits, the seconds since 1970; else null."""
    seconds = F.when(text.rlike(EPOCH_SECONDS), F.timestamp_seconds(text.try_cast("long")))
    utc = F.concat(text, F.lit("Z"))
    times = [F.when(text.rlike(shape), F.try_to_timestamp(utc, F.lit(pattern))) for shape, pattern in REPAIRABLE.items()]
    iso = F.date_format(F.to_utc_timestamp(F.coalesce(*times, seconds), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss")
    return F.concat(iso, F.lit("Z"))

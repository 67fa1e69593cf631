"""Timestamp and calendar functions. All expressions are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400

# Day and month names are padded to the longest of each: "Wednesday" and "September".
CALENDAR_NAME_WIDTH = 9

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_DAY = r"(\d{4}-\d{2}-\d{2})"
_MINUTE = r"(\d{2}:\d{2})"
_SECOND = r"(:\d{2}(?:\.\d+)?)"
_OFFSET = r"(Z|[+-]\d{2}(?::?\d{2})?)"
_FULL_ISO_TIME = rf"\A{_DAY}[T ]{_MINUTE}{_SECOND}{_OFFSET}\z"
_ANY_ISO_TIME = (
    r"\A(?=\d{4}-\d{2}-|\d{8}T)(\d{4})-?(\d{2})-?(\d{2})"
    rf"(?:[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?{_OFFSET}?)?\z"
)


def in_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(
        F.lit((in_utc(moment) - _EPOCH) // timedelta(microseconds=1))
    )


def run_timestamp(as_of: datetime | None = None) -> Column:
    """Return the current timestamp, or ``as_of`` if given for a reproducible run."""
    return F.current_timestamp() if as_of is None else instant(as_of)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's ``seconds``-long bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def local_time(timestamp: Column | str, tz: str = "UTC") -> Column:
    """Convert a timestamp to local time in ``tz``, as a ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return (
        utc_ntz if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)
    )


def message_day(timestamp: Column | str, tz: str = "UTC") -> Column:
    """Truncate a timestamp to local midnight in ``tz``."""
    day = utc_day(timestamp) if tz == "UTC" else local_time(timestamp, tz).cast("date")
    return day.cast("timestamp_ntz")


def message_hour(timestamp: Column | str, tz: str = "UTC") -> Column:
    return F.hour(local_time(timestamp, tz))


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturday and Sunday. A null date returns false."""
    return F.coalesce(day_of_week(day).isin(0, 6), F.lit(False))


def calendar_parts(day: Column) -> dict[str, Column]:
    """Return the calendar year, month, day and ISO week (e.g. 2021-01-01 is in week 53)."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "week_of_year": F.weekofyear(day),
    }


def calendar_names(day: Column) -> dict[str, Column]:
    """Return English day and month names, right-padded with spaces to a fixed width."""
    return {
        "day_name": F.rpad(F.date_format(day, "EEEE"), CALENDAR_NAME_WIDTH, " "),
        "month_name": F.rpad(F.date_format(day, "MMMM"), CALENDAR_NAME_WIDTH, " "),
    }


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no offset. Return null for other input.

    A plain cast would be too lenient: it accepts ``2025`` and ``12:00`` as timestamps.
    """
    matched = F.regexp_substr(text, F.lit(_ANY_ISO_TIME))
    extended = F.regexp_replace(matched, _ANY_ISO_TIME, "$1-$2-$3T$4:$5:$6.$7Z$8")
    # Zero-fill missing time fields and drop the default Z if the input has its own offset.
    filled = F.regexp_replace(extended, r"(?<=[T:.])(?!\d)", "00")
    normalized = F.regexp_replace(filled, r"Z(?!\z)", "")
    return (
        F.when(text.rlike(_FULL_ISO_TIME), text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, with six fractional digits unless all are zero."""
    text = F.replace(local_time(timestamp).cast("string"), F.lit(" "), F.lit("T"))
    width = len("2025-01-31T23:59:59.000000")
    padded = F.when(text.contains("."), F.rpad(text, width, "0")).otherwise(text)
    return F.concat(padded, F.lit("+00:00"))

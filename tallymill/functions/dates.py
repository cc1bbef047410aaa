"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

ACCOUNTING_MONTH = "trunc(accounting_date, 'month')"

MICROSECOND = timedelta(microseconds=1)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def day(value: date) -> str:
    """Return a SQL date literal."""
    return f"DATE '{value.isoformat()}'"


def epoch_micros(timestamp: datetime) -> int:
    """Return microseconds since the Unix epoch, treating naive datetimes as UTC."""
    return (timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - _EPOCH) // MICROSECOND


def from_epoch_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + micros * MICROSECOND


def timestamp_literal(timestamp: datetime) -> str:
    """Return a SQL expression for a constant timestamp."""
    return f"timestamp_micros({epoch_micros(timestamp)})"


def time_bucket(timestamp: str, width: timedelta) -> str:
    """Return SQL for a timestamp's fixed-width bucket index, counted from the Unix epoch."""
    micros = f"unix_micros({timestamp})"
    width_micros = width // MICROSECOND
    return f"(({micros} - pmod({micros}, {width_micros})) DIV {width_micros})"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(int({time_bucket(timestamp, timedelta(days=1))}))"


def months_spanning(start_date: str, end_date: str) -> str:
    """Return SQL for an array of the first day of each month in an inclusive date range."""
    # Spark steps in local time, so a DST change at midnight would overshoot an end on the 1st.
    return f"sequence(trunc({start_date}, 'month'), last_day({end_date}), INTERVAL 1 MONTH)"

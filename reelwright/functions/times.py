"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, datetime

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def as_utc(time: datetime | str) -> datetime:
    """Convert a datetime or ISO 8601 string to UTC. Naive values are assumed to be in UTC."""
    time = datetime.fromisoformat(time) if isinstance(time, str) else time
    return time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)


def utc_hour(time: str) -> str:
    """Return the UTC hour of the day, from 0 to 23."""
    return f"pmod(unix_seconds({time}), {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR}"


def utc_month(time: str) -> str:
    """Return the first day of the timestamp's UTC month as a date."""
    return f"trunc(date_from_unix_date(int(floor(unix_seconds({time}) / {SECONDS_PER_DAY}))), 'month')"


def whole_days(start: str, end: str) -> str:
    """Return the number of complete 24-hour periods between two timestamps."""
    return f"(unix_seconds({end}) - unix_seconds({start})) div {SECONDS_PER_DAY}"

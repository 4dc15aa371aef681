"""Timestamp expressions that use UTC regardless of the session time zone."""

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"


def parse_utc(text: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds as UTC; null if malformed or invalid."""
    return f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast(concat({text}, 'Z') AS timestamp), NULL)"


def seconds_between(start: str, end: str) -> str:
    """Return the fractional seconds from ``start`` to ``end``."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND}D)"


def period_index(timestamp: str, period_sec: float) -> str:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    period_micros = int(period_sec * MICROS_PER_SECOND)
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period_micros}L)) div {period_micros}L)"


def period_start(index: str, period_sec: int) -> str:
    """Return the start timestamp of the period with the given :func:`period_index`."""
    return f"timestamp_seconds({index} * {period_sec}L)"


def hour_start(timestamp: str) -> str:
    """Truncate ``timestamp`` to the hour."""
    return period_start(period_index(timestamp, SECONDS_PER_HOUR), SECONDS_PER_HOUR)


def utc_date(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return f"date_from_unix_date(int({period_index(timestamp, SECONDS_PER_DAY)}))"


def utc_hour(timestamp: str) -> str:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return f"int(pmod({period_index(timestamp, SECONDS_PER_HOUR)}, 24))"

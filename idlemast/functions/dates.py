"""Date parsing, formatting and arithmetic, independent of the system clock and the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

AsOf = date | Column

# Date formats found in the exports: ISO, or slash-separated with an optional 24-hour or 12-hour time.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_MINUTES_SECONDS_PATTERN = r":[0-5]\d(:[0-5]\d)?"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_SLASH_DATE_PATTERN = rf"\d\d?/\d\d?/{_YEAR_PATTERN}( ([01]?\d|2[0-3]){_MINUTES_SECONDS_PATTERN}| (0?[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN} [AP]M)?"

# Epochs for spreadsheet serial dates in the default (1900) and 1904 date systems.
_SERIAL_EPOCH = date(1899, 12, 30)
_SERIAL_EPOCH_1904 = date(1904, 1, 1)
_SECONDS_PER_DAY = 86_400


def to_calendar_date(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.expr(f"CAST({column} AS date)")


def date_rank(column: str, dates: Iterable[date]) -> Column:
    """Return the 1-based position of the column's value in the sorted ``dates``."""
    return F.array_position(F.lit(sorted(dates)), F.col(column))


def lookback_cutoff(as_of: AsOf, months: int) -> Column:
    """Return midnight ``months`` calendar months before ``as_of``, clamped to the last day of a shorter month."""
    return F.add_months(F.lit(as_of), -months).cast("timestamp_ntz")


def parse_mixed_date(raw: Column, day_first: bool = False) -> Column:
    """Parse mixed-format date strings as timestamps. Invalid dates and unsupported formats return null."""
    text = F.trim(raw)
    year_first = F.regexp_replace(
        text,
        r"\A(\d+)/(\d+)/(\d+)( [\d:]+)?.*",
        "$3-$2-$1$4" if day_first else "$3-$1-$2$4",
    )
    # Convert 12-hour to 24-hour time: PM adds 12 hours, and hour 12 counts as 0.
    half_day_offset = text.endswith("PM").cast("int") - text.like("% 12:%M").cast("int")
    timestamp = year_first.try_cast("timestamp_ntz") + half_day_offset * F.expr(
        "INTERVAL 12 HOURS"
    )
    return F.when(
        text.rlike(rf"\A({_ISO_DATE_PATTERN}|{_SLASH_DATE_PATTERN})\z"), timestamp
    )


def date_parse_status(raw: Column, parsed: Column) -> Column:
    """Classify a date value as ``parsed``, ``missing`` (null or blank) or ``unreadable``."""
    return (
        F.when(parsed.isNotNull(), "parsed")
        .when(F.trim(raw) != "", "unreadable")
        .otherwise("missing")
    )


def from_serial_days(days: Column, date_system: int | Column = 1900) -> Column:
    """Convert a spreadsheet serial date to a timestamp, rounded to the second. Returns null outside years 1 to 9999."""
    epoch_offset_days = F.when(
        F.lit(date_system) == 1904, (_SERIAL_EPOCH_1904 - _SERIAL_EPOCH).days
    ).otherwise(0)
    seconds = F.round(days * _SECONDS_PER_DAY) + epoch_offset_days * _SECONDS_PER_DAY
    min_seconds = (date.min - _SERIAL_EPOCH).days * _SECONDS_PER_DAY
    max_seconds = ((date.max - _SERIAL_EPOCH).days + 1) * _SECONDS_PER_DAY - 1
    elapsed = F.when(seconds.between(min_seconds, max_seconds), seconds).cast(
        "bigint"
    ) * F.expr("INTERVAL 1 SECOND")
    return F.lit(_SERIAL_EPOCH).cast("timestamp_ntz") + elapsed


def format_report_date(date_col: Column) -> Column:
    """Format a date for the report as MM/dd/yyyy, followed by the time unless it is midnight."""
    # Avoid date_format: it converts through the session time zone, where some local times don't exist (DST gaps).
    return F.regexp_replace(
        date_col.cast("string"), r"(\d+)-(\d+)-(\d+)( 00:00:00\z)?", "$2/$3/$1"
    )


def never_leased_vacancy_start(default: date) -> Column:
    """Return a never-leased tower's vacancy start: its start date, else its stacked notice date, else ``default``."""
    return F.coalesce(
        to_calendar_date("date_start"), to_calendar_date("othvr_date"), F.lit(default)
    )


def vacancy_duration_columns(as_of: AsOf) -> dict[str, Column]:
    """Return the days, 30-day months and 365-day years from ``vacant_since`` to ``as_of``, truncated toward zero."""
    days = F.datediff(F.lit(as_of), "vacant_since").cast("bigint")
    return {
        "vacant_days": days,
        "vacant_months": F.call_function("div", days, F.lit(30)),
        "vacant_years": F.call_function("div", days, F.lit(365)),
    }

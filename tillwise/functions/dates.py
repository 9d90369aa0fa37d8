"""Strict date parsing and calendar helpers. Invalid dates parse to null instead of raising."""

from datetime import date, timedelta

from tillwise.functions.sql import quote

_COMPACT_DATE_PATTERN = quote(r"^(?!0000)\d{8}\z")
_ISO_DATE_PATTERN = quote(r"^(?!0000)\d{4}-\d\d-\d\d\z")


def compact_date(text: str) -> str:
    """Parse exactly eight digits as ``yyyyMMdd``, the date format used by web analytics."""
    number = f"try_cast({text} AS int)"
    # Integer arithmetic is several times faster than a date pattern or a regular expression.
    is_eight_digits = f"length({text}) = 8 AND ({number} >= 10000000 OR {text} RLIKE {_COMPACT_DATE_PATTERN})"
    date_parts = f"int({number} div 10000), int({number} div 100 % 100), {number} % 100"
    return f"if({is_eight_digits}, date(try_make_timestamp_ntz({date_parts}, 0, 0, 0)), NULL)"


def iso_date(text: str) -> str:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return f"if({text} RLIKE {_ISO_DATE_PATTERN}, try_cast({text} AS date), NULL)"


def parse_order_date(created_at: str) -> str:
    """Parse the date of an order timestamp, ignoring the UTC offset so the date never shifts."""
    return iso_date(f"substr({created_at}, 1, 10)")


def week_start(value: str) -> str:
    """Return the Monday on or before a date."""
    return f"trunc({value}, 'week')"


def date_sequence(start: str, end: str) -> str:
    """Return an array of dates from ``start`` to ``end`` inclusive, empty if ``end`` is earlier."""
    return f"if({start} <= {end}, sequence({start}, {end}), array())"


def last_complete_day(run_date: date) -> date:
    """Return the day before ``run_date``, since reports never include the run date itself."""
    return run_date - timedelta(days=1)


def lookback_range(
    run_date: date,
    lookback_days: int,
    start: date | None = None,
    end: date | None = None,
) -> tuple[date, date]:
    """Return the lookback window ending the day before the run, or ``(start, end)`` if both are set."""
    if start and end:
        if start > end:
            raise ValueError(f"The range starts on {start}, after its end on {end}")
        return start, end
    if lookback_days < 1:
        raise ValueError(f"The lookback must be at least one day, not {lookback_days}")
    return run_date - timedelta(days=lookback_days), last_complete_day(run_date)

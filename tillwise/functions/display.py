"""Number formatting for display. Rounds the exact double value half to even; nulls propagate."""

from tillwise.functions.sql import case_by_value


def money(value: str, currency: str | None = None) -> str:
    """Format as ``$1,234.50`` or ``$-5.00``, or as ``EUR 1,234.50`` for a non-USD ``currency``."""
    prefix = (
        f"if({currency} NOT IN ('USD', ''), {currency} || ' ', '$')"
        if currency
        else "'$'"
    )
    return f"concat({prefix}, {_format_with_separators(value, 2)})"


def count(value: str) -> str:
    """Format as an integer with thousands separators, e.g. ``1,235``."""
    return _format_with_separators(value, 0)


def format_fixed(value: str, places: int = 2) -> str:
    """Format with fixed decimal places and no thousands separators, e.g. ``1234.50``."""
    return f"replace({_format_with_separators(value, places)}, ',', '')"


def percent(rate: str) -> str:
    """Format a fraction as a percentage, e.g. ``12.34%``."""
    return f"concat({format_fixed(f'({rate}) * 100')}, '%')"


def format_point_change(change: str) -> str:
    """Format a percentage-point change, e.g. ``+0.50 pp``."""
    return f"concat(if({change} > 0, '+', ''), {format_fixed(change)}, ' pp')"


def format_percent_change(change: str, current: str) -> str:
    """Format a relative change as ``+1.2%``, or as ``from 0 to 12`` if the change is null."""
    percent_text = f"concat(if({change} > 0, '+', ''), {format_fixed(f'({change}) * 100', 1)}, '%')"
    return f"coalesce({percent_text}, concat('from 0 to ', {count(current)}))"


def format_change(kind: str, change: str, current: str) -> str:
    """Format the change in a metric comparison according to its ``kind``."""
    formats_by_kind = {
        "points": format_point_change(change),
        "no_conversions": "'no conversions'",
    }
    return case_by_value(kind, formats_by_kind, format_percent_change(change, current))


def metric_text(metric: str, value: str, currency: str | None = None) -> str:
    """Format a value for the metric named in column ``metric``, using ``n/a`` for null."""
    return f"""coalesce(CASE
        WHEN {metric} IN ('revenue', 'aov', 'ad_spend', 'cpa') THEN {money(value, currency)}
        WHEN endswith({metric}, '_rate') OR endswith({metric}, 'ctr') THEN {percent(value)}
        WHEN {metric} IN ('roas', 'site_roi') THEN {format_fixed(value)}
        WHEN {metric} = 'position' THEN {format_fixed(value, 1)}
        ELSE {count(value)}
    END, 'n/a')"""


def _format_with_separators(value: str, places: int) -> str:
    # Adding zero normalises negative zero, which would otherwise print with a minus sign.
    return f"format_number(double({value}) + 0D, {places})"

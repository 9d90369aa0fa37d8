"""Period-over-period change expressions."""

from tillwise.functions.sql import first_matching_label


def relative_change(current: str, previous: str) -> str:
    """Return the change relative to ``abs(previous)``, or null for a change from zero."""
    return f"""CASE
        WHEN {previous} <> 0 THEN (double({current}) - double({previous})) / abs(double({previous}))
        WHEN {current} = 0 THEN 0D
    END"""


def point_change(current: str, previous: str) -> str:
    """Return the change in a rate in percentage points."""
    return f"({current} - {previous}) * 100"


def tone(change: str, flat_threshold: float) -> str:
    """Classify a change as ``flat``, ``up`` or ``down``. A change from zero (null) counts as up."""
    return first_matching_label(
        {"flat": f"abs({change}) < {flat_threshold}", "down": f"{change} < 0"}, "up"
    )

"""Builders for SQL literals and verbose SQL constructs."""

from collections.abc import Iterable, Mapping
from datetime import date


def quote(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_all(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(quote, values))


def day(value: date) -> str:
    """Return a SQL date literal."""
    return f"DATE '{value.isoformat()}'"


def record(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{quote(name)}, {expr}' for name, expr in fields.items())})"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {quote(label)}"
        for label, condition in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else quote(otherwise)} END"
    )


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose conditions are true, in the order given."""
    items = ", ".join(
        f"if({condition}, {quote(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact(array({items}))"


def case_by_value(
    key_expr: str, cases: Mapping[str, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that looks up the value of ``key_expr`` in ``cases``."""
    branches = " ".join(
        f"WHEN {quote(value)} THEN {expr}" for value, expr in cases.items()
    )
    return f"CASE {key_expr} {branches} ELSE {otherwise} END"


def format_template(template: str, *values: str) -> str:
    """Build a string expression that fills each ``{}`` in ``template`` with the next value."""
    first, *rest = map(quote, template.split("{}"))
    parts = (f"{value}, {text}" for value, text in zip(values, rest, strict=True))
    return f"concat({', '.join([first, *parts])})"

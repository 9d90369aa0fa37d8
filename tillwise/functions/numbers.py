"""Sums, ratios and number parsing that never raise on bad input, even in ANSI mode."""

from tillwise.functions.sql import quote

# A scale of 6 represents ad costs, which arrive in micros, exactly.
AMOUNT_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(28,6)"

_MANTISSA_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
_NUMBER_PATTERN = quote(rf"^\s*{_MANTISSA_PATTERN}([eE][+-]?\d+)?\s*$")
_ZERO_PATTERN = r"[+-]?(0+\.?0*|\.0+)"
_EXTREME_EXPONENT_PATTERN = quote(
    rf"^\s*({_MANTISSA_PATTERN}[eE][+-]?\d{{4,}}|{_ZERO_PATTERN}[eE][+-]?\d+)\s*$"
)


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning 0 if either operand is zero or null."""
    return f"coalesce({ratio_or_null(numerator, denominator)}, 0D)"


def ratio_or_null(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null on division by zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def total(value: str, where: str | None = None) -> str:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    return f"coalesce(sum({value}){f' FILTER (WHERE {where})' if where else ''}, 0)"


def amount_total(value: str, where: str | None = None) -> str:
    """Sum money or other decimals like ``total``, keeping the type stable across re-aggregation."""
    return cast_to_total(total(value, where))


def cast_to_total(value: str) -> str:
    """Cast ``value`` to ``TOTAL_TYPE``."""
    return f"cast({value} AS {TOTAL_TYPE})"


def nan_to_null(value: str) -> str:
    """Replace NaN with null so that aggregates skip it."""
    return f"nanvl({value}, NULL)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def mean_missing_as_zero(value: str) -> str:
    """Return the mean over all rows in a group, treating null and NaN as 0."""
    return ratio(f"sum({nan_to_null(value)})", "count(*)")


def mean_skip_missing(value: str, where: str = "true") -> str:
    """Return the mean ignoring null and NaN, or null if no values remain."""
    return f"avg(if({where}, {nan_to_null(value)}, NULL))"


def weighted_sum(value: str, weight: str) -> str:
    """Return the numerator of a weighted mean, treating null and NaN as 0."""
    return total(f"{nan_to_null(value)} * {weight}")


def snap_to_zero(value: str, tolerance: float) -> str:
    """Replace floating-point residue smaller than ``tolerance`` in magnitude with 0."""
    return f"if(abs({value}) < {tolerance}, 0D, {value})"


def read_amount(text: str) -> str:
    """Parse an amount rounded to six places; null if invalid or at least 1e12 in magnitude."""
    return _parse_decimal(text, AMOUNT_TYPE)


def read_count(text: str) -> str:
    """Parse and truncate a count like ``12``, ``12.0`` or ``1e1``; null as in ``read_amount``."""
    # Scale 6 is much faster to parse and cannot round up a string of at most seven characters.
    fast_path = f"if(octet_length({text}) <= 7, bigint(try_cast({text} AS {AMOUNT_TYPE})), NULL)"
    return f"coalesce({fast_path}, {_parse_bigint(text, places=26)})"


def read_bigint(text: str) -> str:
    """Parse an identifier like ``read_count``, but over the full bigint range."""
    return _parse_bigint(text, places=19)


def read_micros(text: str) -> str:
    """Parse a value in micros (millionths) into an exact amount."""
    return (
        f"try_cast({_parse_decimal(text, 'decimal(24,6)')} * 0.000001 AS {AMOUNT_TYPE})"
    )


def parse_double(text: str) -> str:
    """Parse a double; null for anything that is not a decimal number, including ``NaN``."""
    return f"if({text} RLIKE {_NUMBER_PATTERN}, try_cast({text} AS double), NULL)"


def read_rate(text: str) -> str:
    """Parse a rate as an unrounded double; null as in ``read_amount``."""
    return f"if(abs({parse_double(text)}) < 1e12, try_cast({text} AS double), NULL)"


def _parse_bigint(text: str, places: int) -> str:
    # The decimal cast rounds, but only a run of `places` nines can carry into the integer part.
    # In any number that fits, the last of those nines is fractional, so it is safe to set it to 0.
    nines_pattern = quote(rf"((?:9\.?){{{places - 1}}})9")
    carry_safe = f"if(octet_length({text}) > {places}, regexp_replace({text}, {nines_pattern}, '$10'), {text})"
    return f"try_cast({_parse_decimal(text, f'decimal(38,{places})', usual=carry_safe)} AS bigint)"


def _parse_decimal(text: str, decimal_type: str, usual: str | None = None) -> str:
    # A decimal cast would expand 1e-999999999 or 0e50 to all its digits; a double cast gives 0.
    has_exponent = f"contains({text}, 'e') OR contains({text}, 'E')"
    has_extreme_exponent = (
        f"({has_exponent}) AND {text} RLIKE {_EXTREME_EXPONENT_PATTERN}"
    )
    sanitized = f"if({has_extreme_exponent}, string(try_cast({text} AS double)), {usual or text})"
    return f"try_cast({sanitized} AS {decimal_type})"

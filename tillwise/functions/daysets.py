"""Date sets encoded as bitmaps, with one bigint per 64-day block.

Grouping by ``day_block`` and aggregating ``day_bit`` with ``bit_or`` gives the exact distinct days
per key, while shuffling one row per block instead of one per day.
"""


def day_block(day: str) -> str:
    """Return the index of the 64-day block that contains a date."""
    return f"shiftright(unix_date({day}), 6)"


def day_bit(day: str) -> str:
    """Return the bitmask for a date within its block."""
    return f"shiftleft(1L, unix_date({day}) & 63)"


def mask_days_after(block: str, bits: str, day: str) -> str:
    """Clear the bits for all dates after ``day``."""
    return f"""CASE
        WHEN {block} < {day_block(day)} THEN {bits}
        WHEN {block} = {day_block(day)} THEN {bits} & ~shiftleft(-2L, unix_date({day}) & 63)
        ELSE 0L
    END"""


def first_set_day(block: str, bits: str) -> str:
    """Return the earliest date in a block's bitmap, or null if no bit is set."""
    position = f"nullif(instr(reverse({_to_bit_string(bits)}), '1'), 0)"
    return f"date_from_unix_date({block} * 64 + {position} - 1)"


def latest_streak_end(block: str, *bits: str, length: int = 1) -> str:
    """Return the end date of the latest streak of ``length`` days, or null if there is none.

    ``bits`` are the bitmaps of ``block`` and the preceding blocks, latest first.
    """
    bit_string = f"concat({', '.join(map(_to_bit_string, bits))})"
    position = f"nullif(instr({bit_string}, repeat('1', {length})), 0)"
    return f"date_from_unix_date({block} * 64 + 64 - {position})"


def _to_bit_string(bits: str) -> str:
    """Format a bitmap as a binary string with one character per day, latest first."""
    return f"lpad(bin({bits}), 64, '0')"

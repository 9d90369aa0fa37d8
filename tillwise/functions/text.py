"""Keyword normalisation and label truncation."""

from tillwise.functions.sql import quote

# The characters with the Unicode property White_Space. Spark's trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

_NON_WORD_PATTERN = quote(r"[^\p{L}\p{M}\p{N}]+")


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    # Trimming with a character list is slow, so skip it when both ends are visible ASCII.
    is_trimmed = f"{text} BETWEEN '!' AND '~' AND substr(binary({text}), -1) BETWEEN X'21' AND X'7E'"
    return f"if({is_trimmed}, {text}, btrim({text}, {quote(WHITE_SPACE)}))"


def keyword(text: str) -> str:
    """Lowercase and strip a keyword so that organic queries and paid terms can be compared."""
    return f"lower({strip(text)})"


def words(text: str) -> str:
    """Tokenise text into its distinct alphanumeric words, in any script."""
    return f"array_distinct(array_remove(split({text}, {_NON_WORD_PATTERN}), ''))"


def truncate_label(text: str, max_length: int, keep: int | None = None) -> str:
    """Truncate text longer than ``max_length`` code points to the first ``keep`` plus ``...``."""
    keep = max_length - 3 if keep is None else keep
    return f"if(length({text}) > {max_length}, concat(substr({text}, 1, {keep}), '...'), {text})"

"""Parse licenses from ``SPDX-License-Identifier`` tags.

A tag contains an expression: identifiers joined by AND and OR, with optional parentheses, where
WITH adds an exception to the preceding identifier. Identifiers are extracted in full, including
those that have no template.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_TAG_PATTERN = re.compile(r"SPDX-License-Identifier[ \t]*:[ \t\"'`]*", re.IGNORECASE)
_IDENTIFIER_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?"
_OPERAND_PATTERN = re.compile(
    rf"(?P<opening>[( \t]*)(?P<license>(?:DocumentRef-{_IDENTIFIER_PATTERN}:)?{_IDENTIFIER_PATTERN}\+?)"
    rf"(?:[ \t]+(?:WITH|with)[ \t]+(?P<exception>{_IDENTIFIER_PATTERN}))?(?P<closing>[) \t]*)"
    r"(?:(?P<operator>AND|OR|and|or)(?=[( \t]))?"
)


class TaggedLicense(NamedTuple):
    """A license identifier in a tag, with its span in code points and the tag's full expression."""

    license: str
    start: int
    end: int
    expression: str


def parse_spdx_tags(
    text: str, canonical_ids: Mapping[str, str]
) -> Iterator[TaggedLicense]:
    """Yield every license in every SPDX tag in ``text``.

    ``canonical_ids`` maps known identifiers, lowercased, to their canonical spelling.

    An expression stops at the end of the line or at the first token that cannot continue it, such
    as a comment terminator. After a lowercase "and", "or" or "with", an unknown lowercase word is
    treated as prose.
    """
    for tag in _TAG_PATTERN.finditer(text):
        licenses, terms, depth = [], [], 0
        for operator, operand in _iter_operands(text, tag.end(), canonical_ids):
            name = canonical_ids.get(operand["license"].lower(), operand["license"])
            licenses.append((name, *operand.span("license")))
            exception = operand["exception"]
            if exception and (
                "WITH" in operand[0].split() or not _is_prose(exception, canonical_ids)
            ):
                name = f"{name} WITH {exception}"
            num_opened = operand["opening"].count("(")
            num_closed = min(operand["closing"].count(")"), depth + num_opened)
            terms += [operator.upper(), "(" * num_opened + name + ")" * num_closed]
            depth += num_opened - num_closed
        expression = " ".join(terms[1:]) + ")" * depth
        yield from (TaggedLicense(*entry, expression) for entry in licenses)


def _iter_operands(
    text: str, pos: int, canonical_ids: Mapping[str, str]
) -> Iterator[tuple[str, re.Match]]:
    """Yield (preceding operator, operand) pairs for the expression starting at ``pos``."""
    operator = ""
    while operator is not None and (operand := _OPERAND_PATTERN.match(text, pos)):
        if operator.islower() and _is_prose(operand["license"], canonical_ids):
            return
        yield operator, operand
        operator, pos = operand["operator"], operand.end()


def _is_prose(word: str, canonical_ids: Mapping[str, str]) -> bool:
    return word.isalpha() and word.islower() and word not in canonical_ids

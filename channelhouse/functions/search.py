"""Wildcard search: ``%`` matches zero or more characters, ``_`` one, and a backslash escapes."""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class TermPredicate(NamedTuple):
    """Predicate requiring lowercase text to contain ``literal`` and match ``regex``, if set."""

    literal: str
    regex: str | None


def build_term_predicate(term: str) -> TermPredicate:
    """Build the predicate for ``%term%``; a trailing backslash escapes the closing ``%``.

    SQL ``LIKE`` rejects a backslash before an ordinary character and backtracks heavily on terms
    with many ``%``. Here each segment between two ``%`` is an atomic group that commits to its
    first match.
    """
    segments, literals = [""], [""]
    for token in re.findall(r"\\.|.", f"{term.lower()}%", re.DOTALL):
        if token == "%":
            segments.append("")
            literals.append("")
        elif token == "_":
            segments[-1] += "."
            literals.append("")
        else:
            segments[-1] += rf"\x{{{ord(token[-1]):x}}}"
            literals[-1] += token[-1]
    *unanchored_segments, suffix = segments
    if len(literals) == 2 and not suffix:
        return TermPredicate(literals[0], None)
    regex = r"(?s)\A" + "".join(
        f"(?>.*?{segment})" for segment in unanchored_segments if segment
    )
    return TermPredicate(
        max(literals, key=len), rf"{regex}.*{suffix}\z" if suffix else regex
    )


def matches_term(lowercase_text: Column, term: str) -> Column:
    """Return whether the term matches anywhere in lowercase text, or null if the text is null."""
    literal, regex = build_term_predicate(term)
    contains_literal = lowercase_text.contains(literal)
    return (
        contains_literal
        if regex is None
        else contains_literal & lowercase_text.rlike(regex)
    )


def isin_null_safe(column: str, values: set) -> Column:
    """Like ``isin``, but a null matches if ``None`` is among the values."""
    is_in_values = F.col(column).isin(values - {None})
    return is_in_values | F.col(column).isNull() if None in values else is_in_values

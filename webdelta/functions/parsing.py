"""Parsing of the raw export text columns.

Id lists arrive as JSON array text (``[1,2]``, ``["1","2"]``, ``[]``, NULL
or truncated text).  A list parses when the whole text is a JSON array; each
element keeps its place, and becomes NULL unless it is a non-negative integer
that fits in a signed 64-bit id.  All of it stays in JVM expressions, so it is
code-generated and never crosses to Python.
"""

from __future__ import annotations

import functools
import operator
import re
from re import _parser

from pyspark.sql import Column
from pyspark.sql import functions as F

# An element is an id when its text is digits only (JSON integers and quoted
# digit strings both arrive here as text).  ``\z`` rejects a trailing newline.
ID_TEXT = r"^[0-9]+\z"
# A list of digits and quotes only, without a second bracket.
PLAIN_LIST = r"^\[[0-9\", ]*\]\z"
# A decimal number written as text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# A number inside a report string: also accepts a bare fraction such as ".5".
LOOSE_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

UNKNOWN_URL = "unknown"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_one_json_value(text: str | Column) -> Column:
    """True when JSON readers take the whole text as one value, with nothing before or after it.

    Wrapped in brackets the text must be an array of one element, and with a
    further element added, of two.  Text that closes the array early cannot meet
    both.  NULL text is false.
    """
    c = _col(text)
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    return F.coalesce(alone & (F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2), F.lit(False))


def _whole_list(text: str | Column) -> Column:
    """The text if it is one complete value, else NULL; plain id lists skip the closer look."""
    c = _col(text)
    return F.when(c.rlike(PLAIN_LIST) | is_one_json_value(c), c)


def parse_id_list(text: str | Column) -> Column:
    """JSON array text -> ``array<bigint>``; invalid elements become NULL, bad text gives NULL."""
    elements = F.from_json(_whole_list(text), "array<string>")
    return F.transform(elements, lambda e: F.when(e.rlike(ID_TEXT), e.try_cast("bigint")))


def id_list_length(text: str | Column) -> Column:
    """Number of elements of a JSON array text, NULL when the text is not an array.

    Same count as ``size(parse_id_list(text))`` without building the array.
    """
    c = _col(text)
    other = F.from_json(_whole_list(c), "array<string>")
    return F.when(c.rlike(PLAIN_LIST), F.json_array_length(c)).when(other.isNotNull(), F.size(other))


def is_bounce(hits_count: str | Column) -> Column:
    """A visit is a bounce when it lists exactly one hit; a NULL count is not a bounce."""
    return F.coalesce(_col(hits_count) == 1, F.lit(False))


def parse_decimal(text: str | Column, pattern: str = DECIMAL_TEXT) -> Column:
    """Decimal text (optional sign, digits, optional fraction) -> double, else NULL."""
    c = _col(text)
    return F.when(c.rlike(pattern), c.try_cast("double"))


def parse_duration(text: str | Column) -> Column:
    """Visit duration text -> seconds as double; NULL, empty, ``n/a`` and the like give NULL."""
    return parse_decimal(text)


def url_or_unknown(url: str | Column) -> Column:
    """Entry and exit pages: a NULL URL is labelled ``'unknown'``; other text is kept byte for byte."""
    return F.coalesce(_col(url), F.lit(UNKNOWN_URL))


def matches_at_start(text: str | Column, pattern: str) -> Column:
    """True when ``pattern`` matches at the start of ``text`` (case-sensitive); NULL text is false."""
    return F.coalesce(site_match_filter(text, pattern), F.lit(False))


def literal_prefixes(pattern: str, most: int = 32) -> list[str]:
    """Texts with one of which every match of ``pattern`` begins; none if the pattern does not tell.

    ``^https?://(www[.])?shop[.]example`` gives four: with and without ``s`` and ``www.``.
    """
    try:
        tree = _parser.parse(pattern)
    except (re.error, OverflowError):
        return []
    if tree.state.flags & re.IGNORECASE:
        return []

    def extended(found: list[str], nodes) -> tuple[list[str], bool]:
        """``found`` prolonged by what the nodes spell out, and whether that is all they match."""
        for kind, value in nodes:
            name, whole = str(kind), True
            if name == "AT" and str(value) in ("AT_BEGINNING", "AT_BEGINNING_STRING"):
                longer = found
            elif name == "LITERAL":
                longer = [text + chr(value) for text in found]
            elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                longer = [text + chr(c) for text in found for _, c in value]
            elif name == "SUBPATTERN" and not value[1]:
                longer, whole = extended(found, value[3])
            elif name == "BRANCH":
                parts = [extended(found, branch) for branch in value[1]]
                longer, whole = [text for own, _ in parts for text in own], all(done for _, done in parts)
            elif name == "MAX_REPEAT" and tuple(value[:2]) == (0, 1):
                longer, whole = extended(found, value[2])
                longer = found + longer
            else:
                return found, False
            if len(longer) > most:
                return found, False
            found = longer
            if not whole:
                return found, False
        return found, True

    prefixes = sorted(set(extended([""], tree)[0]))
    return [] if "" in prefixes else [p for p in prefixes if not any(p != q and p.startswith(q) for q in prefixes)]


def site_match_filter(text: str | Column, pattern: str) -> Column:
    """Filter form of ``matches_at_start``: NULL for NULL text.

    Scans cannot take regular expressions, but they can take the texts every
    match begins with, and skip files and row groups by them.
    """
    matches = _col(text).rlike(f"^(?:{pattern})")
    begins = [_col(text).startswith(prefix) for prefix in literal_prefixes(pattern)]
    return functools.reduce(operator.or_, begins) & matches if begins else matches


def floor_div(numerator: Column, denominator: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return ((numerator - F.pmod(numerator, F.lit(denominator))) / F.lit(denominator)).cast("long")

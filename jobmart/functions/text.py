"""Text rules of the stage layer: whitespace, markup, seniority, location."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters removed as outer whitespace, as a Java regex class: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028-2029, U+202F, U+205F,
# U+3000 (the set Python's str.strip() removes).
WHITESPACE = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_OUTER_WHITESPACE = rf"\A{WHITESPACE}+|{WHITESPACE}+\z"

# Any span from '<' to the next '>' with at least one character between.
_TAG = r"<[^>]+>"

# Description words, tested as substrings of the lower-cased, tag-free text.
EXPERIENCE_SENIOR_WORDS = ("senior", "lead")
EXPERIENCE_FRESHER_WORDS = ("junior", "graduate", "entry")

# Title words, tested as substrings of the lower-cased title; dots are literal.
TITLE_SENIOR_WORDS = ("senior", "sr.", "lead")
TITLE_JUNIOR_WORDS = ("junior", "jr.")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove outer whitespace (the :data:`WHITESPACE` set); inner text and case stay."""
    return F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")


def lower_text(c) -> Column:
    """Unicode lower case."""
    return F.lower(_col(c))


def strip_html(c) -> Column:
    """Delete every '<...>' span; entities, script text and lone '<' stay."""
    return F.regexp_replace(_col(c), _TAG, "")


def _contains_any(text: Column, words) -> Column:
    cond = None
    for w in words:
        test = F.contains(text, F.lit(w))
        cond = test if cond is None else (cond | test)
    return cond


def experience_level(stripped_description) -> Column:
    """'senior', 'fresher' or 'mid' from a tag-free description; NULL for NULL."""
    text = lower_text(stripped_description)
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(_contains_any(text, EXPERIENCE_SENIOR_WORDS), F.lit("senior"))
        .when(_contains_any(text, EXPERIENCE_FRESHER_WORDS), F.lit("fresher"))
        .otherwise(F.lit("mid"))
    )


def title_seniority(title) -> Column:
    """'senior', 'junior' or 'mid' from seniority words in a title; NULL for NULL."""
    text = lower_text(title)
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(_contains_any(text, TITLE_SENIOR_WORDS), F.lit("senior"))
        .when(_contains_any(text, TITLE_JUNIOR_WORDS), F.lit("junior"))
        .otherwise(F.lit("mid"))
    )


def split_location(location) -> tuple[Column, Column, Column]:
    """(city, state, country): comma positions 1-3 of the lower-cased, stripped text.

    Missing parts are NULL, parts after the third are dropped, and a NULL or
    empty location gives three empty strings.
    """
    loc = _col(location)
    parts = F.split(strip_ws(lower_text(loc)), ",", -1)
    empty = loc.isNull() | (loc == F.lit(""))
    return tuple(
        F.when(empty, F.lit("")).otherwise(strip_ws(F.get(parts, i))) for i in range(3)
    )

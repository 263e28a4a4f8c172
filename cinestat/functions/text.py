"""String column expressions: delimited fields, release year and title length.

All are native Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions used by the parsers.
_LEADING_OR_TRAILING_SPACE = r"^\s+|\s+\z"
_ONE_TRAILING_CR = "\r\\z"
_DIGITS = r"^[0-9]+\z"
_RELEASE_YEAR = r"\(([0-9]{4})\)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove white space (blank, tab, CR, LF, ...) at both ends."""
    return F.regexp_replace(_col(c), _LEADING_OR_TRAILING_SPACE, "")


def drop_trailing_cr(c) -> Column:
    """Remove a single carriage return at the very end of the text."""
    return F.regexp_replace(_col(c), _ONE_TRAILING_CR, "")


def is_digits(c) -> Column:
    """True when the text is one or more ASCII decimal digits."""
    return _col(c).rlike(_DIGITS)


def split_fixed(c, sep: str, n: int) -> list[Column]:
    """Exactly ``n`` fields: the last keeps any further separators and
    missing fields are the empty string, never NULL."""
    parts = F.split(_col(c), sep, n)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]


def release_year(title) -> Column:
    """Year of the first ``(dddd)`` anywhere in the title, else NULL."""
    year = F.regexp_extract(_col(title), _RELEASE_YEAR, 1)
    return F.when(year != "", year.cast("int"))


def short_title(title) -> Column:
    """Title cut at its first ``(`` with an ellipsis.

    With p the position of the first bracket, a title longer than p + 2
    characters becomes its first p - 1 characters plus ``...``; a shorter
    one stays whole.  No bracket gives NULL.
    """
    t = _col(title)
    p = F.instr(t, "(")
    cut = F.concat(F.substring_index(t, "(", 1), F.lit("..."))
    return F.when(p == 0, F.lit(None).cast("string")).when(F.char_length(t) > p + 2, cut).otherwise(t)


def count_spaces(c) -> Column:
    """Number of blank characters in the text."""
    s = _col(c)
    return (F.char_length(s) - F.char_length(F.replace(s, F.lit(" "), F.lit("")))).cast("int")


def title_words(title) -> Column:
    """Spaces in the short title: the title's length in words as the model
    counts it (double spaces count twice, a leading bracket gives 0)."""
    return count_spaces(short_title(title))


# The catalog's marker for a movie without any genre.
NO_GENRES = "(no genres listed)"


def genre_list(genres) -> Column:
    """Single genres of a '|'-separated genre string, each once.

    Genres are trimmed; empty pieces and the no-genre marker are dropped, so
    a NULL or empty string gives an empty array.
    """
    parts = F.transform(F.split(F.coalesce(_col(genres), F.lit("")), r"\|"), lambda g: F.trim(g))
    return F.array_distinct(F.filter(parts, lambda g: (g != F.lit("")) & (g != F.lit(NO_GENRES))))

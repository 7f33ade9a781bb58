"""Text expressions: Unicode white-space stripping and line splitting.

Spark's ``trim`` removes only spaces, so stripping uses a regular
expression over the Unicode White_Space set: tab, LF, VT, FF, CR, NEL,
the space separators (which include U+00A0 and U+3000), and the line and
paragraph separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space as a regular-expression class (Java syntax; RE2 reads it too).
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z", "")


def rstrip_ws(c: Column) -> Column:
    """Remove trailing Unicode white space."""
    return F.regexp_replace(c, rf"{WHITE_SPACE_CLASS}+\z", "")


def is_blank(c: Column) -> Column:
    """True when the text is empty or only white space."""
    return c.rlike(rf"^{WHITE_SPACE_CLASS}*\z")


def drop_one_trailing_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def after_first(c: Column, sep: str) -> Column:
    """Text after the first ``sep``; callers check that ``sep`` occurs."""
    return F.substr(c, F.instr(c, sep) + F.lit(len(sep)))


def before_first(c: Column, sep: str) -> Column:
    """Text before the first ``sep`` (all of it when ``sep`` is absent)."""
    return F.substring_index(c, sep, 1)

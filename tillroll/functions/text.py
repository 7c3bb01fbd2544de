"""Text tidying: missing-value markers, stripping and case mapping.

Two forms exist because the flow tidies text twice.  Cleaning strips all
Unicode white space (what Python's ``str.strip`` removes); the staging models
trim only ASCII spaces, which is what SQL ``trim`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values a CSV reader treats as missing (the default NA markers of
# pandas.read_csv), compared exactly, without trimming.
MISSING_VALUE_WORDS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Code points Python's str.isspace() accepts: ASCII controls 9-13, the
# information separators 0x1C-0x1F, space, NEL, no-break space, and the
# Unicode space separators and line/paragraph separators.
WHITE_SPACE_RANGES = (
    (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
    (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
    (0x3000, 0x3000),
)


def white_space_class() -> str:
    """A regex character class of WHITE_SPACE_RANGES.

    Written with ``\\x{..}`` escapes, which both Java regexes (Spark) and RE2
    understand.
    """
    parts = []
    for lo, hi in WHITE_SPACE_RANGES:
        parts.append(f"\\x{{{lo:x}}}" if lo == hi else f"\\x{{{lo:x}}}-\\x{{{hi:x}}}")
    return "[" + "".join(parts) + "]"


WHITE_SPACE_CHARS = "".join(chr(c) for lo, hi in WHITE_SPACE_RANGES for c in range(lo, hi + 1))


def missing_to_null(c: Column) -> Column:
    """NULL when the cell is NULL or exactly a missing-value word."""
    return F.when(~c.isin(*MISSING_VALUE_WORDS), c)


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    A character-set trim, which is much cheaper than a regular expression.
    """
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing ASCII spaces (U+0020) only."""
    return F.trim(c)


def normalize_text(c: Column, case: str = "lower", form: str = "clean") -> Column:
    """Strip then lower- or upper-case a text column.

    ``form="clean"`` strips all white space (cleaning); ``form="stage"``
    trims only ASCII spaces (staging).  Case mapping is full Unicode.
    """
    tidy = {"clean": strip_text, "stage": trim_spaces}[form]
    mapper = {"lower": F.lower, "upper": F.upper}[case]
    return mapper(tidy(c))

"""Column expressions that turn survey answers typed in the field into values.

Every helper returns a ``Column`` built from Spark built-ins, so parsing stays
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Yes/no vocabularies. Matching ignores case; whether surrounding whitespace is
# removed first depends on the dialect.
TRUE_WORDS = ("true", "yes", "y", "1")
FALSE_WORDS = ("false", "no", "n", "0")
# Words the model features accept as a yes (no single-letter form).
FEATURE_TRUE_WORDS = ("true", "1", "yes")

# What counts as whitespace around an answer: controls, the space, and Unicode's other spaces and line breaks.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# A decimal number as written in a form: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An integer as written in a form: optional minus and ASCII digits only.
INTEGER_PATTERN = r"^-?[0-9]+$"
# A decimal number that must carry a decimal point (partner-form coordinates).
POINT_DECIMAL_PATTERN = r"^-?([0-9]+\.[0-9]*|\.[0-9]+)$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove whitespace from both ends, no-break and other Unicode spaces included."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def strip_or_null(c: str | Column) -> Column:
    """Stripped text, with empty text turned into null."""
    s = strip(c)
    return F.when(s != "", s)


def township_code(c: str | Column = "township") -> Column:
    """Township as a code: whitespace removed at both ends, upper-cased."""
    return F.upper(strip(c))


def township_code_spaced(c: str | Column = "township") -> Column:
    """Township as a code where inner spaces become underscores (``Orange Farm``)."""
    return F.regexp_replace(township_code(c), r"\s+", "_")


def flag_two_valued(c: str | Column) -> Column:
    """Warehouse dialect: stripped, lower-cased yes-words are true; anything else is false."""
    return F.coalesce(F.lower(strip(c)).isin(*TRUE_WORDS), F.lit(False))


def flag_three_valued(c: str | Column, stripped: bool = True) -> Column:
    """Yes-words true, no-words false, anything else null.

    The lakehouse (silver) dialect compares the raw text without stripping it,
    so ``" y "`` is unknown there; the point and partner-form dialects strip.
    """
    v = F.lower(strip(c) if stripped else col_(c))
    return F.when(v.isin(*TRUE_WORDS), F.lit(True)).when(v.isin(*FALSE_WORDS), F.lit(False))


def flag_yes_only(c: str | Column, stripped: bool = False) -> Column:
    """True when the lower-cased text is a yes-word, false otherwise (null included)."""
    v = F.lower(strip(c) if stripped else col_(c))
    return F.coalesce(v.isin(*TRUE_WORDS), F.lit(False))


def is_decimal_text(c: str | Column) -> Column:
    return strip(c).rlike(DECIMAL_PATTERN)


def decimal_value(c: str | Column, to: str = "double") -> Column:
    """Stripped text parsed as a decimal number, else null."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(to))


def point_decimal_value(c: str | Column) -> Column:
    """Stripped text parsed as a double when it is a decimal number with a point."""
    s = strip(c)
    return F.when(s.rlike(POINT_DECIMAL_PATTERN), s.try_cast("double"))


def integer_part(c: str | Column) -> Column:
    """Integer part of a decimal number ("6.5" gives 6, "-3.5" gives -3), else null."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("decimal(38,10)").try_cast("int"))


def strict_integer(c: str | Column) -> Column:
    """Integer when the stripped text is an optional sign and digits, else null ("4.0" is null)."""
    s = strip(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def title_case(c: str | Column) -> Column:
    """Stripped text in title case (``FEMALE`` becomes ``Female``)."""
    return F.initcap(F.lower(strip(c)))


def first_char_mask(c: str | Column) -> Column:
    """First code point of the raw value followed by ``***``; null stays null."""
    return F.concat(F.substring(col_(c), 1, 1), F.lit("***"))

"""Column expressions that turn raw extract text into typed values.

Every parser here is built from Spark's built-in expressions, so it runs inside
whole-stage code generation and never throws: text that does not match the
accepted form becomes null, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted raw forms.
# A clock time: one to four digits, optionally followed by a point and zeros,
# limited to digits that read as a valid time once padded to HHMM (minutes below
# 60 and, with four digits, hours below 24).
VALID_CLOCK_PATTERN = r"^([0-9]|[0-5][0-9]|[0-9][0-5][0-9]|([01][0-9]|2[0-3])[0-5][0-9])(\.0+)?\z"
# A whole or decimal number: sign, digits, optional fraction, optional exponent.
# \z is the very end: $ would also match before a final line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A calendar date written year-month-day with unpadded month and day allowed.
DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_pattern(c: Column | str, pattern: str) -> Column:
    """Delete every match of ``pattern`` from a string column."""
    return F.regexp_replace(_col(c), pattern, "")


def pad_left(c: Column | str, width: int, fill: str = "0") -> Column:
    """Left-pad a string to ``width`` characters; longer input is truncated."""
    return F.lpad(_col(c), width, fill)


def parse_timestamp(c: Column | str, fmt: str) -> Column:
    """Parse text by a datetime pattern, null when it does not fit."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def format_timestamp(c: Column | str, fmt: str) -> Column:
    """Format a timestamp or date by a datetime pattern."""
    return F.date_format(_col(c), fmt)


def cast_string(c: Column | str) -> Column:
    return _col(c).cast("string")


def whole_number(c: Column | str) -> Column:
    """Numeric text to a 32-bit integer, truncating toward zero.

    ``'12.0'`` gives 12 and ``'-3.7'`` gives -3; ``'1e2'`` gives 100. Text that is
    not a plain number (``'NaN'``, ``'inf'``, blanks, suffixes) and values outside
    the 32-bit range give null. Only the digits before the point are converted, so
    a long fraction can't round the number up; text with an exponent goes through
    double.
    """
    raw = _col(c)
    # The cast runs only on text already shaped like a number: a failed cast is costly.
    whole = F.substring_index(raw, ".", 1)
    return F.when(
        raw.rlike(NUMBER_PATTERN),
        F.when(F.lower(raw).contains("e"), raw.try_cast("double").try_cast("int"))
        .when(whole.isin("", "+", "-"), 0)
        .otherwise(whole.try_cast("int")),
    )


def clock_time(c: Column | str) -> Column:
    """Decimal clock text such as ``'905.0'`` to zero-padded ``'HH:MM'``.

    Valid text is one to four digits, optionally followed by a point and zeros.
    Hours must be below 24 and minutes below 60, so ``'2400.0'`` and ``'960.0'``
    give null, as does anything with blanks, a sign or other characters. One
    pattern checks the form and the ranges; the digits are then padded to
    ``HHMM`` and a colon is inserted, with no number formatting.
    """
    raw = _col(c)
    hhmm = F.lpad(F.substring_index(raw, ".", 1), 4, "0")
    return F.when(raw.rlike(VALID_CLOCK_PATTERN), F.overlay(hhmm, F.lit(":"), 3, 0))


def flight_date(c: Column | str) -> Column:
    """Year-month-day text to a date; month and day may be unpadded.

    Any other form (``'1/5/2019'``) and impossible dates (``'2019-02-30'``) give null.
    """
    raw = _col(c)
    return F.when(raw.rlike(DATE_PATTERN), raw.try_cast("date"))


def clock_minutes(n: Column) -> Column:
    """Minutes after midnight of an ``hhmm`` whole number (2400 gives 1440)."""
    return F.floor(n / 100) * 60 + F.pmod(n, F.lit(100))


def hour_of_clock(hhmm: Column | str) -> Column:
    """Hour part of an ``'HH:MM'`` string as an integer."""
    return F.substring(_col(hhmm), 1, 2).cast("int")


def repaired_text(text: Column | str) -> Column:
    """Text whose UTF-8 bytes were once read as Latin-1, such as ``Ã©`` for ``é``, as it was meant; other text as it is.

    Text that was misread several times is repaired as often. Each repair at
    least halves the characters beyond ASCII, so the length's binary digits
    are steps enough.
    """
    text = _col(text)

    def once(value: Column) -> Column:
        latin = value.rlike(r"\A[\x00-\xFF]*[\x80-\xFF][\x00-\xFF]*\z")
        meant = F.when(latin, F.try_validate_utf8(F.encode(value, "ISO-8859-1").cast("string")))
        return F.coalesce(meant, value)

    steps = F.sequence(F.lit(1), F.length(F.bin(F.length(text))))
    return F.aggregate(steps, text, lambda value, _: once(value))

"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside the JVM
and whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.schemas import EXCLUDED_TITLE_PATTERN, NULL_TOKENS, PRICE_BANDS

# Review dates: trimmed text of a calendar date, optionally followed by a time.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# White space removed from both ends of parsed text: space, tab, line feed,
# vertical tab, form feed and carriage return.
_WHITESPACE = " \t\n\x0b\x0c\r"
# Range of a 32-bit integer column.
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs and line breaks)."""
    return F.btrim(col_of(c), F.lit(_WHITESPACE))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that averages skip it instead of returning NaN."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def null_if_token(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Text exactly equal to one of the null tokens becomes NULL."""
    c = col_of(c)
    return F.when(~c.isin(list(tokens)), c)


def keeps_title(title: Column | str, pattern: str = EXCLUDED_TITLE_PATTERN) -> Column:
    """True when a title does not name an add-on or soundtrack; NULL titles pass."""
    return ~F.coalesce(col_of(title).rlike("(?iu)" + pattern), F.lit(False))


def parse_review_date(c: Column | str) -> Column:
    """Review date text to TIMESTAMP_NTZ, or NULL when it is not a real date.

    Accepts ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss`` after trimming; impossible
    dates such as ``2021-02-30`` and any other shape give NULL.
    """
    text = strip_space(c)
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("timestamp_ntz"))


def is_valid_iso_date(c: Column | str) -> Column:
    """True when the text is exactly a real ``yyyy-MM-dd`` date."""
    c = col_of(c)
    return c.rlike(_ISO_DATE_TEXT) & c.try_cast("date").isNotNull()


def parse_flag(c: Column | str) -> Column:
    """'true' or 'false' in any case, around white space, to a boolean; else NULL."""
    text = F.lower(strip_space(c))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def is_positive(c: Column | str) -> Column:
    """True only for a flag whose trimmed text is 'true' in any case."""
    return F.coalesce(parse_flag(c), F.lit(False))


def round_half_even_int(c: Column | str) -> Column:
    """Round to a whole number with halves to even (2.5 -> 2, 3.5 -> 4) as INT."""
    return F.bround(col_of(c), 0).cast("int")


def strict_int(c: Column | str, name: str) -> Column:
    """Cast to a 32-bit integer, failing the job on a NULL or out-of-range value.

    Both checks are explicit, so the job fails whatever the session's ANSI
    setting; a fractional value is truncated toward zero before the check.
    """
    c = col_of(c)
    whole = c.cast("bigint")
    return (F.when(c.isNull(), F.raise_error(F.lit(f"NULL value in integer column {name}")))
            .when((whole < INT_MIN) | (whole > INT_MAX),
                  F.raise_error(F.concat(F.lit(f"value out of 32-bit range in column {name}: "),
                                         c.cast("string"))))
            .otherwise(whole.cast("int")))


def strict_long(c: Column | str, name: str) -> Column:
    """Cast to a 64-bit integer, failing the job on a NULL value."""
    c = col_of(c)
    return F.when(c.isNull(), F.raise_error(F.lit(f"NULL value in integer column {name}"))) \
        .otherwise(c.cast("bigint"))


def checked_int(c: Column | str, name: str) -> Column:
    """Cast to a 32-bit integer, failing on an out-of-range value; NULL stays NULL."""
    c = col_of(c)
    return (F.when((c < INT_MIN) | (c > INT_MAX),
                   F.raise_error(F.concat(F.lit(f"value out of 32-bit range in column {name}: "),
                                          c.cast("string"))))
            .otherwise(c.cast("int")))


def price_band(price: Column | str, bands: Iterable[tuple[str, float, float]] = PRICE_BANDS) -> Column:
    """Label of the first band whose inclusive bounds hold the price; NULL if none.

    NaN prices are treated as missing.
    """
    p = nan_to_null(price)
    expr = None
    for label, low, high in bands:
        cond = p.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")

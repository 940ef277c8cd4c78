"""Parsing of scraped text into typed values: money, dates, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts found in listings: "May 20, 2011" and ISO "2011-05-20".
LISTING_DATE_FORMATS = ("MMM d, yyyy", "yyyy-MM-dd")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_digits(c) -> Column:
    """Money text with every ``$`` and ``,`` removed, as BIGINT when only ASCII digits remain.

    ``$0`` is 0; ``n/a``, negative amounts and null give null.
    """
    stripped = F.translate(_col(c), "$,", "")
    return F.when(stripped.rlike("^[0-9]+$"), stripped.try_cast("bigint"))


def money_signed(c) -> Column:
    """As ``money_digits`` but an optional leading sign is allowed."""
    stripped = F.translate(_col(c), "$,", "")
    return F.when(stripped.rlike("^[+-]?[0-9]+$"), stripped.try_cast("bigint"))


def first_dollar_amount(c) -> Column:
    """The first ``$`` amount (``$`` then digits and commas) in free text, as BIGINT."""
    digits = F.translate(F.regexp_extract(_col(c), r"\$([0-9,]+)", 1), ",", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_date(c, formats=LISTING_DATE_FORMATS) -> Column:
    """First layout that reads the text as a date; anything else is null."""
    return F.coalesce(*[F.try_to_date(_col(c), fmt) for fmt in formats])


def iso_date(c) -> Column:
    """ISO date, or the date part of an ISO timestamp; otherwise null."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def to_number(c) -> Column:
    """Text read as a number; ``NaN`` and unparseable text are null."""
    num = _col(c).try_cast("double")
    return F.when(~F.isnan(num), num)


def to_integer(c) -> Column:
    """Text read as an integer (optionally signed digits), else null."""
    text = _col(c)
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("bigint"))


def leading_int(c) -> Column:
    """Integer value of the first white-space separated token, else null (``162 minutes`` -> 162)."""
    token = F.regexp_extract(_col(c), r"(?U)^\s*(\S+)", 1)
    return F.when(token.rlike("^[+-]?[0-9]+$"), token.try_cast("int"))

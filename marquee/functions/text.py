"""Text normalisation: keys, slugs, label keys, name tokens, review text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space at either end (includes the non-breaking space).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space; inner text unchanged."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def title_key(c) -> Column:
    """Join key of a title: outer white space removed, lower-cased.

    Punctuation and accents stay, so only case and spacing variants meet.
    """
    return F.lower(strip_space(c))


def label_key(c) -> Column:
    """Key of a label cell: non-breaking space to space, colons dropped, trimmed, lower-cased."""
    text = F.regexp_replace(F.translate(_col(c), "\u00a0", " "), ":", "")
    return F.lower(strip_space(text))


@F.pandas_udf(T.StringType())
def nfkd_ascii(s: pd.Series) -> pd.Series:
    """Unicode NFKD form with every non-ASCII character dropped."""
    return s.map(
        lambda v: None if v is None else
        unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode("ascii"),
        na_action="ignore",
    )


def ascii_slug(c) -> Column:
    """Address slug: ASCII-folded, only letters, digits, ``_``, space and ``-`` kept,
    white space runs turned into one ``-``; case kept."""
    folded = nfkd_ascii(_col(c))
    kept = F.regexp_replace(folded, r"[^A-Za-z0-9_ \-]", "")
    return F.regexp_replace(kept, r" +", "-")


def word_slug(c) -> Column:
    """Accent-keeping slug: ``:`` and ``'`` removed, runs of non letters/digits to ``-``,
    outer ``-`` trimmed; case kept."""
    text = F.regexp_replace(_col(c), "[:']", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{Nd}]+", "-")
    return F.regexp_replace(text, r"^-+|-+$", "")


def name_token(c) -> Column:
    """One name as a single token: quotes removed, trimmed, inner white space runs to ``_``."""
    text = strip_space(F.regexp_replace(_col(c), "['\"]", ""))
    return F.regexp_replace(text, r"(?U)\s+", "_")


def name_tokens(names) -> Column:
    """Array of names to one space-separated token string; null gives ``''``."""
    arr = _col(names)
    return F.coalesce(F.array_join(F.transform(arr, name_token), " "), F.lit(""))


def comma_items(c) -> Column:
    """Items of a comma list, trimmed, blanks removed; null gives an empty array."""
    items = F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), strip_space)
    return F.filter(items, lambda x: x != "")


def is_blank(c) -> Column:
    """True when the value is null or only white space."""
    return _col(c).isNull() | (strip_space(_col(c)) == "")


def review_entry(title, body) -> Column:
    """Non-empty title and body of one review joined by a space ('' if both blank)."""
    t, b = _col(title), _col(body)
    return F.concat_ws(" ", F.when(t != "", t), F.when(b != "", b))


def review_sentence(title, body) -> Column:
    """The single line a review is embedded from: ``title. body`` exactly as stored."""
    return F.concat(_col(title), F.lit(". "), _col(body))

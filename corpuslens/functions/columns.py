"""Column expressions shared by the queries: domain keys, periods, lengths, bigrams."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a category code may carry that table keys replace with '_'.
KEY_SEPARATORS = "-."


def domain_key_value(domain: str) -> str:
    """Python form of :func:`domain_key` for parameters: '-' and '.' become '_', case kept."""
    return domain.translate(str.maketrans(KEY_SEPARATORS, "__"))


def domain_key(col: Column | str) -> Column:
    """Table key of a category code: every '-' and '.' replaced by '_', case kept."""
    return F.translate(_c(col), KEY_SEPARATORS, "__")


def raw_prefix_for_key(key: str) -> str:
    """Longest raw prefix every category with a key starting with ``key`` must share.

    The key maps '-', '.' and '_' alike to '_', so only the part before the first
    '_' is fixed in the raw code. A ``startswith`` on it reaches the Parquet scan
    as a pushed filter and prunes row groups; the exact key test runs after it.
    """
    return re.split(r"_", key, maxsplit=1)[0]


def month_key(date_col: Column | str) -> Column:
    """'yyyy-MM' label of a date, as text."""
    return F.date_format(_c(date_col), "yyyy-MM")


def year_key(date_col: Column | str) -> Column:
    """'yyyy' label of a date, as text."""
    return F.date_format(_c(date_col), "yyyy")


def month_start_day(month_col: Column | str) -> Column:
    """Days from 1970-01-01 to the first day of a 'yyyy-MM' month, as a double."""
    return F.unix_date(F.to_date(F.concat(_c(month_col), F.lit("-01")))).cast("double")


def year_start_day(year_col: Column | str) -> Column:
    """Days from 1970-01-01 to January 1 of a 'yyyy' year; null when it does not parse."""
    parsed = F.when(_c(year_col).rlike(r"^[0-9]{4}$"), F.try_to_date(_c(year_col), "yyyy"))
    return F.unix_date(parsed).cast("double")


def space_word_count(text: Column | str) -> Column:
    """Pieces of the text split on the single space character.

    Two adjacent spaces add an empty piece, line breaks do not split, and the empty
    string counts 1. Null stays null.
    """
    return F.when(_c(text).isNotNull(), F.size(F.split(_c(text), " ", -1))).cast("int")


def list_length(arr: Column | str) -> Column:
    """Number of elements of a list; null for a null list."""
    return F.when(_c(arr).isNotNull(), F.size(_c(arr))).cast("int")


def bigrams(tokens: Column | str) -> Column:
    """Adjacent token pairs joined by one space; lists shorter than two give none.

    The slice length is clamped so that short or empty lists never reach an
    out-of-range slice.
    """
    t = _c(tokens)
    n = F.greatest(F.size(t) - 1, F.lit(0))
    return F.when(
        t.isNotNull(),
        F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(F.array().cast("array<string>"))


def text_fingerprint(text: Column | str) -> Column:
    """SHA-256 of a text, used to compare long texts without shuffling them."""
    return F.sha2(_c(text), 256)


def list_fingerprint(arr: Column | str) -> Column:
    """SHA-256 of a list of strings, element by element in order, null kept apart."""
    return F.sha2(F.to_json(_c(arr)), 256)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col

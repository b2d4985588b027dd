"""Reading the small lexicon tables into literal lists with a checked size bound.

Stop words, noun lemmas, irregular noun forms and sentiment words are fixed
lookup tables of a few hundred to a few thousand entries. They are embedded
in column expressions as literal sets, so their size is checked before they are
read: a lexicon beyond the bound fails loudly instead of bloating every task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lexicon embedded in an expression. A full English noun lexicon has
# about 120,000 entries, so this leaves room for real lexicons while keeping the
# serialized plan small.
MAX_LEXICON_ROWS = 250_000


def _checked_rows(df: DataFrame, columns: list[str], what: str, max_rows: int):
    rows = df.select(*columns).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is too large to embed in an expression")
    return rows


def word_list(df: DataFrame | None, column: str = "word", max_rows: int = MAX_LEXICON_ROWS) -> list[str]:
    """Distinct non-null words of one column, sorted."""
    if df is None:
        return []
    rows = _checked_rows(df.where(F.col(column).isNotNull()).select(column).distinct(), [column], column, max_rows)
    return sorted(r[0] for r in rows)


def exception_map(df: DataFrame | None, max_rows: int = MAX_LEXICON_ROWS) -> dict[str, str]:
    """Irregular noun forms to their lemma (``form``, ``lemma``)."""
    if df is None:
        return {}
    rows = _checked_rows(df.where(F.col("form").isNotNull() & F.col("lemma").isNotNull()), ["form", "lemma"],
                         "noun exceptions", max_rows)
    return {r["form"]: r["lemma"] for r in rows}


def sentiment_map(df: DataFrame | None, max_rows: int = MAX_LEXICON_ROWS) -> dict[str, tuple[float, float, bool]]:
    """Sentiment words to (polarity, intensity, is_modifier)."""
    if df is None:
        return {}
    rows = _checked_rows(df.where(F.col("word").isNotNull()), ["word", "polarity", "intensity", "is_modifier"],
                         "sentiment lexicon", max_rows)
    return {
        r["word"]: (float(r["polarity"] or 0.0), float(1.0 if r["intensity"] is None else r["intensity"]),
                    bool(r["is_modifier"]))
        for r in rows
    }


@dataclass(frozen=True)
class Lexicons:
    """All lexicons a cleaning or scoring step may need, already read."""

    stop_words: list[str] = field(default_factory=list)
    lemmas: list[str] = field(default_factory=list)
    exceptions: dict[str, str] = field(default_factory=dict)
    sentiment: dict[str, tuple[float, float, bool]] = field(default_factory=dict)

    @classmethod
    def from_tables(cls, stop_words: DataFrame | None = None, noun_lemmas: DataFrame | None = None,
                    noun_exceptions: DataFrame | None = None, sentiment_lexicon: DataFrame | None = None) -> "Lexicons":
        return cls(
            stop_words=word_list(stop_words, "word"),
            lemmas=word_list(noun_lemmas, "lemma"),
            exceptions=exception_map(noun_exceptions),
            sentiment=sentiment_map(sentiment_lexicon),
        )

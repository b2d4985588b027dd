"""Text cleaning as Column expressions: no Python UDF, everything stays in the JVM.

Lexicons (stop words, noun lemmas, sentiment words) are small, fixed tables.
They are read once with a checked size bound and embedded in the expression as
literal sets, which Catalyst turns into hash lookups (``InSet``). That keeps the
per-token work inside the scan task with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F



def _empty_tokens() -> Column:
    return F.array().cast("array<string>")


# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = r" \t\n\x0B\f\r"

# Clitics and punctuation the word tokenizer turns into spaces, in the order the
# cleaning rule lists them: the clitics n't 's 'm 'd 'll 're 've at the end of a
# word (so the quoted 'standard' stays whole), '--', runs of two or more dots, brackets, double quotes, backticks, ; @ # $ % & ? ! *, and a
# ':' or ',' not followed by a digit.
WORD_SPLIT_PATTERN = (
    r"(?:n't|'s|'m|'d|'ll|'re|'ve)(?!\p{L})"
    r"|--"
    r"|\.{2,}"
    r"|[()\[\]{}<>\"`;@#$%&?!*]"
    r"|[:,](?![0-9])"
)

# Noun suffix rewrites tried when a word is not a listed irregular form:
# (suffix, replacement).
NOUN_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)

# Words that negate the sentiment phrase they directly precede.
NEGATIONS = ("no", "not", "never")


def clean_tokens(text: Column, stop_words: Sequence[str]) -> Column:
    """Lowercase ASCII word tokens without stop words (the default cleaner).

    Lowercase by Unicode rules, delete every character that is neither a-z nor
    ASCII white space, split on runs of white space, and drop empty strings,
    one-letter tokens and stop words. Order and repeats are kept; null or empty
    text gives an empty list.
    """
    kept = F.regexp_replace(F.lower(text), f"[^a-z{ASCII_WHITESPACE}]", "")
    parts = F.split(kept, f"[{ASCII_WHITESPACE}]+", -1)
    stop = list(stop_words)
    tokens = F.filter(parts, lambda w: (F.length(w) >= 2) & ~w.isin(stop) if stop else F.length(w) >= 2)
    return F.coalesce(tokens, _empty_tokens())


def word_tokens(text: Column) -> Column:
    """Lowercase word tokens made only of letters, in any script.

    A close approximation of Treebank tokenization: clitics and most punctuation
    become spaces, the text splits on white space, leading apostrophes and
    trailing dots or apostrophes are stripped, and only all-letter tokens stay.
    """
    spaced = F.regexp_replace(F.lower(text), WORD_SPLIT_PATTERN, " ")
    parts = F.split(spaced, r"\s+", -1)
    stripped = F.transform(parts, lambda w: F.when(
        w.startswith("'") | w.endswith("'") | w.endswith("."), F.regexp_replace(w, r"^'+|[.']+$", "")
    ).otherwise(w))
    return F.coalesce(F.filter(stripped, lambda w: w.rlike(r"^\p{L}+$")), _empty_tokens())


def remove_words(tokens: Column, words: Sequence[str]) -> Column:
    """Drop the elements equal to a listed word, keeping order and repeats of the rest."""
    stop = list(words)
    if not stop:
        return F.coalesce(tokens, _empty_tokens())
    return F.coalesce(F.filter(tokens, lambda w: ~w.isin(stop)), _empty_tokens())


def changing_forms(lemmas: Sequence[str], exceptions: Mapping[str, str]) -> list[str]:
    """Every word whose noun lemma can differ from the word itself.

    A word changes only when one of its candidates other than itself is a listed
    lemma: an irregular form, or the inflection of a listed lemma that a suffix
    rule maps back to it. Running each rule backwards over the lemma list gives
    those inflections, so the set is bounded by the lexicon, not by the data.
    """
    forms = set(exceptions)
    for lemma in lemmas:
        for suffix, repl in NOUN_SUFFIX_RULES:
            if lemma.endswith(repl):
                forms.add(lemma[: len(lemma) - len(repl)] + suffix)
    return sorted(forms)


def noun_lemma(word: Column, lemmas: Sequence[str], exceptions: Mapping[str, str],
               forms: Sequence[str] | None = None) -> Column:
    """Noun lemma of one word.

    Candidates are the word itself plus its irregular lemma when it is a listed
    form, or else every suffix rewrite that applies. The lemma is the shortest
    candidate found in the lemma list, ties broken alphabetically; with none
    found the word stays as it is. A single hash test against
    :func:`changing_forms` skips the candidate search for the many words that
    cannot change.
    """
    lemma_set = list(lemmas)
    if not lemma_set:
        return word
    if forms is None:
        forms = changing_forms(lemma_set, exceptions)
    if exceptions:
        exc_map = F.create_map(*[x for kv in sorted(exceptions.items()) for x in (F.lit(kv[0]), F.lit(kv[1]))])
        irregular = F.try_element_at(exc_map, word)
    else:
        irregular = F.lit(None).cast("string")
    rewrites = [
        F.when(word.endswith(suffix), F.concat(word.substr(F.lit(1), F.length(word) - len(suffix)), F.lit(repl)))
        for suffix, repl in NOUN_SUFFIX_RULES
    ]
    candidates = F.when(irregular.isNotNull(), F.array(word, irregular)).otherwise(F.array(word, *rewrites))
    found = F.filter(candidates, lambda c: c.isNotNull() & c.isin(lemma_set))
    best = F.array_min(F.transform(found, lambda c: F.struct(F.length(c).alias("n"), c.alias("w"))))
    return F.when(word.isin(list(forms)), F.coalesce(best.getField("w"), word)).otherwise(word)


def lemmatize(tokens: Column, lemmas: Sequence[str], exceptions: Mapping[str, str]) -> Column:
    """Replace each token with its noun lemma; the list keeps its length and order."""
    forms = changing_forms(lemmas, exceptions)
    return F.coalesce(F.transform(tokens, lambda w: noun_lemma(w, lemmas, exceptions, forms)), _empty_tokens())


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_list(values: Sequence[str]) -> str:
    return ", ".join(_sql_string(v) for v in values)


def lemma_sql(column: str, lemmas: Sequence[str], exceptions: Mapping[str, str]) -> str:
    """SQL of :func:`lemmatize` over a named token-list column.

    The same rule as :func:`noun_lemma`, written as one SQL lambda so a large
    lexicon reaches the JVM as a single parsed expression; its IN lists become
    hash sets (``InSet``) like the column form.
    """
    if not lemmas:
        return f"coalesce(`{column}`, array())"
    forms = changing_forms(lemmas, exceptions)
    if exceptions:
        exc = "map(" + ", ".join(f"{_sql_string(k)}, {_sql_string(v)}" for k, v in sorted(exceptions.items())) + ")"
        irregular = f"try_element_at({exc}, w)"
    else:
        irregular = "CAST(NULL AS STRING)"
    rewrites = ", ".join(
        f"CASE WHEN endswith(w, {_sql_string(s)}) THEN concat(substr(w, 1, length(w) - {len(s)}), {_sql_string(r)}) END"
        for s, r in NOUN_SUFFIX_RULES
    )
    candidates = f"CASE WHEN {irregular} IS NOT NULL THEN array(w, {irregular}) ELSE array(w, {rewrites}) END"
    found = f"filter({candidates}, c -> c IS NOT NULL AND c IN ({_sql_list(lemmas)}))"
    best = f"array_min(transform({found}, c -> named_struct('n', length(c), 'w', c))).w"
    return (f"coalesce(transform(`{column}`, w -> CASE WHEN w IN ({_sql_list(forms)}) "
            f"THEN coalesce({best}, w) ELSE w END), array())")


def with_lemmas(df, outputs: Mapping[str, str], lemmas: Sequence[str], exceptions: Mapping[str, str]):
    """Add one lemma list per (output name -> token-list column) to a DataFrame."""
    return df.withColumns({out: F.expr(lemma_sql(src, lemmas, exceptions)) for out, src in outputs.items()})


def with_clean_lemmas(df, outputs: Mapping[str, str], stop_words: Sequence[str], lemmas: Sequence[str],
                      exceptions: Mapping[str, str]):
    """Add one lemmatizing-cleaner list per (output name -> raw text column) to a DataFrame.

    Word tokens without stop words are projected first; the lemma rule then runs
    as one SQL lambda per column. The intermediate columns are dropped.
    """
    tmp = {out: f"__stop_free_{i}" for i, out in enumerate(outputs)}
    staged = df.withColumns({tmp[out]: remove_words(word_tokens(F.col(src)), stop_words) for out, src in outputs.items()})
    return with_lemmas(staged, {out: tmp[out] for out in outputs}, lemmas, exceptions).drop(*tmp.values())


def clean_lemmas(text: Column, stop_words: Sequence[str], lemmas: Sequence[str], exceptions: Mapping[str, str]) -> Column:
    """The lemmatizing cleaner: word tokens, stop words removed, then noun lemmas.

    Stop words are tested before lemmatizing, so a lemma equal to a stop word stays.
    """
    return lemmatize(remove_words(word_tokens(text), stop_words), lemmas, exceptions)


def sentiment_tokens(text: Column) -> Column:
    """Maximal runs of letters of the lowercased text, after "n't" is rewritten as " not"."""
    lowered = F.regexp_replace(F.lower(text), "n't", " not")
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(r"(\p{L}+)"), 1), F.array().cast("array<string>"))


def sentiment_from_tokens(toks: Column, lexicon: Mapping[str, tuple[float, float, bool]]) -> Column:
    """Mean phrase polarity of a token list, as a float.

    A token in the lexicon is a hit. A modifier directly followed by another hit
    joins it as a phrase worth the hit's polarity times the modifier's intensity.
    A phrase directly preceded by 'no', 'not' or 'never' divides by that intensity
    instead (the hit's own when there is no modifier), is clamped to [-1, 1] and
    then multiplied by -0.5. No hits, empty or null text score 0.0.

    Only hit positions are visited: one hash test per token finds them, and the
    phrase rules look at the neighbours of those few positions. ``toks`` should
    be a column reference, so the tokenizing runs once per text.
    """
    words = sorted(lexicon)
    if not words:
        return F.lit(0.0).cast("float")
    modifiers = [w for w in words if lexicon[w][2]]
    pol = F.create_map(*[x for w in words for x in (F.lit(w), F.lit(float(lexicon[w][0])))])
    inten = F.create_map(*[x for w in words for x in (F.lit(w), F.lit(float(lexicon[w][1])))])
    n = F.size(toks)

    def tok(i: Column) -> Column:
        return F.when((i >= 1) & (i <= n), F.element_at(toks, i))

    def is_hit(i: Column) -> Column:
        return F.coalesce(tok(i).isin(words), F.lit(False))

    def is_mod(i: Column) -> Column:
        return F.coalesce(tok(i).isin(modifiers), F.lit(False)) if modifiers else F.lit(False)

    def phrase_value(i: Column) -> Column:
        has_mod = is_mod(i - 1)
        start = F.when(has_mod, i - 1).otherwise(i)
        negated = F.coalesce(tok(start - 1).isin(list(NEGATIONS)), F.lit(False))
        polarity = F.try_element_at(pol, tok(i))
        scale = F.try_element_at(inten, F.when(has_mod, tok(i - 1)).otherwise(tok(i)))
        base = (
            F.when(negated, F.try_divide(polarity, scale))
            .when(has_mod, polarity * scale)
            .otherwise(polarity)
        )
        clamped = F.least(F.greatest(base, F.lit(-1.0)), F.lit(1.0))
        value = F.when(negated, clamped * F.lit(-0.5)).otherwise(clamped)
        is_head = ~(is_mod(i) & is_hit(i + 1))
        return F.when(is_head, value)

    positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    hits = F.filter(positions, lambda i: F.element_at(toks, i).isin(words))
    values = F.filter(F.transform(hits, phrase_value), lambda v: v.isNotNull())
    total = F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    score = F.when(F.size(values) > 0, total / F.size(values)).otherwise(F.lit(0.0))
    return F.coalesce(score, F.lit(0.0)).cast("float")


def sentiment_score(text: Column, lexicon: Mapping[str, tuple[float, float, bool]]) -> Column:
    """Sentiment of a raw text in one expression; :func:`with_sentiment` is cheaper on tables."""
    return sentiment_from_tokens(sentiment_tokens(text), lexicon)


def with_sentiment(df, outputs: Mapping[str, str], lexicon: Mapping[str, tuple[float, float, bool]]):
    """Add one sentiment column per (output name -> raw text column) to a DataFrame.

    Tokens are projected first and scored in a second projection, so each text
    is tokenized once.
    """
    if not lexicon:
        return df.withColumns({out: F.lit(0.0).cast("float") for out in outputs})
    tmp = {out: f"__sentiment_tokens_{i}" for i, out in enumerate(outputs)}
    staged = df.withColumns({tmp[out]: sentiment_tokens(F.col(src)) for out, src in outputs.items()})
    scored = staged.withColumns({out: sentiment_from_tokens(F.col(tmp[out]), lexicon) for out in outputs})
    return scored.drop(*tmp.values())

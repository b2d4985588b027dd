"""Block or allow web addresses by rules and by a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: One of these words is enough to block an address.
STRICT_TERMS = (
    "casino", "casinos", "cialis", "escort", "escorts", "gambling", "hardcore", "hentai", "malware", "nudes", "onlyfans",
    "phishing", "porn", "porno", "sexcam", "spam", "viagra", "warez", "xxx", "xvideos",
)
#: These words are common in harmless addresses too; several different ones block.
SOFT_TERMS = (
    "ad", "ads", "adult", "adults", "bet", "bets", "betting", "bingo", "bonus", "cam", "cams", "cheap", "click", "clicks",
    "coins", "crack", "cracked", "credit", "dating", "deals", "discount", "drugs", "erotic", "farm", "free", "girls", "hot",
    "jackpot", "keygen", "lingerie", "loan", "loans", "lottery", "meds", "naked", "nude", "nsfw", "payday", "pharmacy",
    "pill", "pills", "poker", "popup", "popups", "prize", "promo", "replica", "seo", "sex", "sexy", "singles", "slot",
    "slots", "torrent", "torrents", "track", "tracker", "tracking", "traffic", "webcam", "win", "winner", "x",
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: str, path: str, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits as a struct ``verdict, rule``, or null.

    Rules are pairs of a verdict and an address such as ``example.org/news/``.
    A rule fits its host and all hosts below it when the path starts with the rule's.
    """
    fits = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        here = ((F.col(host) == name) | F.endswith(F.col(host), F.lit(f".{name}"))) & F.startswith(F.col(path), F.lit(slash + rest))
        fits = F.when(here, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fits)
    return fits


def _automaton(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            found.add_word(term, (term, is_strict))
    if len(found):
        found.make_automaton()
    return found


def count_terms(address: str, found: ahocorasick.Automaton) -> tuple[int, int]:
    """How many different strict and soft terms stand as whole words in a lower-case address."""
    hits = set()
    for end, (term, is_strict) in found.iter(address) if len(found) else ():
        before, after = address[end - len(term) : end - len(term) + 1] if end >= len(term) else "", address[end + 1 : end + 2]
        if not before.isalnum() and not after.isalnum():
            hits.add((term, is_strict))
    strict = sum(is_strict for _, is_strict in hits)
    return strict, len(hits) - strict


def blocked_by_vocabulary(
    *parts: str, strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS, least_soft: int = 2
) -> Column:
    """Whether an address holds a strict term or at least ``least_soft`` different soft ones.

    ``parts`` are columns such as host and path, read together in lower case;
    null parts are empty. A term counts only as a whole word: neither a letter
    nor a digit may stand beside it.
    """

    @F.pandas_udf("boolean")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = _automaton(strict, soft)
        for addresses in batches:
            counts = [count_terms(a, found) for a in addresses]
            yield pd.Series([s >= 1 or n >= least_soft for s, n in counts], dtype="bool")

    return judged(F.lower(reduce(lambda a, b: F.concat(a, b), (F.coalesce(F.col(p), F.lit("")) for p in parts))))

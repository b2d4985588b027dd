"""Fingerprints of documents as sums over their paragraphs.

Each paragraph is hashed to a wide vector of zeros and ones, and a document's
fingerprint is the sum of its paragraphs' vectors. Sums don't depend on order,
and a paragraph can be added to a fingerprint or taken out of it without reading
the rest of the document. Three lanes of 20 bits share one number, which is kept
modulo 2**60.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Numbers per fingerprint, and lanes in each.
NUMBERS = 32
LANES = 3
BITS = 20
_MODULUS = 1 << (LANES * BITS)
_ONES = sum(1 << (BITS * lane) for lane in range(LANES))
_DIGITS = LANES * BITS // 4


def _wrapped(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_MODULUS - 1))


def _vector(paragraph: Column) -> Column:
    """One bit per lane, from a hash of the paragraph."""
    digest = F.array(F.sha2(paragraph, 256))
    lanes = lambda d: F.array(*(F.xxhash64(d, F.lit(i)).bitwiseAND(F.lit(_ONES)) for i in range(NUMBERS)))
    return F.element_at(F.transform(digest, lanes), 1)


def add(a: Column, b: Column) -> Column:
    """The fingerprint of all paragraphs of two fingerprints together."""
    return F.struct(
        (a["paragraphs"] + b["paragraphs"]).alias("paragraphs"),
        F.zip_with(a["sums"], b["sums"], lambda x, y: _wrapped(x + y)).alias("sums"),
    )


def remove(a: Column, b: Column) -> Column:
    """The fingerprint ``a`` without the paragraphs of ``b``, which it must contain."""
    return F.struct(
        (a["paragraphs"] - b["paragraphs"]).alias("paragraphs"),
        F.zip_with(a["sums"], b["sums"], lambda x, y: _wrapped(x - y)).alias("sums"),
    )


def multiset_hash(text: str | Column) -> Column:
    """Fingerprint of a text as a struct ``paragraphs, sums``.

    Paragraphs are what line breaks separate, blank ones included, so texts with
    equal paragraphs in any order have equal fingerprints. Null counts as empty,
    which is one empty paragraph.
    """
    value = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    none = F.array(*(F.lit(0).cast("long") for _ in range(NUMBERS)))
    paragraphs = F.split(value, "\n", -1)
    sums = F.aggregate(paragraphs, none, lambda so_far, p: F.zip_with(so_far, _vector(p), lambda x, y: _wrapped(x + y)))
    return F.struct(F.size(paragraphs).cast("long").alias("paragraphs"), sums.alias("sums"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in hexadecimal digits, the number of paragraphs first."""
    digits = F.transform(fingerprint["sums"], lambda n: F.lpad(F.lower(F.hex(n)), _DIGITS, "0"))
    return F.concat(F.lower(F.hex(fingerprint["paragraphs"])), F.lit("-"), F.array_join(digits, ""))


def _balances(fingerprint: Column) -> Column:
    """Per lane, how many more paragraphs set it than not."""
    lane = lambda n, i: F.shiftright(n, BITS * i).bitwiseAND(F.lit((1 << BITS) - 1)) * 2 - fingerprint["paragraphs"]
    return F.flatten(F.transform(fingerprint["sums"], lambda n: F.array(*(lane(n, i) for i in range(LANES)))))


def _product(a: Column, b: Column) -> Column:
    terms = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of paragraphs that two fingerprints have in common, from 0 to 1.

    Lanes are independent coin flips per paragraph, so the cosine of their
    balances estimates the common paragraphs over the mean size, with a standard
    error of about 0.1. Equal fingerprints give 1. A null side gives null.
    """
    norm = F.sqrt(_product(_balances(a), _balances(a)) * _product(_balances(b), _balances(b)))
    cosine = F.coalesce(F.try_divide(_product(_balances(a), _balances(b)), norm), F.lit(0.0))
    same = (a["sums"] == b["sums"]) & (a["paragraphs"] == b["paragraphs"])
    return F.when(same, 1.0).when(a.isNotNull() & b.isNotNull(), F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)))

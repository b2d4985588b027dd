"""Near duplicates by shared shingles, compared with a brute-force search."""

from __future__ import annotations

import random

from corpuslens.llm import minhash

SCHEMA = "doc_id long, text string, row int, band string, component_id int"


def _expected(texts: dict[int, str | None], percent: int = 80) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable id of each document, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def _found(spark, rows: list[tuple]) -> list[tuple]:
    docs = spark.createDataFrame([(i, t, 0, "x", 7) for i, t in rows], SCHEMA)
    return [tuple(r) for r in minhash.near_duplicates(docs).collect()]


def test_same_groups_as_comparing_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts: dict[int, str | None] = {}
    for start in range(0, 60, 12):  # chains of texts, each a little further from the first
        text = [rng.choice(words) for _ in range(rng.choice([12, 60, 200]))]
        for i in range(12):
            texts[start + i] = " ".join(text)
            for _ in range(rng.choice([0, 1, 2])):
                text[rng.randrange(len(text))] = rng.choice(words)
    texts |= {100: None, 101: "", 102: " \t\n", 103: "One two", 104: "one TWO", 105: "one two three", 106: "É é", 107: "é é"}
    texts |= {200: "same words here " * 5000, 201: "same words here " * 4000}
    found = {i: (n, g) for i, n, g in _found(spark, list(texts.items()))}
    assert found == _expected(texts)


def test_large_group_of_near_copies_is_joined(spark):
    """Copies that each changed other words, so that many pairs are less alike than asked."""
    rng = random.Random(5)
    base = [f"b{i}" for i in range(100)]
    texts = {}
    for i in range(400):
        text = list(base)
        for _ in range(rng.choice([1, 2, 3])):
            text[rng.randrange(100)] = f"x{i}"
        texts[i] = " ".join(text)
    found = {i: (n, g) for i, n, g in _found(spark, list(texts.items()))}
    assert found == _expected(texts)


def test_crowd_of_unlike_copies_is_compared_in_blocks(spark, monkeypatch):
    """Most pairs share a band, but few are alike enough: no table may hold a row for each pair."""
    rng = random.Random(6)
    texts = {}
    for i in range(300):
        text = [f"b{k}" for k in range(100)]
        for k in rng.sample(range(100), rng.choice([1, 3, 3, 3])):
            text[k] = f"x{i}"
        texts[i] = " ".join(text)
    rows, stored = {}, minhash.stored

    def counted(df, label):
        out = stored(df, label)
        rows[label] = max(rows.get(label, 0), out.count())
        return out

    monkeypatch.setattr(minhash, "stored", counted)
    monkeypatch.setattr(minhash, "_BLOCK_SHINGLES", 1 << 13, raising=False)  # some blocks, so that they meet
    found = {i: (n, g) for i, n, g in _found(spark, list(texts.items()))}
    assert found == _expected(texts)
    assert max(rows.values()) <= rows["shared-bands"]


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (None, "only this row says so"), (3, "A B C D E")]
    assert sorted(_found(spark, rows), key=str) == sorted([(5, 2, 3), (5, 2, 3), (None, 2, 3), (None, 2, None), (3, 2, 3)], key=str)
    assert _found(spark, []) == []


def test_pairs_are_given_up_only_when_almost_surely_unlike():
    assert minhash.least_matches(240, 80) > minhash.least_matches(40, 80) > 0
    # Of 240 hashes, a pair that is 80% alike agrees in 192 on average, with a standard deviation of 6.2.
    assert 155 < minhash.least_matches(240, 80) < 170
    assert minhash.least_matches(40, 80, miss=0.5) > minhash.least_matches(40, 80)

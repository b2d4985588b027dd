"""Each corpus operator against a brute-force version on small tables with odd rows.

All texts, addresses and pages here are made up for the tests, the toxic ones too.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpuslens.llm import (
    components,
    licenses,
    mixing,
    multiset_hash,
    packing,
    quality,
    simhash,
    site_style,
    toxicity,
    url_filter,
    vector_search,
)

WORDS = [a + b for a in "ka lo mi ne ru ta".split() for b in "bel dor fin gul".split()]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def documents(spark, texts):
    """With repeated rows, and extra columns whose names operators might use themselves."""
    rows = [(i, t, "s" if i % 3 else None, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, print string")


def odd_texts(rng: random.Random) -> list[str | None]:
    long = "\n".join(prose(rng, 40) for _ in range(300))
    return [None, "", " ", "\n\n", "one", long, long, "é 漢字 \U0001f600 " * 5, *(prose(rng, rng.randrange(1, 80)) for _ in range(40))]


def test_components_of_paths_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 140)}, **{i: 200 for i in (200, 201, 202)}}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("bits", [1, 3, 4, 6])
def test_every_pair_of_near_fingerprints_is_found_once(spark, bits):
    rng = np.random.default_rng(bits)
    seeds = rng.integers(0, 1 << 63, 60, dtype="u8")
    prints = np.unique([s ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, k, dtype="u8")) for s in seeds for k in range(1, 8)])
    rows = [(int(p), i) for i, p in enumerate(prints.view("i8"))]
    pairs = simhash.near_pairs(spark.createDataFrame(rows, "print long, id long"), bits).collect()
    found = [tuple(sorted(p)) for p in pairs]
    want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if np.bitwise_count(prints[i] ^ prints[j]) <= bits}
    assert len(found) == len(set(found)) and set(found) == want


def test_probes_for_near_fingerprints_are_not_broadcast(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("print"), "id")
    plan = simhash.near_pairs(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprint_counts_repeated_shingles():
    words = ["a", "b", "c", "d", "e", "a", "b", "c", "d"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(6)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 6)
    assert simhash.text_fingerprint(b"A b  c\td e a B c d") % (1 << 64) == want
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(b" \n") == 0


def test_one_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(1)
    docs = documents(spark, odd_texts(rng))
    groups = simhash.near_duplicates(docs)
    kept = simhash.drop_near_duplicates(docs.unionByName(docs.where("doc_id = 5")))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in groups.collect()})
    assert simhash.near_duplicates(docs.limit(0)).count() == simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_packing_keeps_every_token_once_without_padding(spark):
    docs = documents(spark, odd_texts(random.Random(2)))
    rows = packing.pack(docs, window=256).collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        tokenizer = packing.Tokenizer(file.read())
    for doc in docs.collect():
        pieces = sorted((r for r in rows if r["doc_id"] == doc["doc_id"]), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in pieces), "<u4")
        assert ids.tolist() == [*tokenizer.full.encode_ordinary(doc["text"] or ""), 0]
        assert [r["start"] for r in pieces] == [0, *np.cumsum([r["length"] for r in pieces])[:-1]]
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert packing.pack(docs.limit(0)).count() == 0


def test_ranks_and_vocabulary_give_the_same_ids():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ours = packing.Tokenizer(file.read())
    theirs = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ["", " ", "a  b\n\n c", "It's  10 o'clock.\t\n", "x<|endoftext|> y", "漢字 é  z ", " end \n"]:
        assert ours.encode(text).tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_neighbours_fill_a_window_before_strangers():
    rng = np.random.default_rng(3)
    topics = [rng.integers(i * 100, i * 100 + 60, (8, 64)) for i in range(4)]
    documents = [topics[i % 4][i // 4].astype("u4") for i in range(32)]
    pieces = packing.pack_shard(documents, np.ones(400, "f4"), 64.0, 512)
    for sequence in range(4):
        assert len({d % 4 for d, _, _, s, _ in pieces if s == sequence}) == 1


def companions(rows) -> list[list[int]]:
    """Ids of the documents in each sequence."""
    found: dict[int, list] = {}
    for r in rows:
        found.setdefault(r["sequence_id"], []).append(r["doc_id"])
    return list(found.values())


def test_neighbours_are_found_wherever_they_are_stored(spark):
    rng = random.Random(5)
    topics = [[a + b for a in WORDS[i::8] for b in WORDS[i::8]] for i in range(8)]
    # Each part holds one document of each topic.
    rows = [(10 * part + i, " ".join(rng.choices(topics[i], k=60))) for part in range(6) for i in range(8)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 6), "doc_id long, text string")
    together = [ids for ids in companions(packing.pack(docs, window=512).collect()) if len(ids) > 1]
    pairs = [(ids[0] % 10, i % 10) for ids in together for i in ids[1:]]
    assert sum(a == b for a, b in pairs) > 0.6 * len(pairs)


def test_related_documents_share_a_shard(spark):
    rng = random.Random(7)
    topics = [[a + b for a in WORDS[i::8] for b in WORDS[i::8]] for i in range(8)]
    rows = [(10 * i + topic, " ".join(rng.choices(topics[topic], k=60))) for i in range(40) for topic in range(8)]
    together = companions(packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), window=512, shard=16).collect())
    pairs = [(ids[0] % 10, i % 10) for ids in together for i in ids[1:]]
    assert sum(a == b for a, b in pairs) > 0.6 * len(pairs)


def test_copies_of_a_text_go_to_different_sequences(spark):
    rng = random.Random(6)
    rows = [(i, text) for i, text in enumerate(prose(rng, rng.randrange(5, 60)) for _ in range(40)) for _ in range(3)]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), window=256).collect()
    assert all(len(ids) == len(set(ids)) for ids in companions(found))


def test_sources_reach_their_targets(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randrange(1, 60)), rng.choice(["a", "b", "b", "b", "c", "c", None])) for i in range(1500)] + [(9999, None, "d"), (9998, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.assign_copies(docs).select("source", "_mix.*").collect()
    assert len(taken) == len(rows) and all(0 <= r["copies"] <= 3 for r in taken)
    for source in ("a", "b", "c", "d", None):
        own = [r for r in taken if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 3
        assert own[0]["target"] <= 3 * own[0]["source_size"] + 1e-6
    total = sum(r["size"] for r in taken)
    assert sum({r["source"]: r["target"] for r in taken}.values()) == pytest.approx(total)
    assert mixing.mix(docs).count() == sum(r["copies"] for r in taken)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_licenses_exact_and_similar(spark):
    mit = next(t for t in licenses.NOTICES if t.startswith("permission"))
    texts = ["All rights\nreserved. All RIGHTS reserved", "rights reserved all", mit.replace("charge", "any charge"), None, "",
             "Licensed under the GNU General Public License, version 3", "under the license of the public and the general"]
    got = {r["doc_id"]: r for r in licenses.license_notices(documents(spark, texts)).collect()}
    found = [[(s["first_word"], s["label"]) for s in got[i]["spans"]] for i in range(len(texts))]
    assert found == [[(0, "reserved"), (3, "reserved")], [], [(0, "mit")], [], [], [(0, "gpl-3.0"), (4, "gpl")], []]
    assert licenses.license_notices(documents(spark, texts).limit(0)).count() == 0


def test_multiset_hash_ignores_order_and_can_be_edited(spark):
    row = spark.createDataFrame([("a\nb\nc", "c\na\nb", "a\nc", "b", None)], "x string, y string, z string, b string, n string").select(
        *(multiset_hash.multiset_hash(c).alias(c) for c in "xyzbn"))
    x, y, z, b, n = (F.col(c) for c in "xyzbn")
    got = row.select(x == y, multiset_hash.remove(x, b) == z, multiset_hash.add(z, b) == x, x == z, multiset_hash.likeness(x, y),
                     multiset_hash.likeness(x, z), multiset_hash.likeness(n, n)).first()
    assert got[:5] == (True, True, True, False, 1.0) and 0.4 < got[5] < 1 and got[6] == 1.0


def test_vector_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 32)).astype("f4")
    vectors[100:140] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [1.0])]
    index = vector_search.build_index(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert index.rows.count() == 1500
    got: dict[int, list] = {}
    for r in vector_search.search(index, index.rows.where("vec_id % 100 = 7").select("vec_id", "vector"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = vectors.astype("f8")
    hits = 0
    for query, near in got.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len(set(near) & set(np.lexsort((np.arange(1500), -scores))[:10].tolist()))
    assert len(got) == 15 and hits >= 0.95 * 150
    assert got[7] == list(range(100, 110))  # ties go to smaller ids


def test_urls_rules_and_vocabulary(spark):
    urls = ["https://www.casino.example.com/a", "http://a.net/cheap-pills", "http://a.net/cheapest", "http://A.NET?x#y", None, "nothing", "http://news.org/casino", "http://xorg/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "id int, url string").select("id", url_filter.url_host("url").alias("h"), url_filter.url_path("url").alias("p"))
    got = rows.select("id", "h", "p", url_filter.matching_rule("h", "p", [("allow", "org/")])["rule"].alias("r"), url_filter.blocked_by_vocabulary("h", "p").alias("b")).orderBy("id").collect()
    assert [r["b"] for r in got] == [True, True, False, False, False, False, True, False]
    assert [r["r"] for r in got] == [None] * 6 + ["org/", None]
    assert (got[3]["h"], got[3]["p"]) == ("a.net", "") and (got[5]["h"], got[5]["p"]) == ("", "")


def test_site_template_is_cut_and_the_article_kept(spark):
    rng = random.Random(6)
    stories = [prose(rng, 20) for _ in range(30)]
    page = "<body><div class=x><p>Welcome to our site</p></div><div><h2>T{i}</h2><p>{s} A &amp;\n B<li>more {i}</div><aside>See also</aside></body>"
    rows = [(i, "http://a.com/", page.replace("{i}", str(i)).replace("{s}", s)) for i, s in enumerate(stories)] + [(98, None, None), (99, "http://b.com", "<article><p>Only <b>one</b><br>page</article><p>x")]
    got = {r["page_id"]: r["_text"] for r in site_style.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert all(got[i] == f"T{i}\n{s} A & B\nmore {i}" for i, s in enumerate(stories))
    assert got[98] == "" and got[99] == "Only one page"


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(7)
    toxic = lambda t, y: t.replace(" ", " blorgh ", 2) if y else t
    junk = lambda t, y: t if y else "%% ".join(t.upper().split())
    for module, change, score in ((toxicity, toxic, toxicity.toxicity), (quality, junk, quality.quality)):
        made = [(change(prose(rng, 60), y), y) for y in (rng.random() < 0.3 for _ in range(900))]
        model = module.fit([(t.encode(), int(y)) for t, y in made[:600]])
        held = spark.createDataFrame([(t, int(y)) for t, y in made[600:]] + [(None, None), ("", None)], "text string, y int")
        rows = held.select("y", score("text", model).alias("s")).collect()
        assert all(0 <= r["s"] <= 1 for r in rows)
        assert np.mean([(r["s"] >= 0.3) == bool(r["y"]) for r in rows if r["y"] is not None]) > 0.97


def test_maximal_segments_against_all_sums():
    rng = np.random.default_rng(8)
    for _ in range(50):
        scores = np.where(rng.random(40) < 0.3, rng.integers(1, 6, 40), -1.0)
        at = np.flatnonzero(scores > 0)
        found = toxicity.maximal_segments(at.tolist(), scores[at].tolist(), -1.0)
        best = max((scores[i : j + 1].sum() for i in range(40) for j in range(i, 40)), default=0)
        assert max((s.score for s in found), default=best) == best
        assert all(abs(scores[s.first : s.last + 1].sum() - s.score) < 1e-9 for s in found)
        assert all(a.last < b.first for a, b in zip(found, found[1:])) and {int(p) for p in at} <= {p for s in found for p in range(s.first, s.last + 1)}

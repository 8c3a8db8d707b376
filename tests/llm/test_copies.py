"""Exact and near copies against comparing all pairs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from shipscope.llm import exact_dedup, mixing, packing, simhash
from shipscope.llm.components import connected

SCHEMA = "doc_id long, text string, source string, digest string, node long"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "s", "clash", 1) for i, t in texts], SCHEMA)


def test_exact_copies(spark):
    texts = [(i, "the same  text") for i in range(40)] + [(40, "the same\ttext "), (41, "thesametext"), (42, None), (43, ""), (44, " \n")]
    texts += [(45, "other"), (46, "Other"), (47, "nb sp"), (48, "nbsp"), (45, "other")]
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    for counters in (1, 1000):
        rows = exact_dedup.mark_copies(frame(spark, texts), counters).collect()
        assert len(rows) == len(texts)
        for row in rows:
            plain = re.sub(r"[\x20\x09-\x0D]", "", dict(texts)[row["doc_id"]] or "")
            assert row["digest"] == hashlib.sha256(plain.encode()).digest()
            assert (row["keep_id"], row["group_size"]) == (min(groups[plain])[1], len(groups[plain]))
            assert row["kept"] == (row["doc_id"] == row["keep_id"])
    kept = exact_dedup.drop_copies(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "source", "digest", "node"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(g)[1] for g in groups.values())


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark):
    random.seed(3)
    words = [f"Wörd{i}É" for i in range(200)]
    texts = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "a b c"), (5, "a\x0bb c \x1c d e")]
    for base in range(6):
        text = random.choices(words, k=400)
        for copy in range(12):
            changed = list(text)
            changed[random.randrange(400)] = "changed"
            texts.append((len(texts), " ".join(changed)))
    texts.append(texts[-1])
    marks = [brute_fingerprint(t) for _, t in texts]
    parent = {i: i for i, _ in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, (i, _) in enumerate(texts):
        for b, (j, _) in enumerate(texts[:a]):
            if (marks[a] ^ marks[b]).bit_count() <= 4:
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    for tables in (2, 3, 5):
        found = simhash.near_duplicates(frame(spark, texts), tables=tables).collect()
        assert len(found) == len(texts)
        for row in found:
            assert row["fingerprint"] % 2**64 == marks[[i for i, _ in texts].index(row["doc_id"])]
            assert row["component_id"] == root(row["doc_id"])
    kept = simhash.drop_near_duplicates(frame(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({root(i) for i, _ in texts})


def test_every_pair_within_the_distance_is_linked(spark):
    random.seed(5)
    start = [random.getrandbits(64) for _ in range(40)]
    marks = list({x ^ sum(1 << b for b in random.sample(range(64), random.randrange(7))) for x in start for _ in range(8)})
    signed = [int(np.uint64(m).astype(np.int64)) for m in marks]
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    near = {(a, b) for b in range(len(marks)) for a in range(b) if (marks[a] ^ marks[b]).bit_count() <= 4}
    for tables in (2, 3, 4):
        found = {tuple(sorted((r["a"], r["b"]))) for r in simhash.near_pairs(nodes, 4, tables).collect()}
        assert found == near


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (102, 100), (7, 7)]
    random.Random(1).shuffle(chain)
    rows = connected(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}
    assert len(rows) == 64


def test_null_and_shared_ids_lose_no_text(spark):
    random.seed(7)
    texts = [" ".join(random.choices([f"w{i}" for i in range(500)], k=80)) for _ in range(6)]
    ids = [None, None, 1, 1, 2, 2**60 + 1]
    rows = [(i, t) for i, t in zip(ids, texts)] + [(None, texts[0]), (9, texts[1]), (None, texts[2])]
    expected = sorted(zip([None, 9, 1, 1, 2, 2**60 + 1], texts), key=str)
    for drop in (exact_dedup.drop_copies, simhash.drop_near_duplicates):
        kept = drop(frame(spark, rows))
        assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == expected
    assert {r["text"] for r in mixing.mixed_documents(frame(spark, rows)).collect()} == set(texts)
    assert {r["doc_id"] for r in packing.token_pieces(frame(spark, rows)).collect()} == {*ids, 9}


def test_empty_tables(spark):
    nothing = frame(spark, [])
    assert exact_dedup.mark_copies(nothing).count() == 0
    assert simhash.near_duplicates(nothing).count() == 0

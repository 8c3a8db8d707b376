"""Ranked documents equal those of a search that scores every document."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from shipscope.llm import lexical_search
from shipscope.llm.lexical_search import best, rank_documents, ranked_benchmark

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def score_all(docs, queries, k):
    """(item_id, rank, doc_id, score) by scoring every document for every query."""
    held = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    total, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    spread = Counter(term for _, c in held for term in c)
    asked: dict = {}
    for item_id, text in queries:
        asked.setdefault(item_id, set()).update(split(text))
    out = set()
    for item_id, terms in asked.items():
        scores = []
        for doc_id, counts in held:
            m = 50 + 50 * counts.total() * total // max(1, length)
            score = 0
            for term in terms & set(counts):
                w = math.floor(1000 * math.log((2 * total + 2) / (2 * spread[term] + 1)))
                score += w * (10**9 * counts[term] // (1000 * counts[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:k], 1):
            out.add((item_id, rank, None if missing else doc_id, -score))
    return out


@pytest.mark.parametrize("short", [0.0, 0.05, 1.0])
def test_search_equals_scoring_all_documents(spark, short):
    random.seed(3)
    words = [f"w{i}" for i in range(60)] + ["Ünder", "été", "X1", "naïve"]
    write = lambda n: random.choice([" ", "\n", "-", "\x00"]).join(random.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, write(random.randrange(1, 40))) for i in range(400)]
    docs += [(2**60 + 1, write(9)), (None, write(9)), (None, None), (500, ""), (501, "?! --"), (7, docs[7][1]), (502, "w1 " * 50_000)]
    queries = [(i, write(12)) for i in range(12)] + [(1, "w3 w59"), (None, "été X1"), (90, None), (91, "unheard of")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = rank_documents(frame, asked, k=10, short=short).collect()
    assert {tuple(r) for r in found} == score_all(docs, queries, 10)


def test_more_passes_find_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i % 7} b{i % 3}") for i in range(50)], "doc_id long, text string")
    queries = spark.createDataFrame([(i, f"a{i} b{i}") for i in range(7)], "item_id long, text string")
    once = {tuple(r) for r in rank_documents(docs, queries, k=5).collect()}
    monkeypatch.setattr(lexical_search, "PASS_SIZE", 10)
    assert {tuple(r) for r in rank_documents(docs, queries, k=5).collect()} == once


def test_no_documents_or_no_queries(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0


def test_best_skips_without_missing_anyone():
    random = np.random.default_rng(5)
    for least in (1, 40):
        lists = []
        for share in (0.9, 0.5, 0.1, 0.01):
            places = np.flatnonzero(random.random(5000) < share)
            lists.append((places, random.integers(1, int(10 / share), len(places))))
        sums = np.zeros(5000, np.int64)
        for places, gains in lists:
            sums[places] += gains
        expected = [i for i in np.lexsort((np.arange(5000), -sums))[:20] if sums[i] >= least]
        places, scores = best(lists, 20, least, window=512)
        assert sorted(places) == sorted(expected) and (sums[places] == scores).all()


def test_benchmark_over_sample_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    queries = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    assert {tuple(r) for r in ranked_benchmark(spark, folder).collect()} == score_all(docs, queries, 50)

"""The quality classifier on held-out rows, and nearest vectors against brute force."""

from __future__ import annotations

import random

import numpy as np

from shipscope.llm import curve_search, quality


def test_classifier_tells_tables_from_prose(spark):
    random.seed(4)
    words = ["river", "stone", "über", "walks", "and", "the", "of", "quiet", "house", "été"]
    rows = []
    for i in range(300):
        text = random.choices(words, k=60)
        rows.append((i, " | ".join(text).upper() if i % 3 == 0 else " ".join(text) + ".", int(i % 3 > 0), "x"))
    docs = spark.createDataFrame(rows + [(900, None, None, "x"), (901, "", None, "x")], "doc_id long, text string, label int, score string")
    model = quality.train_on(docs, docs.where("doc_id < 200 or doc_id > 800").select("doc_id", "label"))
    scored = {r["doc_id"]: r["chance"] for r in quality.score_documents(docs, model, "chance").collect()}
    assert all(0 <= s <= 1 for s in scored.values()) and scored[900] == scored[901]
    assert all((scored[i] > 0.5) == bool(label) for i, _, label, _ in rows if i >= 200)
    kept = quality.good_documents(docs.where("doc_id < 300"), model)
    assert kept.columns == docs.columns and {r["doc_id"] % 3 for r in kept.collect()} == {1, 2}


def test_classifier_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = quality.train_on(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert [r["s"] for r in quality.score_documents(docs, model, "s").collect()] == [0.5]
    assert quality.score_documents(docs.limit(0), model, "s").count() == 0


def test_hilbert_neighbours_differ_in_one_step():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = curve_search.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def search(spark, vectors, **options):
    rows = [(i, v, i % 20 == 0, "x") for i, v in vectors]
    frame = spark.createDataFrame(rows, "id long, vector array<float>, query boolean, rank string")
    found = {}
    for row in curve_search.nearest(frame, **options).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["id"], row["score"]))
        assert row["rank"] == len(found[row["query_id"]])
    return found


def truth(vectors, k=20):
    good = [(i, np.array(v, "f4").astype(float)) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)]
    ids, matrix = np.array([i for i, _ in good]), np.stack([v for _, v in good])
    for i, v in good:
        if i % 20 == 0:
            scores = np.array([v @ other for other in matrix])
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            yield i, [(int(ids[j]), scores[j]) for j in order]


def test_nearest_vectors_are_found(spark):
    random_numbers = np.random.default_rng(1)
    centers = random_numbers.standard_normal((40, 16))
    points = centers[np.arange(3000) % 40] + 0.2 * random_numbers.standard_normal((3000, 16))
    vectors = list(enumerate(points.tolist()))
    found = search(spark, vectors, block=256, sample=500)
    hits = [len({i for i, _ in found[q]} & {i for i, _ in best}) / 20 for q, best in truth(vectors)]
    assert np.mean(hits) >= 0.9


def test_odd_vectors_and_copies(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(i, [1.0, 2.0, 0.5]) for i in range(60)] + [(60 + i, [float(i), 1.0, 0.0]) for i in range(21)]
    vectors += [(100, None), (101, []), (120, [nan, 1.0, 1.0]), (121, [0.0] * 3), (140, [inf, 0.0, 1.0]), (141, [1.0, None, 1.0]), (160, [1.0, 2.0])]
    found, best = search(spark, vectors), dict(truth([v for v in vectors if v[0] != 160]))
    assert set(found) == set(best)
    for query, expected in best.items():
        assert [i for i, _ in found[query]] == [i for i, _ in expected]
        assert np.allclose([s for _, s in found[query]], [s for _, s in expected], rtol=1e-12)
    assert search(spark, []) == {} and search(spark, [(0, None), (1, [0.0])]) == {}
    assert search(spark, [(0, [1.0]), (1, [2.0])]) == {0: [(1, 2.0)]}


def test_one_vector_repeated_very_often(spark):
    random = np.random.default_rng(8)
    rows = [(i, [1.0, 2.0, 3.0], i == 70_000) for i in range(100_000)]
    rows += [(200_000 + i, random.normal(size=3).tolist(), i == 0) for i in range(50)]
    found = curve_search.nearest(spark.createDataFrame(rows, "id long, vector array<double>, query boolean"), k=4).collect()
    assert [r["id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 70_000] == [0, 1, 2, 3]


def test_long_texts_leave_fewer_rows_to_learn_from(spark):
    texts = [(i, " ".join(f"{'good' if i % 2 else 'bad'}{j}" for j in range(30)), i % 2) for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, label int")
    models = [quality.train_on(docs, docs.select("doc_id", "label"), most_bytes=most).first() for most in (10**6, 2000, 0)]
    assert models[0]["model"] != models[1]["model"] and any(models[1]["model"]) and not any(models[2]["model"])

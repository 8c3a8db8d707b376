"""Shards and mixes that keep every source's share."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shipscope.llm import mixing, sharding

SCHEMA = "doc_id long, text string, source string, row string, stratum string, taken int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "y", 5) for i, t, s in rows], SCHEMA)


def test_every_shard_has_the_mixture(spark):
    rows = [(i, f"text {i}", "big" if i % 3 else f"s{i % 9}" if i % 5 else None) for i in range(1000)] + [(0, "text 0", None)]
    docs = frame(spark, rows)
    placed = sharding.interleave(docs, "source", 7).collect()
    assert len(placed) == len(rows)
    shards = defaultdict(list)
    for row in placed:
        shards[row["shard"]].append(row)
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    share = Counter(s for *_, s in rows)
    for found in shards.values():
        assert sorted(r["slot"] for r in found) == list(range(len(found)))
        for source, n in Counter(r["source"] for r in found).items():
            assert abs(n - share[source] / 7) <= 2
    again = sharding.interleave(docs.repartition(5), "source", 7).collect()
    place = lambda found: sorted((r["doc_id"], r["shard"], r["slot"]) for r in found if r["doc_id"])
    assert place(again) == place(placed)
    assert sharding.interleave(frame(spark, []), "source", 7).count() == 0


def test_many_small_sources_are_sorted_in_many_cells(spark, monkeypatch):
    # Each source has one row, so all would have the same rank but for the random part.
    cells = []
    positions = sharding.positions

    def watched(rows, group, at, order, size=None):
        if group == "all":
            cells.append(rows.groupBy(F.floor(F.col(at) * 100)).count().agg(F.max("count")).first()[0])
        return positions(rows, group, at, order, size)

    monkeypatch.setattr(sharding, "positions", watched)
    docs = spark.range(100_000).select("id", F.col("id").cast("string").alias("source"))
    shards = sharding.interleave(docs, "source", 16).groupBy("shard").count().collect()
    assert {r["count"] for r in shards} == {6250} and cells[0] < 1500


def test_shards_hold_whole_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "scratch_path", lambda _, name: str(tmp_path / name))
    rows = [(i, f"text {i} é" if i else None, f"s{i % 3}") for i in range(100)]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in sharding.balanced_shards(spark, str(tmp_path), 4).collect()}
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted((r["doc_id"], r["text"], r["source"]) for r in written if r["text"]) == rows[1:]
    assert len(written) == len(found) == 100
    for row in written:
        data, place = (row["text"] or "").encode(), found[row["doc_id"]]
        assert (place["shard"], place["slot"]) == (row["shard"], row["slot"])
        assert (place["size"], place["text_crc32"]) == (len(data) + 1, zlib.crc32(data))


def level(sizes: dict, weights: dict, repeats: int = 3) -> dict:
    """Targets by sharing what is left again and again, as the rule is worded."""
    target, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if left * weights[s] / total >= repeats * sizes[s]}
        if not over:
            return target | {s: left * weights[s] / total for s in open_sources}
        target |= {s: repeats * sizes[s] for s in over}
        left -= sum(repeats * sizes[s] for s in over)
        open_sources -= over
    return target


def test_mix_meets_its_targets(spark):
    rows = [(i, "word\x0b" * (i % 400 + 1), ["a", "b", "é", None][min(3, i % 23)]) for i in range(900)]
    rows += [(900, None, "a"), (901, "", "empty"), (902, "x " * 9000, "z"), (903, "one", "tiny"), (5, rows[5][1], rows[5][2])]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = level(sizes, {s: 1 + i % 3 for i, s in enumerate(ordered)})
    mixed = mixing.mix(frame(spark, rows)).collect()
    assert len(mixed) == len(rows)
    taken, source_of = Counter(), {i: s for i, _, s in rows}
    for row in mixed:
        source = source_of[row["doc_id"]]
        assert row["source_size"] == sizes[source] and math.isclose(row["target"], targets[source], abs_tol=1e-6)
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[source] += row["taken"]
    for source, target in targets.items():  # slots hold one word each here
        assert abs(taken[source] - target) <= 6
    again = mixing.mix(frame(spark, rows).repartition(5)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, mixed), key=str)
    copies = mixing.mixed_documents(frame(spark, rows))
    assert copies.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    assert max(Counter(r["doc_id"] for r in copies.where("doc_id <> 5").collect()).values()) <= 3


def test_slots_keep_shares_at_any_point(spark):
    shares = {"a": 0.7, "b": 0.2, "c": 0.1}
    sources = spark.createDataFrame([(s, round(2000 * share)) for s, share in shares.items()], "source string, words long")
    rows = sorted((r["slot"], r["source"], r["block"]) for r in mixing.schedule(sources, 1000).collect())
    seen = Counter()
    for slot, source, block in rows:
        assert slot == sum(seen.values()) and block == seen[source]
        seen[source] += 1
        assert all(abs(seen[s] - share * (slot + 1)) < 4 for s, share in shares.items())
    assert len(rows) == 1000


def test_slots_say_what_is_taken_and_when(spark):
    rows = [(i, " ".join(f"{i}.{j}" for j in range(i % 50 + 1)), "ab"[i % 3 == 0]) for i in range(200)]
    texts = {i: text.split() for i, text, _ in rows}
    docs = frame(spark, rows)
    order = sorted(tuple(r) for r in mixing.mix_order(docs, block=16).collect())
    slots, taken = defaultdict(list), Counter()
    for slot, place, doc_id, begin, end in order:
        assert place == sum(len(words) for _, words in slots[slot]) and 0 <= begin < end <= len(texts[doc_id])
        slots[slot].append((doc_id, texts[doc_id][begin:end]))
        taken[doc_id] += end - begin
    mixed = {r["doc_id"]: r for r in mixing.mix(docs, block=16).collect()}
    assert {i: r["taken"] for i, r in mixed.items() if r["taken"]} == taken
    assert {i: r["first_slot"] for i, r in mixed.items() if r["taken"]} == {i: min(s for s, held in slots.items() if i in dict(held)) for i in taken}
    source_of, words = {i: s for i, _, s in rows}, Counter()
    for slot, held in sorted(slots.items()):
        assert len({source_of[i] for i, _ in held}) == 1
        assert sum(len(part) for _, part in held) == 16
        words[source_of[held[0][0]]] += 16
    goal = {source_of[i]: r["target"] for i, r in mixed.items()}
    assert all(abs(words[s] - goal[s]) <= 3 * 16 for s in goal)


def test_empty_tables(spark):
    assert mixing.mix(frame(spark, [])).count() == 0
    only_empty = mixing.mix(frame(spark, [(1, "", "a"), (2, None, None)])).collect()
    assert [r["taken"] for r in only_empty] == [0, 0]

"""Token ids, packing and training order: exact round trips."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shipscope.llm import packing, training_order
from shipscope.llm.tokens import token_ids, vocabulary_path

TEXTS = [None, "", "word", "It's  odd\n\n \t spacing ", "é😀 ３½ x<|endoftext|>y", "longer text " * 2000, "tie " * 50, "tie " * 50]


def expected_ids(text):
    tool = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tool.encode(text or "", add_special_tokens=False).ids + [2]


def frame(spark):
    rows = [(i, t, "s", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "s", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, item int")


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=st.sampled_from("abé'stL 1²\t\n\r\x1c _-<|>.😀"), max_size=60))
def test_ids_match_the_tokenizer(text):
    assert token_ids(text, vocabulary_path(), 2).tolist() == expected_ids(text)


def test_pieces_are_packed_without_gaps(spark):
    pieces = packing.token_pieces(frame(spark)).collect()
    by_document = defaultdict(list)
    for row in pieces:
        assert 1 <= row["length"] <= 1024 and len(row["ids"]) == 4 * row["length"]
        by_document[row["doc_id"], row["piece"]].append(row)
    for i, text in enumerate(TEXTS):
        ids, own = expected_ids(text), [by_document[i, p][0] for p in range(sum(k[0] == i for k in by_document))]
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == ids
        assert all(r["length"] == 1024 for r in own[1:])
    packed = packing.packed_documents(frame(spark)).collect()
    assert len(packed) == len(pieces)
    content = lambda rows: sorted((r["doc_id"], r["piece"], r["start"], r["length"], bytes(r["ids"])) for r in rows)
    assert content(packed) == content(pieces)
    sequences = defaultdict(list)
    for row in packed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def test_packing_comes_near_its_bound(spark):
    random.seed(2)
    lengths = [random.randint(1, 60) if i % 3 else random.randint(300, 1024) for i in range(4000)]
    items = spark.createDataFrame(list(enumerate(lengths)), "item long, length long")
    packed = packing.pack(items, partition_rows=500)
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.count("*").alias("rows")).collect()
    assert sum(r["rows"] for r in fill) == 4000 and max(r["n"] for r in fill) <= 1024
    bound = packing.fewest(np.array(lengths), 1024)
    assert bound <= len(fill) <= bound * 1.02 + 1


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=7))
def test_no_packing_beats_the_bound(lengths):
    def best(left, bins):
        if not left:
            return len(bins)
        tries = [best(left[1:], bins[:i] + (b + left[0],) + bins[i + 1 :]) for i, b in enumerate(bins) if b + left[0] <= 12]
        return min([*tries, best(left[1:], (*bins, left[0]))])

    assert packing.fewest(np.array(lengths), 12) <= best(tuple(lengths), ())
    bins, offsets, fill = packing.best_fit(np.array(lengths), 12)
    assert fill.sum() == sum(lengths) and fill.max() <= 12 and len(set(zip(bins, offsets))) == len(lengths)


@pytest.mark.parametrize("count", [1, 2, 3, 100, 4097])
def test_permutation_is_one_to_one(count):
    orders = [training_order.permute(np.arange(count), count, key) for key in (1, 2)]
    for order in orders:
        assert sorted(order) == list(range(count))
    assert count < 100 or (orders[0] != orders[1]).any()


def test_shards_hold_every_token_and_can_be_read_from_any_slot(spark, tmp_path):
    stored = str(tmp_path / "sequences")
    training_order.token_sequences(frame(spark).repartition(2), length=64).write.parquet(stored)
    sequences = spark.read.parquet(stored)
    ordered = training_order.in_training_order(sequences, shard_rows=16)
    rows = {r["slot"]: r for r in ordered.collect()}
    assert sorted(rows) == list(range(sequences.count()))
    held = defaultdict(int)
    for row in rows.values():
        assert row["shard"] == row["slot"] // 16 and row["place"] == row["slot"] % 16
        for doc_id in row["doc_ids"]:
            held[doc_id] += 1
    assert set(held) == set(range(len(TEXTS)))
    joined = [np.frombuffer(r["ids"], "<u2") for r in sequences.orderBy("part", "number").collect()]
    counted = np.bincount(np.concatenate(joined), minlength=50257)
    expected = np.bincount(sum((expected_ids(t) for t in [*TEXTS, TEXTS[3]]), []), minlength=50257)
    assert (np.delete(counted, 2) == np.delete(expected, 2)).all()
    path = str(tmp_path / "shards")
    training_order.write_shards(ordered, path)
    read = training_order.read_slots(spark, path, 10, 40, length=64, shard_rows=16).collect()
    assert {r["slot"]: (r["ids"], r["doc_ids"]) for r in read} == {s: (rows[s]["ids"], rows[s]["doc_ids"]) for s in range(10, 41)}


def test_ordered_sequences_come_from_written_shards(spark, tmp_path, monkeypatch):
    written = []
    write = training_order.write_shards
    monkeypatch.setattr(training_order, "write_shards", lambda rows, path, *rest: (written.append(path), write(rows, path, *rest)))
    frame(spark).write.parquet(str(tmp_path / "documents.parquet"))
    rows = training_order.ordered_sequences(spark, str(tmp_path)).orderBy("slot").collect()
    records = b"".join(r["ids"] + b"\0\0" for r in rows)
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    assert {d for r in rows for d in r["doc_ids"]} == set(range(len(TEXTS)))
    contents = [r["content"] for r in spark.read.format("binaryFile").load(written[0]).collect()]
    index = json.dumps([r["doc_ids"] for r in rows], separators=(",", ":"))
    assert contents == [records + f"{index}{len(index):010}".encode() + b"\0\0"]
    frame(spark).limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert training_order.ordered_sequences(spark, str(tmp_path / "none")).count() == 0


def test_very_long_runs_of_white_space(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_000_000, " \t" * 60_000 + "<|endoftext|>x"]
    for text in texts:
        assert token_ids(text, vocabulary_path(), 2).tolist() == expected_ids(text)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.packed_documents(docs).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in packed} == {i: len(expected_ids(t)) for i, t in enumerate(texts)}
    assert training_order.token_sequences(docs.coalesce(1)).count() == -(-sum(r["n"] for r in packed) // 1024)


def test_large_ids_stay_exact_beside_a_missing_one(spark):
    docs = spark.createDataFrame([(2**60 + 1, "one"), (None, "two"), (7, None)], "doc_id long, text string").coalesce(1)
    assert [r["doc_ids"] for r in training_order.token_sequences(docs).collect()] == [[2**60 + 1, None, 7]]
    assert {r["doc_id"] for r in packing.packed_documents(docs).collect()} == {2**60 + 1, None, 7}


def test_token_ids_beyond_16_bits_fail(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    with pytest.raises(Exception, match="does not fit 16 bits"):
        training_order.token_sequences(docs, end=70_000).collect()


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_documents(nothing).count() == 0
    sequences = training_order.token_sequences(nothing)
    assert training_order.in_training_order(sequences).count() == 0

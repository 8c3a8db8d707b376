"""Token counts equal those of the tokenizer library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shipscope.llm import token_counts
from shipscope.llm.token_counts import TokenCounter, count_tokens, document_tokens, token_counter, word_starts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
PIECES = ["'", "s", "t", "re", "r", "e", "ll", "l", "v", " ", "  ", "\n", "\t", "\r", "a", "the", "ing", "1", "23", "½", "!", "?'", "é", "日本", " ",
          " ", "<|endoftext|>", "<|endof", "😀", "\x00", "\x1c", "-----", "        ", "A", "ß", "̀", "�", "\U0010ffff"]


def expected(texts):
    return [len(one.ids) for one in LIBRARY.encode_batch(texts, add_special_tokens=False)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=40), st.lists(st.sampled_from(PIECES), max_size=40).map("".join)), max_size=20))
def test_counts_equal_the_library(texts):
    assert token_counter(PATH).count(texts).tolist() == expected(texts)


def test_long_texts_and_words(monkeypatch):
    monkeypatch.setattr(token_counts, "GROUP", 5000)
    monkeypatch.setattr(token_counts, "MOST_STATES", 500)
    texts = [" " * 200_000, "x" + "\n" * 100_001 + "y", "ab " * 20_000, "a" * 30_000, "don't we'll " * 3000 + "<|endoftext|>", "", " \n" * 20_000 + "it's"]
    assert TokenCounter(PATH).count(texts).tolist() == expected(texts)


def test_a_word_over_many_chunks_begins_once():
    kinds = np.full(5000, token_counts.KINDS.index("letter"), np.uint8)
    kinds[[700, 701, 4000]] = token_counts.KINDS.index(" ")
    assert np.flatnonzero(word_starts(kinds)).tolist() == [0, 700, 701, 4000]


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_rows(spark):
    rows = [(1, "hello  world"), (2, None), (3, ""), (None, "é" * 9), (1, "hello  world"), (2**60 + 1, "word " * 2000)]
    frame = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_tokens int")
    sizes = expected([text or "" for _, text in rows])
    wanted = [(i, len((t or "").encode()), n, n > 1024) for (i, t), n in zip(rows, sizes)]
    assert sorted(map(tuple, count_tokens(frame).collect()), key=str) == sorted(wanted, key=str)
    assert count_tokens(frame.limit(0)).count() == 0


def test_sample_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r["doc_id"]: r["n_tokens"] for r in document_tokens(spark, folder).collect()}
    assert found == dict(zip(texts, expected(list(texts.values()))))

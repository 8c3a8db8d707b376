"""How many tokens texts have, counted by finite-state transducers instead of a tokenizer.

A byte-level BPE vocabulary is compiled into two deterministic transducers. One reads characters and
marks where words begin. It has few states, so texts are cut into chunks that are read side by side:
each chunk's map says which state every state leads to, and a parallel prefix scan composes the maps
into the state that each chunk truly begins in. The other reads the bytes of words; each of its
transitions carries the number of tokens that the byte adds or, where tokens merge, takes away. Its
states are compiled as texts first need them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shipscope.llm.common import documents, whole_text

#: Characters that count as one kind: letters of contractions, other letters, numbers, the apostrophe,
#: other signs, the blank, other white space, and the gap between texts.
KINDS = ("stmd", "r", "v", "l", "e", "letter", "number", "'", "sign", " ", "white", "gap")
LETTERS = KINDS[:6]
#: Chunks are so many characters long; texts are read in groups of about so many.
CHUNK, GROUP = 256, 1 << 21
#: Side by side pays off for more runs than so many.
FEW = 16
#: Compiled states beyond which a worker begins anew with the next group.
MOST_STATES = 1 << 18


def _begin(kind: str) -> str:
    """The state after a word's first character."""
    if kind in LETTERS:
        return "letters"
    return {"number": "numbers", "'": "'", "sign": "signs", " ": " ", "white": "white", "gap": "start"}[kind]


def _step(state: str, kind: str) -> tuple[str, bool, bool]:
    """The next state, and whether a word begins at the previous character and at this one."""
    space = kind in (" ", "white")
    if state in ("'r", "'v", "'l"):
        if kind == ("l" if state == "'l" else "e"):
            return "contraction", False, False
        return _step("letters", kind)[0], True, _step("letters", kind)[2]
    if state == "'" and kind == "stmd":
        return "contraction", False, False
    if state == "'" and kind in ("r", "v", "l"):
        return "'" + kind, False, False
    if space and state in (" ", "white", "spaces ", "spaces white"):
        return "spaces " + kind.strip(), False, False
    if kind != "gap" and state in (" ", "spaces "):  # the last blank belongs to the word that follows
        return ("signs" if kind == "'" else _begin(kind)), state != " ", False
    if kind != "gap" and state == "spaces white":
        return _begin(kind), True, True
    same = {"letters": LETTERS, "numbers": ("number",), "signs": ("sign", "'"), "'": ("sign", "'")}
    if kind in same.get(state, ()):
        return ("signs" if state == "'" else state), False, False
    return _begin(kind), False, True


def _compile_words() -> tuple[list[str], np.ndarray, np.ndarray]:
    """The states, and per state and kind the next state and the word beginnings (1: previous, 2: here)."""
    states = ["start"]
    following, marks = [], []
    for state in states:
        for kind in KINDS:
            after, previous, here = _step(state, kind)
            if after not in states:
                states.append(after)
            following.append(states.index(after))
            marks.append(previous + 2 * here)
    return states, np.array(following), np.array(marks, np.uint8)


STATES, FOLLOWING, MARKS = _compile_words()


def first_states(kinds: np.ndarray) -> np.ndarray:
    """The state in which each chunk begins; ``kinds`` has a row for each place and a column for each chunk."""
    maps = np.repeat(np.arange(len(STATES))[:, None], kinds.shape[1], axis=1)
    for row in kinds:
        maps = FOLLOWING[maps * len(KINDS) + row]
    reach = 1
    while reach < kinds.shape[1]:  # afterwards a map spans all chunks from the first to its own
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].copy(), axis=0)
        reach *= 2
    return np.concatenate([[0], maps[0, :-1]])


def word_starts(kinds: np.ndarray) -> np.ndarray:
    """Whether a word begins at each character, given the characters' kinds."""
    size = -(-len(kinds) // CHUNK) * CHUNK
    padded = np.full(size, len(KINDS) - 1)
    padded[: len(kinds)] = kinds
    columns = np.ascontiguousarray(padded.reshape(-1, CHUNK).T)
    state, marks = first_states(columns), np.empty(columns.shape, np.uint8)
    for place, row in enumerate(columns):
        step = state * len(KINDS) + row
        marks[place], state = MARKS[step], FOLLOWING[step]
    marks = marks.T.reshape(-1)
    starts = marks >= 2
    starts[:-1] |= marks[1:] % 2 == 1
    return starts[: len(kinds)]


class Merges:
    """The transducer over the bytes of words. Transitions lie in a hash table of numpy arrays.

    A prefix of a word has a last token; the token before it is the last one of a shorter prefix. A
    state therefore holds the end of the word that may still grow into a longer token, and for each
    place there the last token and the count so far. A token can follow another if merging both
    together leaves the two.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in merges}
        self.beginnings = {token[:i] for token in self.tokens for i in range(len(token))}
        self.clear()

    def clear(self) -> None:
        self.numbers, self.states, self.table, self.allowed = {}, [], {}, {}
        self._spread(1 << 12)
        self._number((b"", ((b"", 0),)))

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def merged(self, word: bytes) -> list[bytes]:
        """The tokens of a word: of all neighbours that may merge, the pair of lowest rank does first."""
        parts, never = [word[i : i + 1] for i in range(len(word))], len(self.ranks)
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, never) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == never:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, before: bytes, token: bytes) -> bool:
        pair = before, token
        if pair not in self.allowed:
            self.allowed[pair] = self.merged(before + token) == ([before, token] if before else [token])
        return self.allowed[pair]

    def compile(self, key: int) -> None:
        """Add the transition from a state over a byte; ``key`` is the state's number times 256, and the byte."""
        end, known = self.states[key >> 8]
        end += bytes([key & 255])
        token, count = next(
            (end[at:], known[at][1] + 1)
            for at in range(len(end))
            if end[at:] in self.tokens and self.follows(known[at][0], end[at:])
        )
        known += ((token, count),)
        at = next(at for at in range(len(end) + 1) if end[at:] in self.beginnings)
        state = end[at:], tuple((last, n - count) for last, n in known[at:])
        self.table[key] = following, gain = self._number(state), count
        if 2 * len(self.table) > len(self.keys):
            self._spread(4 * len(self.keys))
        else:
            self._place(key, following, gain)

    def _spread(self, size: int) -> None:
        """Lay the transitions out anew in arrays of ``size``, a power of two."""
        self.keys, self.next, self.gain = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int16)
        for key, (following, gain) in self.table.items():
            self._place(key, following, gain)

    def _place(self, key: int, following: int, gain: int) -> None:
        mask = len(self.keys) - 1
        place = (key * 0x9E3779B1 >> 15) & mask
        while self.keys[place] >= 0:
            place = (place + 1) & mask
        self.keys[place], self.next[place], self.gain[place] = key, following, gain

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is in the table, or the free place where it belongs."""
        mask = len(self.keys) - 1
        places = (keys * 0x9E3779B1 >> 15) & mask
        while True:
            there = self.keys[places]
            taken = (there != keys) & (there >= 0)
            if not taken.any():
                return places
            places = np.where(taken, (places + 1) & mask, places)

    def gains(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """How many tokens each byte adds to the count; ``starts`` marks the first bytes of words.

        Runs of whole words are read side by side, a byte of each at a time; the few longest end one by one.
        """
        words = np.flatnonzero(starts)
        runs = np.unique(words[np.searchsorted(words, np.arange(0, len(data), CHUNK), side="right") - 1])
        at, stop = runs, np.append(runs[1:], len(data))
        state, out = np.zeros(len(at), np.int64), np.zeros(len(data), np.int16)
        while len(at) > FEW:
            keys = np.where(starts[at], 0, state) * 256 + data[at]
            places = self.places(keys)
            missing = self.keys[places] < 0
            if missing.any():
                for key in np.unique(keys[missing]).tolist():
                    self.compile(key)
                places = self.places(keys)
            out[at], state = self.gain[places], self.next[places]
            at = at + 1
            if (done := at == stop).any():
                at, stop, state = at[~done], stop[~done], state[~done]
        for begin, end, number in zip(at.tolist(), stop.tolist(), state.tolist()):
            for place, (byte, first) in enumerate(zip(data[begin:end].tolist(), starts[begin:end].tolist()), begin):
                key = byte if first else number << 8 | byte
                if key not in self.table:
                    self.compile(key)
                number, out[place] = self.table[key]
        return out


def _printable() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself, or one from 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts tokens as the vocabulary in a ``tokenizers`` file makes them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        splitter, model = stored["pre_tokenizer"] or {}, stored["model"]
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        if model["type"] != "BPE" or not plain or stored["normalizer"]:
            raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
        self.special = [token["content"] for token in stored["added_tokens"]]
        self.apart = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        byte = _printable()
        spelled = lambda token: bytes(byte[c] for c in token)
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        self.merges = Merges([(spelled(a), spelled(b)) for a, b in pairs])
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self.kinds = np.full(0x110000, 255, np.uint8)
        for kind in KINDS[:5]:
            self.kinds[[ord(c) for c in kind]] = KINDS.index(kind)
        self.kinds[[ord("'"), ord(" ")]] = KINDS.index("'"), KINDS.index(" ")

    def _kinds(self, codes: np.ndarray) -> np.ndarray:
        """The kind of each character; of a new one, the vocabulary's own splitter tells it."""
        kinds = self.kinds[codes]
        if (kinds == 255).any():
            for code in np.unique(codes[kinds == 255]).tolist():
                joins = lambda c: len(self.splitter.pre_tokenize_str(c + chr(code))) == 1
                kind = "letter" if joins("a") else "number" if joins("1") else "sign" if joins("!") else "white"
                self.kinds[code] = KINDS.index(kind)
            kinds = self.kinds[codes]
        return kinds

    def count(self, texts: Iterable[str]) -> np.ndarray:
        """The number of tokens of each text; strings of special tokens count as one."""
        counts, waiting, owners, size = [], [], [], 0
        for text in texts:
            counts.append(0)
            begin = 0
            for special in [*self.apart.finditer(text), None]:
                end = special.start() if special else len(text)
                while begin < end:
                    stop = self._cut(text, begin, end)
                    waiting.append(text[begin:stop])
                    owners.append(len(counts) - 1)
                    size, begin = size + stop - begin, stop
                    if size >= GROUP:
                        self._add(counts, waiting, owners)
                        waiting, owners, size = [], [], 0
                if special:
                    counts[-1] += 1
                    begin = special.end()
        self._add(counts, waiting, owners)
        return np.array(counts, np.int64)

    @staticmethod
    def _cut(text: str, begin: int, end: int) -> int:
        """Where to end a part of a long text: before white space, where a word always begins."""
        found = _AFTER_WORD.search(text, begin + GROUP, end) if end - begin > GROUP else None
        return found.end() if found else end

    def _add(self, counts: list[int], parts: list[str], owners: list[int]) -> None:
        if not parts:
            return
        if len(self.merges.states) > MOST_STATES:
            self.merges.clear()
        joined = "\n".join(parts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        gaps = np.cumsum([len(part) + 1 for part in parts]) - 1
        kinds = self._kinds(codes)
        kinds[gaps] = KINDS.index("gap")
        begins = np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))
        data = np.frombuffer(joined.encode("utf-8"), np.uint8)
        starts = np.zeros(len(data), bool)
        starts[np.append(0, begins[:-1])[word_starts(kinds)]] = True
        sums = np.cumsum(self.merges.gains(data, starts), dtype=np.int64)
        totals = np.diff(sums[begins[gaps] - 1], prepend=0) - 1  # the line feed after each part is a token
        for owner, total in zip(owners, totals.tolist()):
            counts[owner] += total


_AFTER_WORD = re.compile(r"\S(?=[ \n])")


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The compiled vocabulary, once for each worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, limit: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``) for each row.

    Counts are those of ``tokenizers`` for the same file, without tokens that mark a text's begin or
    end. ``vocabulary`` is its path, by default ``byte_bpe_50k.json`` in the folder that
    ``TOKENIZER_DIR`` names. A null text counts as an empty one, with no tokens; repeated rows each get
    a row, and a null ``doc_id`` stays null. Other columns are not read.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series(token_counter(path).count(texts))

    counted = docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), tokens(whole_text()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The length in bytes and tokens of every document."""
    return count_tokens(documents(spark, folder))

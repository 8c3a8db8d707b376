"""Token ids of texts, by a byte-level BPE vocabulary that is read from a file."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's pre-tokenizer splits text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: White space that ``tiktoken`` may not get through: it looks back over a whole run at once.
LONG_RUN = 100_000
LONG_SPACE = re.compile(rf"\s{{{LONG_RUN}}}")


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


@lru_cache(maxsize=2)
def patient_encoder(path: str):
    """The same vocabulary in the slower library, from the ``.json`` file beside the ranks."""
    from tokenizers import Tokenizer  # few texts need it, and it takes memory in every worker

    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def token_ids(text: str | None, path: str, end: int) -> np.ndarray:
    """The ids of a text and then ``end``; the special token's own string maps to its id."""
    text = text or ""
    if len(text) >= LONG_RUN and LONG_SPACE.search(text):
        ids = list(patient_encoder(path).encode(text, add_special_tokens=False).ids)
    elif SPECIAL in text:
        ids = encoder(path).encode(text, allowed_special="all")
    else:
        ids = encoder(path).encode_ordinary(text)
    ids.append(end)
    return np.array(ids, "<u4")

"""Token ids of texts, by a byte-level vocabulary that the caller names.

``byte_bpe_50k.tiktoken`` holds the ranks of the vocabulary ``byte_bpe_50k.json``. Both give the
same ids; the ranks are several times faster to encode with. But their encoder fails on very long
runs of white space, so texts with such a run are encoded with the vocabulary itself.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Follows each document's own ids.
END = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How this vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The one text that this vocabulary has a single id for, wherever it occurs.
SPECIAL = {"<|endoftext|>": 50256}
#: Runs of so many white-space characters are left to the slower encoder.
LONG_RUN = 100_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_RUN}}}")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_vocabulary(path: str) -> tuple[bytes, str]:
    """The ranks and the vocabulary (the ``.json`` file beside them), under 3 MB, for shipping to the executors."""
    with open(path, "rb") as ranks, open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as vocabulary:
        return ranks.read(), vocabulary.read()


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in vocabulary.splitlines() if line)}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_str(vocabulary)


def document_ids(text: str | None, vocabulary: tuple[bytes, str]) -> np.ndarray:
    """The text's ids and ``END``, as unsigned 32-bit numbers. Null counts as empty."""
    text = text or ""
    if len(text) >= LONG_RUN and _LONG_SPACE.search(text):
        ids = _tokenizer(vocabulary[1]).encode(text, add_special_tokens=False).ids
    else:
        ids = _encoding(vocabulary[0]).encode(text, allowed_special="all")
    return np.array([*ids, END], "<u4")


def cut(n: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of pieces of ``most`` ids; the first one takes what is left over."""
    first = n % most or most
    return [(0, min(first, n)), *((start, most) for start in range(first, n, most))]

"""Encoding texts with a public byte-level BPE tokenizer.

The vocabulary and special tokens come from a file of the tokenizers library,
and the ids are those that this library gives. The merging itself is done by
tiktoken, which is several times faster at it and keeps no cache, so a
worker's memory does not grow with the texts it has seen.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable
from functools import cached_property
from types import ModuleType
from typing import Any

import numpy as np

# No token spans a place where white space follows another character. White space is what the split
# pattern says it is: Python's also counts the separators 1C to 1F.
BREAK = re.compile(r"(?<=[\S\x1c-\x1f])[^\S\x1c-\x1f]")

#: Where byte-level BPE cuts a text before it merges.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Runs of white space that are too long for tiktoken's search.
LONG_RUN = 50_000
ENDLESS = re.compile(rf"\s{{{LONG_RUN}}}")


def for_this_process(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, made once in a Python worker and shared by the tasks it runs.

    Task code arrives anew with every task, so its own variables can't hold it.
    """
    kept = sys.modules.setdefault("cardwatch kept for tasks", ModuleType("kept"))
    if name not in vars(kept):
        setattr(kept, name, make())
    return getattr(kept, name)


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the characters from U+0100 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(others)}


class Encoder:
    """Exact ids of whole texts as packed arrays of ``dtype``."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        self.path = path
        with open(path, encoding="utf-8") as file:
            written = json.load(file)
        self.special = {t["content"]: t["id"] for t in written["added_tokens"]}
        byte_of = {c: b for b, c in byte_characters().items()}
        #: The bytes of every token, by id. A token's id is also its rank in merging.
        self.tokens = {k: bytes(map(byte_of.__getitem__, t)) for t, k in written["model"]["vocab"].items()
                       if t not in self.special}
        self.merge = Encoding(path, pat_str=PATTERN, mergeable_ranks={t: k for k, t in self.tokens.items()},
                              special_tokens={}).encode_ordinary
        self.dtype = np.dtype("<u2" if max([*self.tokens, *self.special.values()]) < 1 << 16 else "<u4")

    @cached_property
    def tokenizer(self) -> Any:
        """The tokenizers library's own encoder, for the rare texts that tiktoken can't take."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str | None, plain: bool = False) -> bytes:
        """The ids of ``text``, packed; null and empty texts have none.

        A special token's string inside the text stands for that token, or is
        ordinary text if ``plain``.
        """
        text = text or ""
        if not plain and any(s in text for s in self.special) or len(text) >= LONG_RUN and ENDLESS.search(text):
            self.tokenizer.encode_special_tokens = plain
            ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        else:
            ids = self.merge(text)
        return np.array(ids, dtype=self.dtype).tobytes()

    def token_bytes(self) -> list[bytes]:
        """The bytes of every token, by id, special ones included."""
        of = self.tokens | {k: s.encode() for s, k in self.special.items()}
        return [of[k] for k in range(len(of))]

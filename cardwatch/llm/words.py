"""Hashes of words, shared by the operators that compare word sequences."""

from __future__ import annotations

MAX_WORDS = 100_000


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes | str) -> int:
        import xxhash

        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h

    def trim(self) -> None:
        """Start over when full, which costs time and changes no hash."""
        if len(self) > MAX_WORDS:
            self.clear()

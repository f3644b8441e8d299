"""Words, word shingles and MinHash values of texts, as numpy arrays.

These helpers run inside pandas functions on one text at a time. A text is its UTF-8 bytes;
a null text has no words. Words are runs of ASCII letters and digits and of any character
outside ASCII, with A-Z lower-cased, so punctuation, case and spacing make no difference.
"""

from __future__ import annotations

import hashlib

import numpy as np

SHINGLE_WORDS = 5
_CACHE_WORDS = 1 << 20
_FOLD = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def split_words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of ``text`` in order."""
    return text.translate(_FOLD).split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number of distinct words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHE_WORDS:
            self.clear()
        value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        self[word] = value
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        words = split_words(text)
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``width`` words, in order; a shorter text is one shingle."""
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    mixed = words[:n].copy()
    for k in range(1, min(width, len(words))):
        mixed = mixed * _PRIME + words[k : k + n]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX
    return mixed ^ (mixed >> np.uint64(29))


class MinHash:
    """``size`` MinHash values per shingle set; each seed gives independent values."""

    def __init__(self, size: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.factor = rng.integers(0, 1 << 31, size, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
        self.offset = rng.integers(0, 1 << 32, size, dtype=np.uint32)[:, None]

    def permuted(self, hashes: np.ndarray) -> np.ndarray:
        """One row of permuted 32-bit values per MinHash function."""
        return (hashes >> np.uint64(32)).astype(np.uint32)[None, :] * self.factor + self.offset

    def of(self, hashes: np.ndarray, block: int = 4096) -> np.ndarray:
        """The signature of a set of at least one shingle, in bounded memory."""
        lows = [self.permuted(hashes[i : i + block]).min(axis=1) for i in range(0, len(hashes), block)]
        return np.minimum.reduce(lows)

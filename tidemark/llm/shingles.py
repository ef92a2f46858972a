"""Word shingles of documents and bottom-k sketches of them from one hash function."""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words of a UTF-8 text.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A text
    of fewer words is one shingle; null, or a text without words, has none.
    """
    words = text.translate(_LOWER).split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = rolled * _FACTOR + hashes[i:len(hashes) - width + 1 + i]
    return np.unique(_mixed(rolled))


def set_digest(shingles: np.ndarray) -> bytes:
    """128-bit digest of a shingle set; equal sets have equal digests."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()

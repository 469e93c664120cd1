"""Hashed text features, computed for many texts at once in numpy."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

#: Characters of text handled at once; a longer text is cut, with overlap.
AT_ONCE = 1 << 21

_ALPHABET = np.array([chr(c).isalpha() for c in range(1 << 16)])


def character_grams(texts: list[str | None], size: int, buckets: int,
                    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text numbers, buckets) of every run of ``size`` characters.

    Texts are lower-cased, and whatever is no letter counts as a space.
    ``buckets`` is a power of two.
    """
    held, numbers, total = [], [], 0

    def hashed() -> tuple[np.ndarray, np.ndarray]:
        sizes = [len(t) for t in held]
        codes = np.frombuffer("".join(held).encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(_ALPHABET[np.minimum(codes, (1 << 16) - 1)] | (codes >> 16 > 0), codes, 32)
        value = np.zeros(len(codes) - size + 1, np.uint32)
        for k in range(size):
            value = (value ^ codes[k:len(codes) - size + 1 + k].astype(np.uint32)) * np.uint32(0x9E3779B1)
        owner = np.repeat(numbers, sizes)
        inside = owner[size - 1:] == owner[:len(value)]
        shift = np.uint32(33 - buckets.bit_length())
        return owner[:len(value)][inside], (value >> shift)[inside].astype(np.int64)

    for i, text in enumerate(texts):
        text = f" {text.lower()} " if text else ""
        for at in range(0, max(1, len(text) - size + 1), AT_ONCE):
            held.append(text[at:at + AT_ONCE + size - 1])
            numbers.append(i)
            total += len(held[-1])
            if total >= AT_ONCE:
                yield hashed()
                held, numbers, total = [], [], 0
    if total >= size:
        yield hashed()


def word_buckets(text: bytes | None, buckets: int) -> np.ndarray:
    """Distinct buckets of a text's words and their first 4, 6 and 8 bytes,
    without case or outer punctuation."""
    words = {w.strip(b".,;:!?\"'()[]") for w in text.lower().split()} if text else set()
    parts = [words - {b""}, *({w[:n] for w in words if len(w) > n} for n in (4, 6, 8))]
    return np.unique(np.fromiter((zlib.crc32(w, k) % buckets for k, part in enumerate(parts)
                                  for w in part), np.int64))

"""Sets of word shingles as sorted arrays of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True
PRIME = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the whole 64-bit result (a bijection)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word; words are separated by ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~WHITESPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A prefix sum of byte values times powers gives the hash of every word by one subtraction.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(PRIME, len(data)), out=sums[1:])
    back = powers(pow(PRIME, -1, 1 << 64), len(data))
    return starts, mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def combined(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` words."""
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(PRIME) + words[i:i + n]
    return mix(total)


def shingle_sets(texts: list[bytes | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; A-Z count as lower case.

    A text of fewer words is one shingle, and one without words has none.
    """
    at = 0
    while at < len(texts):
        part, length = [], 0
        while at < len(texts) and (not part or length < SLICE_BYTES):
            part.append(texts[at] or b"")
            length += len(part[-1]) + 1
            at += 1
        starts, words = word_hashes(b"\n".join(part).lower() + b"\n")
        ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in part]))
        windows = combined(words, size) if len(words) >= size else None
        first = 0
        for end in ends.tolist():
            n = end - first
            if n >= size:
                yield np.unique(windows[first:end - size + 1])
            else:
                yield combined(words[first:end], n) if n else np.zeros(0, np.uint64)
            first = end

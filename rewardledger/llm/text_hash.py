"""Vectorised hashing of words, for operators that compare or score texts in numpy.

A word is a run of ASCII letters and digits and of any characters beyond ASCII. Texts are hashed
together in slices of bounded size, so that memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 20

_WORD = np.zeros(256, dtype=np.int8)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)    # odd multiplier of Fibonacci hashing
_SHIFT = np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    h = (h ^ (h >> _SHIFT)) * _FACTOR
    h = (h ^ (h >> np.uint64(29))) * _FACTOR
    return h ^ (h >> _SHIFT)


def slices(texts: list[str | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[str]]]:
    """``(first index, texts)`` of consecutive runs of about ``limit`` characters; NULL is empty."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        run.append(text or "")
        size += len(run[-1])
        if size >= limit:
            yield first, run
            first, run, size = i + 1, [], 0
    if run:
        yield first, run


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, which must have 8 spare bytes at its end."""
    eights = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    left = ends - starts
    h = left.astype(np.uint64)
    rest, at = np.arange(len(starts)), 0
    while len(rest):
        h[rest] = mix(h[rest] ^ (eights[starts[rest] + at] & _MASKS[np.minimum(left[rest] - at, 8)]))
        at += 8
        rest = rest[left[rest] > at]
    return h


class Words:
    """The words of some texts: their hashes, and where each text's words begin."""

    def __init__(self, texts: list[str], lower: bool = True):
        raw = [(t.lower() if lower else t).encode("utf-8", "replace") for t in texts]
        self.data = np.frombuffer(b"\n".join([*raw, b"\0" * 8]), dtype=np.uint8)
        text_ends = np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)
        edges = np.diff(_WORD[self.data], prepend=0)
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.hashes = hash_spans(self.data, self.starts, self.ends)
        self.offsets = np.concatenate([[0], np.searchsorted(self.starts, text_ends)])

    def shingles(self, size: int) -> list[np.ndarray]:
        """Per text, the distinct hashes of its runs of ``size`` words, ascending. A shorter text has
        one shingle of all its words, and a text without words has none."""
        factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
        padded = np.concatenate([self.hashes, np.zeros(size, dtype=np.uint64)])
        total = len(self.hashes)
        runs = mix(sum(padded[k:k + total] * factors[k] for k in range(size)))
        result = []
        for a, b in zip(self.offsets[:-1], self.offsets[1:]):
            if 0 < b - a < size:
                result.append(mix((self.hashes[a:b] * factors[:b - a]).sum(keepdims=True)))
            else:
                result.append(np.unique(runs[a:max(a, b - size + 1)]))
        return result

"""Periodic runs: stretches of a text in which the same words come round again and again.

Texts are read word by word. Whenever a block of a power-of-two length is complete, it gets a catcher
that waits for the same words to follow once more. Each appended word advances the comparison of the
text's suffixes with the waiting blocks; a match means that the text repeats itself with a period of that
distance, a square. Catchers of neighbouring blocks report the same period as long as the repetition
goes on, and their squares merge into one run, whose ends are then found word by word.

Numpy does a step of all catchers of one block length at a time: a comparison of every suffix of that
length with the block that waits for it. That is one pass over the text for each power of two.
"""

from __future__ import annotations

from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.llm.text_hash import mix
from rewardledger.llm.workers import prepare_workers

_FACTOR = np.uint64(0xD6E8FEB86659FD93)    # odd; sets the older half of a block apart from the newer one


def _chains(hits: np.ndarray, size: int, distance: int, blocks: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """``(period, first block, number of blocks)`` where enough neighbouring blocks caught the same distance
    for a run of that period."""
    keys = np.sort(hits % size * (blocks + 1) + hits // size)
    edges = np.flatnonzero(np.diff(keys, prepend=-2, append=keys[-1] + 2) != 1)
    offsets, first = np.divmod(keys[edges[:-1]], blocks + 1)
    periods, lengths = distance * size + offsets, np.diff(edges)
    long = lengths >= ((min_exponent - 1) * periods - size + 1) // size
    return list(zip(periods[long].tolist(), first[long].tolist(), lengths[long].tolist()))


def _agreement(words: np.ndarray, period: int, low: int, high: int) -> tuple[int, int]:
    """Widen ``low:high``, in which every word equals the one a period later, as far as that holds."""
    step = max(16, high - low)
    while low:
        a = max(0, low - step)
        other = np.flatnonzero(words[a:low] != words[a + period:low + period])
        low = a + int(other[-1]) + 1 if len(other) else a
        if len(other):
            break
    last = len(words) - period
    while high < last:
        b = min(last, high + step)
        other = np.flatnonzero(words[high:b] != words[high + period:b + period])
        high = high + int(other[0]) if len(other) else b
        if len(other):
            break
    return low, high


def catch_runs(words: np.ndarray, min_exponent: int = 2, min_length: int = 2) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period; ``words`` holds a number for each word.

    A run has the smallest period that it can have, is at least ``min_exponent`` periods (2 or more) and
    ``min_length`` words long, and can't be extended on either side.
    """
    n, size, found = len(words), 1, {}
    suffixes = words.astype(np.uint64)          # a name for the block-sized suffix that ends at each word
    covered, pending = np.zeros(n, dtype=np.int64), []    # end of the longest known run over each word
    # A repetition of two periods only is sure to hold a whole block of half its period.
    nearest = 1 if min_exponent > 2 else 2
    while min_exponent * (nearest * size if size > 1 else 1) <= n:
        for start, end, period in [run for run in pending if run[2] <= size]:
            covered[start:end] = np.maximum(covered[start:end], end)
        pending = [run for run in pending if run[2] > size]
        waiting = suffixes[size - 1::size]
        for distance in range(nearest if size > 1 else 1, 2 * nearest):
            behind = suffixes[(distance + 1) * size - 1:]
            hits = np.flatnonzero(behind == np.repeat(waiting, size)[:len(behind)])
            if len(hits):
                # Inside a run of a shorter period, its multiples are periods too and tell nothing new.
                hits = hits[covered[hits // size * size] < hits + (distance + 1) * size]
            if not len(hits):
                continue
            for period, first, blocks in _chains(hits, size, distance, len(waiting), min_exponent):
                low, high = _agreement(words, period, first * size, (first + blocks) * size)
                length = high + period - low
                if length >= max(min_length, min_exponent * period):
                    known = found.get((low, length), period)
                    found[low, length] = min(known, period)
                    pending.append((low, low + length, period))
        joined = suffixes.copy()
        joined[size:] = mix(suffixes[:-size] * _FACTOR ^ suffixes[size:])
        suffixes, size = joined, 2 * size
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def collapse(text: bytes, min_exponent: int, min_length: int) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """Number of words, runs, and the words joined by one space with only the first period of each run."""
    parts = text.split()
    if len(parts) < max(min_length, min_exponent):
        return len(parts), [], b" ".join(parts)
    seen: dict[bytes, int] = {}
    words = np.fromiter(map(seen.setdefault, parts, count()), dtype=np.int64, count=len(parts))
    runs = catch_runs(words, min_exponent, min_length) if len(seen) < len(parts) else []
    if runs:
        kept = np.ones(len(parts), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        parts = compress(parts, kept.tolist())
    return len(words), runs, b" ".join(parts)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_exponent: int = 4,
              min_length: int = 6) -> DataFrame:
    """``(id, n_words, runs, collapsed)`` for every row.

    Words are separated by ASCII blanks and numbered from 0. ``runs`` holds ``(start, length, period)`` by
    start, then period; ``collapsed`` is the text with one space between words and without the
    repetitions, keeping the first period of every run. NULL and empty texts have no words and no runs.
    Repeated rows give repeated results, and other columns are left out.
    """
    if min_exponent < 2:
        raise ValueError("a run has two periods at least")
    prepare_workers(docs.sparkSession)
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                      ("collapsed", pa.string())])

    @F.arrow_udf("struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def run(texts: pa.Array) -> pa.Array:
        numbers, runs, collapsed = [], [], []
        for text in texts:
            n, found, rest = collapse(text.as_py() or b"", min_exponent, min_length)
            numbers.append(n)
            runs.append([{"start": s, "length": length, "period": p} for s, length, p in found])
            collapsed.append(rest)
        return pa.StructArray.from_arrays([pa.array(numbers, pa.int64()), pa.array(runs, kind[1].type), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                          fields=list(kind))

    return docs.select(F.col(id_col), run(F.col(text_col).cast("binary")).alias("_found")).select(id_col, "_found.*")

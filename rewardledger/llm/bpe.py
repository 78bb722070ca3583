"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Merging a pre-token means: find the adjacent pair with the lowest merge rank (leftmost on ties),
join it, repeat. Scanning all pairs for every merge costs quadratic time, which a pre-token of a
million characters does not survive. Here every rank owns a bucket of positions in a linked list of
parts, a two-level bitmap says which buckets hold anything, and find-first-set on it gives the next
rank at once. Positions whose pair has changed since they were queued are skipped when met.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.llm.units import UnitCache
from rewardledger.llm.workers import prepare_workers

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

_BITS = 8
_LOW = (1 << _BITS) - 1


_NONE = 1 << 30    # rank of a pair that doesn't merge


def merge_ranks(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one pre-token: lowest rank first, leftmost first among equal ranks.

    Only a pair that its neighbours don't beat can be next, so only such pairs are queued.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    rank_of = ranks.get
    end = list(range(1, size + 2))        # the part that starts at i ends before end[i]
    before = list(range(-1, size))        # start of the part to the left
    pair = [rank_of(piece[i:i + 2], _NONE) for i in range(size - 1)]    # rank of the pair that starts at i
    pair += (_NONE, _NONE, _NONE)         # the last part and both ends have no pair
    buckets: dict[int, list[int]] = {}
    words = [0] * ((len(ranks) >> _BITS) + 2)
    summary = 0
    candidates = [i for i in range(size - 1) if pair[i - 1] > pair[i] <= pair[i + 1]]
    while True:
        for i in candidates:
            rank = pair[i]
            if rank in buckets:
                heappush(buckets[rank], i)
            else:
                buckets[rank] = [i]
                high = rank >> _BITS
                words[high] |= 1 << (rank & _LOW)
                summary |= 1 << high
        if not summary:
            break
        high = (summary & -summary).bit_length() - 1
        word = words[high]
        rank = (high << _BITS) + (word & -word).bit_length() - 1
        bucket = buckets[rank]
        i = heappop(bucket)
        if not bucket:
            del buckets[rank]
            words[high] = word = word & (word - 1)
            if not word:
                summary &= summary - 1
        candidates = []
        if pair[i] != rank:
            continue
        middle = end[i]
        stop = end[i] = end[middle]
        pair[middle] = _NONE
        before[stop] = i
        left = before[i]
        own = pair[i] = rank_of(piece[i:end[stop]], _NONE) if stop < size else _NONE
        right = pair[stop]
        if left >= 0:
            joined = pair[left] = rank_of(piece[left:stop], _NONE)
            further = before[left]
            outer = pair[further] if further >= 0 else _NONE
            if outer < _NONE and outer <= joined:
                candidates.append(further)
            elif joined < _NONE and joined <= own:
                candidates.append(left)
        else:
            joined = _NONE
        if own < joined and own <= right:
            candidates.append(i)
        elif right < own:
            candidates.append(stop)
    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class Vocabulary:
    """A rank file (base64 token, blank, rank on each line) ready to encode and decode."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self._split = regex.compile(pattern)
        self._cache = UnitCache(self._encode_units)

    def _encode_unit(self, unit: str) -> bytes:
        ids = [i for piece in self._split.findall(unit) for i in merge_ranks(piece.encode(), self.ranks)]
        return array("I", ids).tobytes()

    def _encode_units(self, units: list[str]) -> list[bytes]:
        return list(map(self._encode_unit, units))

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a whole text."""
        return self._cache.encode(text)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes, pattern: str) -> Vocabulary:
    return Vocabulary(rank_file, pattern)


def encode_documents(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text",
                     pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text and decode it again: ``(id, ids, decoded)``, one row per input row.

    Ids are those without special tokens. NULL and empty texts have no ids and decode to no bytes;
    repeated rows give repeated results. Other columns are left out, so their names cannot clash.
    The rank file is read on the driver and broadcast: its size is that of the vocabulary.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    with open(rank_path, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    # One function for both directions: two of them in one plan would encode every text twice.
    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def code(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(shared.value, pattern)
        rows = [np.frombuffer(vocabulary.encode(text or ""), dtype="<i4") for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, rows)])
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*rows, np.zeros(0, "<i4")])))
        decoded = pa.array([vocabulary.decode(row.tolist()) for row in rows], pa.binary())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return docs.select(id_col, code(text_col).alias("_coded")).select(id_col, "_coded.ids", "_coded.decoded")

"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most the sequence length. How pieces combine depends only on
their lengths, so the packing is worked out on the length histogram: lengths are placed longest
first, each into the shortest pack that exists, and packs with the same contents are one pattern with
a count. The histogram has one entry per length, which bounds this step whatever the corpus size.
The k-th piece of a length then takes the k-th place that the patterns hold for that length.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.llm.positions import number_within
from rewardledger.llm.units import BLANKS
from rewardledger.llm.workers import prepare_workers
from rewardledger.session import materialize

SEQUENCE_LENGTH = 2048
END_OF_TEXT = 1
#: Splits a text as the vocabulary expects; without backtracking, so that long words take linear time.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Does the same where no blank follows another. Without looking ahead it takes about half the time.
QUICK_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""


class Places(NamedTuple):
    """Places for the pieces of one length: ranks from ``first_rank`` on fill ``sequences``
    sequences from ``first_sequence`` on, ``per_sequence`` side by side from ``offset``."""

    length: int
    first_rank: int
    sequences: int
    per_sequence: int
    first_sequence: int
    offset: int


def pack_histogram(counts: dict[int, int], capacity: int) -> list[Places]:
    """Shortest-pack-first packing of ``{length: number of pieces}`` into packs of ``capacity``."""
    packs: dict[int, list] = defaultdict(list)     # free space -> [number of packs, contents]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            spaces = sorted((s for s in packs if s >= length), reverse=True)[:2]
            if not spaces:
                each = min(capacity // length, left)
                packs[capacity - each * length].append([left // each, [(length, each)]])
                left %= each
                continue
            space = spaces[0]
            number, contents = packs[space].pop()
            level = spaces[1] if len(spaces) > 1 and not packs[space] else space if packs[space] else 0
            taken = min(number, left)
            each = max(1, min((space - level) // length, left // taken))
            if number > taken:
                packs[space].append([number - taken, contents])
            if not packs[space]:
                del packs[space]
            packs[space - each * length].append([taken, [*contents, (length, each)]])
            left -= taken * each
    places, ranks, sequence = [], defaultdict(int), 0
    for space in sorted(packs):
        for number, contents in packs[space]:
            offset = 0
            for length, each in contents:
                places.append(Places(length, ranks[length], number, each, sequence, offset))
                ranks[length] += number * each
                offset += length * each
            sequence += number
    return places


class Encoder:
    """Little-endian 32-bit ids of texts by byte-level BPE ranks."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self._quick, self._full = (tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                                   for pattern in (QUICK_PATTERN, SPLIT_PATTERN))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """One text at a time, so that memory follows the longest text and not the batch. NULL is empty."""
        for text, runs in zip(texts, pc.match_substring_regex(texts, f"[{BLANKS}][{BLANKS}]")):
            library = self._full if runs.as_py() else self._quick
            yield array("I", library.encode_ordinary(text.as_py() or "")).tobytes()


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> Encoder:
    return Encoder(rank_file)


def tokenize_pieces(docs: DataFrame, rank_path: str, capacity: int = SEQUENCE_LENGTH,
                    id_col: str = "doc_id", text_col: str = "text", end_id: int = END_OF_TEXT) -> DataFrame:
    """Tokenise whole texts and cut them: ``(id, start, length, doc_tokens, ids)``.

    ``ids`` holds little-endian unsigned 32-bit ids. Every document ends with ``end_id``, so a NULL
    or empty text is one piece of length 1. ``rank_path`` names a file of byte-level BPE ranks; special
    tokens that a text spells out are ordinary text.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    with open(rank_path, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())
    step = 4 * capacity
    end = int(end_id).to_bytes(4, "little")

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        pieces, counts = [], [0]
        for ids in encoder.encode(texts):
            ids += end
            pieces += [ids[i:i + step] for i in range(0, len(ids), step)]
            counts.append(len(pieces))
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(pieces, pa.binary()))

    cut_docs = docs.select(F.col(id_col), cut(text_col).alias("_pieces"))
    total = ((F.size("_pieces") - 1) * capacity + F.octet_length(F.element_at("_pieces", -1)) / 4).cast("long")
    # Every text has a piece. The plain posexplode would look for texts without any first, and so encode all of them twice.
    return (cut_docs.select(id_col, total.alias("doc_tokens"), F.posexplode_outer("_pieces").alias("_i", "ids"))
            .select(id_col, (F.col("_i").cast("long") * capacity).alias("start"),
                    (F.octet_length("ids") / 4).cast("long").alias("length"), "doc_tokens", "ids"))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``id_col``, ``start`` and ``length``.

    All other columns ride along. The pieces are written once under the checkpoint folder, because
    the histogram and the ranks must come from the same rows. Repeated rows are separate pieces; an
    empty table gives an empty result.
    """
    spark = pieces.sparkSession
    staged = materialize(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in staged.groupBy("length").count().collect()}
    places = np.array(pack_histogram(counts, capacity), dtype=np.int64).reshape(-1, 6)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    shared = spark.sparkContext.broadcast(places)

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        table = shared.value
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        found = np.empty(len(length), dtype=np.int64)
        for value in np.unique(length):
            low, high = np.searchsorted(table[:, 0], [value, value + 1])
            own = length == value
            found[own] = low + np.searchsorted(table[low:high, 1], rank[own], side="right") - 1
        _, first, _, each, sequence, offset = table[found].T
        behind = rank - first
        return pa.StructArray.from_arrays([pa.array(sequence + behind // each), pa.array(offset + behind % each * length)],
                                          ["sequence_id", "offset"])

    ranked = number_within(staged, "length", [id_col, "start"], "_rank")
    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))

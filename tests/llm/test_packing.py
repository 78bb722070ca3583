import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from rewardledger.llm import packing
from tests.llm.rows import ODD_TEXTS, documents, empty_documents

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TOKENIZER = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
TOKENIZER.encode_special_tokens = True    # their strings are ordinary text


def check_places(counts, capacity):
    """Every rank of every length has one place, and no sequence overflows or has a gap."""
    filled = defaultdict(list)
    for length, n in counts.items():
        taken = []
        for p in packing.pack_histogram(counts, capacity):
            if p.length == length:
                for k in range(p.sequences * p.per_sequence):
                    taken.append(p.first_rank + k)
                    filled[p.first_sequence + k // p.per_sequence].append((p.offset + k % p.per_sequence * length, length))
        assert sorted(taken) == list(range(n))
    assert sorted(filled) == list(range(len(filled)))
    for spans in filled.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    return len(filled)


def test_histograms_pack_without_overlap():
    rng = random.Random(2)
    for _ in range(60):
        counts = {rng.randint(1, 32): rng.randint(1, 40) for _ in range(rng.randint(0, 12))}
        tokens = sum(n * k for n, k in counts.items())
        assert check_places(counts, 32) >= tokens / 32


def test_short_pieces_fill_the_room_that_long_ones_leave():
    assert check_places({30: 10, 2: 10}, 32) == 10
    assert check_places({20: 5, 4: 15}, 32) == 5


def test_large_counts_need_few_patterns():
    assert len(packing.pack_histogram({2048: 10**12, 700: 10**12, 1: 10**12}, 2048)) < 10


def test_pieces_rebuild_the_documents(spark):
    texts = [*ODD_TEXTS, "some longer text, " * 700]
    pieces = packing.tokenize_pieces(documents(spark, texts), RANKS, capacity=512)
    rows = packing.pack(pieces, capacity=512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert len(r.ids) == 4 * r.length
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == TOKENIZER.encode(text or "", add_special_tokens=False).ids + [1]
        assert {r.doc_tokens for r in own} == {len(ids)}
        assert [r.start for r in own] == [512 * k for k in range(len(own))]
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512


def test_ids_are_those_of_the_tokenizer_library(spark):
    rng = random.Random(8)
    parts = ["'s", "'S", "'ll", "'", " ", "  ", "\t", "\n", "\r\n", "\xa0", "\u2003", "\x85", "\x1c", "\x00", "a", "Zz", "é", "e\u0301", "ß", "日本", "१२", "²", "5", "42",
             "_", "-", "...", "👩‍👧", "\u200b", "\ufeff", "<|endoftext|>", "don't", "I'VE"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(3000)]
    rows = packing.tokenize_pieces(documents(spark, texts), RANKS).collect()
    want = [e.ids + [1] for e in TOKENIZER.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in sorted(rows, key=lambda r: r.doc_id)] == want


def test_checksums_may_ride_along_in_place_of_ids(spark):
    pieces = packing.tokenize_pieces(documents(spark, ["a b c"]), RANKS)
    row = packing.pack(pieces.selectExpr("doc_id", "start", "length", "crc32(ids) AS crc")).first()
    ids = TOKENIZER.encode("a b c").ids + [1]
    assert row.crc == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_empty_table(spark):
    assert packing.pack(packing.tokenize_pieces(empty_documents(spark), RANKS)).count() == 0


def test_each_text_is_encoded_once(spark):
    pieces = packing.tokenize_pieces(documents(spark, ODD_TEXTS), RANKS)
    assert pieces._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1

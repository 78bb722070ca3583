import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from rewardledger.llm import bpe
from tests.llm.rows import ODD_TEXTS, documents, empty_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary():
    with open(RANKS, "rb") as f:
        return bpe.Vocabulary(f.read())


@pytest.fixture(scope="module")
def peer(vocabulary):
    return tiktoken.Encoding("peer", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_ids_equal_those_of_tiktoken(vocabulary, peer):
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab c\n\t'sé1２.　\x1c\xa0中 ") for _ in range(rng.randrange(40))) for _ in range(2000)]
    for text in [*texts, *(t for t in ODD_TEXTS if t), "don't we'll", "x" * 20_000, "ab" * 9_999]:
        assert np.frombuffer(vocabulary.encode(text), "<i4").tolist() == peer.encode_ordinary(text)


def test_lower_rank_that_appears_late_is_merged_first():
    # Made-up ranks: joining b+c creates the pair a+bc, whose rank is below that of b+c.
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"d": 3, b"abc": 4, b"cd": 6, b"bc": 5}
    assert bpe.merge_ranks(b"abcd", ranks) == [4, 3]


def test_a_cache_that_overflows_changes_nothing(vocabulary, peer, monkeypatch):
    monkeypatch.setattr("rewardledger.llm.units.MAX_ENTRIES", 2)
    text = "one two three, four two one. " * 3
    for _ in range(3):
        assert np.frombuffer(vocabulary.encode(text), "<i4").tolist() == peer.encode_ordinary(text)


def test_documents_round_trip(spark, peer):
    rows = bpe.encode_documents(documents(spark, ODD_TEXTS), RANKS).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.ids == peer.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_empty_table(spark):
    assert bpe.encode_documents(empty_documents(spark), RANKS).count() == 0


def test_rank_file_lines_are_token_and_rank():
    line = base64.b64encode(b"a") + b" 0\n"
    assert bpe.Vocabulary(line).ranks == {b"a": 0}

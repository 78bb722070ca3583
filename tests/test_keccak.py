import hashlib
import os

import numpy as np

from rewardledger.functions import keccak


def test_known_digests():
    assert keccak.keccak256(b"").hex() == "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    assert keccak.keccak256(b"abc").hex() == "4e03657aea45a94fc7d47ba826c8d667c0d1e6e33a64a036ec44f58fa12d6c45"


def test_call_selectors():
    assert keccak.keccak256(b"claim(uint256,address,uint256,bytes32[])")[:4].hex() == "2e7ba6ef"
    assert keccak.keccak256(b"withdraw()")[:4].hex() == "3ccfd60b"


def test_sha3_padding_matches_hashlib_at_every_length():
    rng = np.random.default_rng(7)
    for length in range(0, 300):
        msg = rng.integers(0, 256, length, dtype=np.uint8).tobytes()
        assert keccak.digest_many([msg], pad=keccak.SHA3_PAD)[0] == hashlib.sha3_256(msg).digest(), length


def test_batch_with_mixed_lengths_and_nulls():
    msgs = [os.urandom(n) for n in (0, 84, 64, 84, 200, 136, 135)] + [None]
    out = keccak.digest_many(msgs)
    assert out[-1] is None
    for m, d in zip(msgs[:-1], out[:-1]):
        assert d == keccak.keccak256(m)


def test_sorted_pair_hash_orders_unsigned():
    a = np.frombuffer(bytes([0x80] + [0] * 31), dtype=np.uint8).reshape(1, 32)
    b = np.frombuffer(bytes([0x7f] + [0xff] * 31), dtype=np.uint8).reshape(1, 32)
    h = keccak.hash_pairs_sorted(a, b)[0].tobytes()
    assert h == keccak.keccak256(b.tobytes() + a.tobytes())

"""Keccak-256 as a NumPy kernel vectorised across a batch of messages.

Spark ships SHA-1 and SHA-2 but no Keccak, and Python's ``hashlib.sha3_256`` is not a substitute:
it pads with the SHA-3 domain byte ``0x06`` where the original Keccak submission used ``0x01``.
This module implements Keccak-f[1600] (FIPS 202) over ``uint64`` lanes with every NumPy operation
applied to all messages of a batch at once. With ``pad=0x06`` it computes SHA3-256, which gives an
independent check against ``hashlib``.

The round constants and rotation offsets are generated from the rules of the specification (the
degree-8 LFSR and the triangular-number offsets) rather than written out.
"""

from __future__ import annotations

import numpy as np

RATE = 136          # bytes absorbed per permutation for a 256-bit digest
DIGEST = 32
KECCAK_PAD = 0x01
SHA3_PAD = 0x06


def _round_constants() -> list[int]:
    """rc values of the 24 rounds from the LFSR x^8 + x^6 + x^5 + x^4 + 1."""
    consts, state = [], 1
    for _ in range(24):
        c = 0
        for j in range(7):
            if state & 1:
                c |= 1 << ((1 << j) - 1)
            state = ((state << 1) ^ 0x71) & 0xFF if state & 0x80 else state << 1
        consts.append(c)
    return consts


def _rho_pi() -> tuple[np.ndarray, np.ndarray]:
    """For every destination lane of the combined rho+pi step: its source lane and rotation."""
    offsets = [[0] * 5 for _ in range(5)]
    x, y = 1, 0
    for t in range(24):
        offsets[x][y] = ((t + 1) * (t + 2) // 2) % 64
        x, y = y, (2 * x + 3 * y) % 5
    src = np.zeros(25, dtype=np.intp)
    rot = np.zeros(25, dtype=np.uint64)
    for x in range(5):
        for y in range(5):
            dst = y + 5 * ((2 * x + 3 * y) % 5)
            src[dst] = x + 5 * y
            rot[dst] = offsets[x][y]
    return src, rot


_RC = np.array(_round_constants(), dtype=np.uint64)
_SRC, _ROT = _rho_pi()
_ROT_COL = _ROT.reshape(25, 1)
# NumPy defines a shift by 64 as 0, so lane (0,0) (rotation 0) needs no special case.
_ROT_INV = np.uint64(64) - _ROT_COL
_ONE = np.uint64(1)
_SIXTY_THREE = np.uint64(63)
_X_OF_LANE = np.array([i % 5 for i in range(25)])
_PREV = np.array([4, 0, 1, 2, 3])
_NEXT = np.array([1, 2, 3, 4, 0])
_NEXT2 = np.array([2, 3, 4, 0, 1])


def keccak_f1600(a: np.ndarray) -> np.ndarray:
    """Apply the permutation to a state of shape (25, n); lane index is x + 5y."""
    for rc in _RC:
        c = a[0:5] ^ a[5:10] ^ a[10:15] ^ a[15:20] ^ a[20:25]
        d = c[_PREV] ^ ((c[_NEXT] << _ONE) | (c[_NEXT] >> _SIXTY_THREE))
        a ^= d[_X_OF_LANE]
        b = a[_SRC]
        b = ((b << _ROT_COL) | (b >> _ROT_INV)).reshape(5, 5, -1)
        a = (b ^ (~b[:, _NEXT] & b[:, _NEXT2])).reshape(25, -1)
        a[0] ^= rc
    return a


def _digest_same_length(block: np.ndarray, length: int, pad: int) -> np.ndarray:
    """Hash n messages of equal length given as an (n, length) uint8 array; returns (n, 32)."""
    n = block.shape[0]
    n_blocks = length // RATE + 1
    padded = np.zeros((n, n_blocks * RATE), dtype=np.uint8)
    padded[:, :length] = block
    padded[:, length] ^= np.uint8(pad)
    padded[:, -1] ^= np.uint8(0x80)
    lanes = padded.view("<u8").reshape(n, n_blocks, RATE // 8)
    state = np.zeros((25, n), dtype=np.uint64)
    for i in range(n_blocks):
        state[: RATE // 8] ^= lanes[:, i, :].T.astype(np.uint64)
        state = keccak_f1600(state)
    out = np.ascontiguousarray(state[:4].T).astype("<u8")
    return out.view(np.uint8).reshape(n, DIGEST)


CHUNK = 2048  # messages per permutation pass: keeps the 25 x CHUNK state in CPU cache


def digest_array(block: np.ndarray, pad: int = KECCAK_PAD) -> np.ndarray:
    """Keccak-256 of every row of an (n, L) uint8 array."""
    n = block.shape[0]
    if n == 0:
        return np.zeros((0, DIGEST), dtype=np.uint8)
    block = np.ascontiguousarray(block, dtype=np.uint8)
    if n <= CHUNK:
        return _digest_same_length(block, block.shape[1], pad)
    return np.concatenate([_digest_same_length(block[i:i + CHUNK], block.shape[1], pad)
                           for i in range(0, n, CHUNK)])


def digest_many(messages, pad: int = KECCAK_PAD) -> list:
    """Keccak-256 of each bytes object (None stays None). Messages are grouped by length so each
    group is hashed in one vectorised pass."""
    out: list = [None] * len(messages)
    by_length: dict[int, list[int]] = {}
    for i, m in enumerate(messages):
        if m is not None:
            by_length.setdefault(len(m), []).append(i)
    for length, idx in by_length.items():
        block = np.frombuffer(b"".join(bytes(messages[i]) for i in idx), dtype=np.uint8).reshape(len(idx), length)
        digests = digest_array(block, pad)
        for row, i in enumerate(idx):
            out[i] = digests[row].tobytes()
    return out


def keccak256(message: bytes, pad: int = KECCAK_PAD) -> bytes:
    return digest_many([message], pad)[0]


def hash_pairs_sorted(left: np.ndarray, right: np.ndarray, hash_name: str = "keccak256") -> np.ndarray:
    """Hash each pair of 32-byte nodes as smaller||larger (unsigned byte order); (n,32) arrays."""
    if left.shape[0] == 0:
        return np.zeros((0, DIGEST), dtype=np.uint8)
    swap = ~lexicographic_less_equal(left, right)
    first = np.where(swap[:, None], right, left)
    second = np.where(swap[:, None], left, right)
    joined = np.concatenate([first, second], axis=1)
    return digest_rows(joined, hash_name)


def lexicographic_less_equal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise ``a <= b`` for (n, w) uint8 arrays compared as unsigned byte strings."""
    diff = a != b
    any_diff = diff.any(axis=1)
    first = diff.argmax(axis=1)
    rows = np.arange(a.shape[0])
    return ~any_diff | (a[rows, first] < b[rows, first])


def digest_rows(block: np.ndarray, hash_name: str = "keccak256") -> np.ndarray:
    """Hash every row of an (n, L) uint8 array with Keccak-256 or SHA-256."""
    if hash_name == "keccak256":
        return digest_array(block)
    if hash_name == "sha256":
        import hashlib
        n = block.shape[0]
        data = np.ascontiguousarray(block)
        out = np.empty((n, DIGEST), dtype=np.uint8)
        for i in range(n):
            out[i] = np.frombuffer(hashlib.sha256(data[i].tobytes()).digest(), dtype=np.uint8)
        return out
    raise ValueError(f"unknown hash {hash_name!r}")

"""Hex encodings of 256-bit words, addresses and hashes as Spark column expressions.

Amounts are ``decimal(38,0)`` (a whole pool in wei overflows a long). ``hex`` and ``conv`` only
handle 64 bits, so a ``uint256`` word is written as two 64-bit limbs: ``a div 2^64`` and
``a mod 2^64``, each padded to 16 hex digits behind 32 zero digits (every accepted amount is below
10^38 < 2^127). Indices are non-negative longs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardledger.functions import arrowbin, keccak

TWO_64 = 1 << 64
MAX_AMOUNT = 10 ** 38 - 1
ADDRESS_RE = r"^0x[0-9a-fA-F]{40}\z"
WORD_ZEROS = "0" * 32


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def dec_lit(value: int) -> Column:
    """An exact decimal(38,0) literal, including values beyond the range of a long."""
    return F.lit(str(int(value))).cast("decimal(38,0)")


def uint256_word(amount: Column) -> Column:
    """64 lower-case hex digits of a non-negative amount below 10^38."""
    a = _dec(amount)
    two64 = dec_lit(TWO_64)
    lo = a % two64
    hi = ((a - lo) / two64).cast("decimal(38,0)").cast("bigint")
    return F.concat(F.lit(WORD_ZEROS), F.lpad(F.lower(F.hex(hi)), 16, "0"),
                    F.lpad(F.lower(F.conv(lo.cast("string"), 10, 16)), 16, "0"))


def index_word(index: Column) -> Column:
    """64 lower-case hex digits of a non-negative long."""
    return F.lpad(F.lower(F.hex(index.cast("bigint"))), 64, "0")


def is_address(c: Column) -> Column:
    return F.coalesce(c.rlike(ADDRESS_RE), F.lit(False))


def address_digits(c: Column) -> Column:
    """The 40 hex digits of a ``0x`` address, lower case."""
    return F.lower(F.substring(c, 3, 40))


def valid_amount(c: Column) -> Column:
    a = _dec(c)
    return a.isNotNull() & (a >= 0)


def leaf_preimage(index: Column, account: Column, amount: Column) -> Column:
    """The 84 packed bytes of an entitlement: index (32), account (20), amount (32), big-endian."""
    return F.unhex(F.concat(index_word(index), address_digits(account), uint256_word(amount)))


def hex32(c: Column) -> Column:
    """Binary hash -> ``0x`` + lower-case hex."""
    return F.concat(F.lit("0x"), F.lower(F.hex(c)))


def unhex32(c: Column) -> Column:
    return F.unhex(F.regexp_replace(c, "^0[xX]", ""))


@F.arrow_udf(T.BinaryType())
def keccak256(data: pa.Array) -> pa.Array:
    """Keccak-256 of a binary column, vectorised per Arrow batch (messages grouped by length)."""
    raw, offsets, lengths, valid = arrowbin.binary_parts(data)
    out = np.zeros((len(valid), keccak.DIGEST), dtype=np.uint8)
    for length in np.unique(lengths[valid]):
        idx = np.nonzero(valid & (lengths == length))[0]
        out[idx] = keccak.digest_array(arrowbin.gather(raw, offsets[idx], int(length)))
    return arrowbin.matrix_to_binary(out, valid)


def hash_bytes(c: Column, hash_name: str = "keccak256") -> Column:
    if hash_name == "keccak256":
        return keccak256(c)
    if hash_name == "sha256":
        return F.unhex(F.sha2(c, 256))
    raise ValueError(f"unknown hash {hash_name!r}")

"""Encode and decode distributor call data with column expressions (no per-row Python).

Two call shapes exist: ``withdraw()`` (selector ``3ccfd60b``, no arguments) and
``claim(uint256 index, address account, uint256 amount, bytes32[] proof)`` (selector
``2e7ba6ef``). A claim's arguments are 32-byte words: index, account (12 zero bytes then 20),
amount, the offset of the dynamic array (always 128), its length L, then exactly L proof words.

Decoding accepts upper- or lower-case hex with or without ``0x``; an index must be below 2^63
and an amount below 10^38. Anything else, NULL included, is ``malformed`` with NULL fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardledger.functions.words import dec_lit, index_word, address_digits, uint256_word

# Four-byte function selectors: the first four bytes of the Keccak-256 hash of each signature.
CLAIM_SELECTOR = "2e7ba6ef"       # claim(uint256,address,uint256,bytes32[])
WITHDRAW_SELECTOR = "3ccfd60b"    # withdraw()
WORD = 64                         # hex digits per 32-byte word
HEAD_WORDS = 5                    # index, account, amount, offset, length
OFFSET_WORD = "0" * 62 + "80"     # the proof array starts 128 bytes into the arguments
TWO_64 = 1 << 64
AMOUNT_LIMIT = 10 ** 38


def _digits(data: Column, start: int | Column, n: int) -> Column:
    """``n`` hex digits from position ``start``. Cutting text counts its characters from the first one on,
    each time; hex digits are single bytes, and bytes are cut where they lie."""
    return F.substring(data.cast("binary"), start, n).cast("string")


def _word(data: Column, i: int) -> Column:
    return _digits(data, 9 + WORD * i, WORD)


def _u64(hex16: Column) -> Column:
    """Unsigned 64-bit value of 16 hex digits as decimal(38,0)."""
    return F.conv(hex16, 16, 10).cast("decimal(38,0)")


def decode_columns(raw: Column) -> dict[str, Column]:
    """Expressions for kind, claim_index, account, amount and proof of one raw input.

    Self-contained (usable in any ``select``); ``decode_calls`` computes the same fields in stages
    so that each sub-expression is analysed and evaluated once.
    """
    data = F.lower(F.regexp_replace(raw, "^0[xX]", ""))
    return _fields(data, _validity(data))


def _validity(data: Column) -> dict[str, Column]:
    n_proof = ((F.length(data) - 8 - WORD * HEAD_WORDS) / WORD).cast("bigint")
    words = [_word(data, i) for i in range(HEAD_WORDS)]
    w_index, w_account, w_amount, w_offset, w_length = words
    amount = F.try_add(F.try_multiply(_u64(F.substring(w_amount, 33, 16)), dec_lit(TWO_64)),
                       _u64(F.substring(w_amount, 49, 16)))
    shape_ok = (data.rlike(r"^[0-9a-f]*\z") & data.startswith(CLAIM_SELECTOR)
                & (F.length(data) >= 8 + WORD * HEAD_WORDS) & (((F.length(data) - 8) % WORD) == 0))
    ok = (shape_ok
          & F.substring(w_index, 1, 48).rlike(r"^0*\z") & F.substring(w_index, 49, 1).rlike(r"^[0-7]\z")
          & F.substring(w_account, 1, 24).rlike(r"^0*\z")
          & F.substring(w_amount, 1, 32).rlike(r"^0*\z") & amount.isNotNull()
          & (amount <= dec_lit(AMOUNT_LIMIT - 1))
          & (w_offset == F.lit(OFFSET_WORD))
          & (w_length == F.lpad(F.lower(F.hex(n_proof)), WORD, "0")))
    return {"claim_ok": F.coalesce(ok, F.lit(False)),
            "is_withdraw": F.coalesce(data == F.lit(WITHDRAW_SELECTOR), F.lit(False)),
            "n_proof": n_proof, "w_index": w_index, "w_account": w_account, "amount_value": amount}


def _fields(data: Column, c: dict[str, Column]) -> dict[str, Column]:
    claim_ok, is_withdraw, n_proof = c["claim_ok"], c["is_withdraw"], c["n_proof"]
    kind = F.when(is_withdraw, "withdraw").when(claim_ok, "claim").otherwise("malformed")
    proof_start = 9 + WORD * HEAD_WORDS
    proof = F.when(n_proof > 0, F.transform(
        F.sequence(F.lit(0).cast("bigint"), n_proof - 1),
        lambda i: F.concat(F.lit("0x"), _digits(data, (i * WORD + proof_start).cast("int"), WORD)),
    )).otherwise(F.array().cast("array<string>"))
    as_claim = lambda col: F.when(claim_ok & ~is_withdraw, col)
    return {
        "kind": kind,
        "claim_index": as_claim(F.conv(F.substring(c["w_index"], 49, 16), 16, 10).cast("bigint")),
        "account": as_claim(F.concat(F.lit("0x"), F.substring(c["w_account"], 25, 40))),
        "amount": as_claim(c["amount_value"].cast("decimal(38,0)")),
        "proof": as_claim(proof),
    }


DECODED_COLUMNS = ("tx_hash", "campaign_id", "block_number", "tx_index", "sender", "kind", "claim_index",
                   "account", "amount", "proof")


def decode_calls(claim_txs: DataFrame, keep_input: bool = False) -> DataFrame:
    """One row per distinct tx_hash with its decoded call (copies of a transaction are equal)."""
    keep = ["tx_hash", "campaign_id", "block_number", "tx_index", "sender"] + (["input"] if keep_input else [])
    base = claim_txs.dropDuplicates(["tx_hash"]).select(
        *keep, F.lower(F.regexp_replace(F.col("input"), "^0[xX]", "")).alias("_data"))
    checks = _validity(F.col("_data"))
    staged = base.select(*keep, "_data", *[v.alias("_" + k) for k, v in checks.items()])
    fields = _fields(F.col("_data"), {k: F.col("_" + k) for k in checks})
    return staged.select(*keep[:5], *[fields[c].alias(c) for c in ("kind", "claim_index", "account", "amount", "proof")],
                         *keep[5:])


def quarantine(decoded_with_input: DataFrame) -> DataFrame:
    """Malformed calls with their raw input, kept for inspection."""
    return (decoded_with_input.filter(F.col("kind") == "malformed")
            .select("tx_hash", "campaign_id", "block_number", "tx_index", "sender", "input"))


def encode_claim(index: Column, account: Column, amount: Column, proof_hex: Column) -> Column:
    """``0x`` + selector + the claim's argument words, from a proof given as 0x-hex strings."""
    length = F.size(proof_hex).cast("bigint")
    body = F.array_join(F.transform(proof_hex, lambda p: F.lower(F.regexp_replace(p, "^0[xX]", ""))), "")
    return F.concat(F.lit("0x" + CLAIM_SELECTOR), index_word(index), F.lit("0" * 24), address_digits(account),
                    uint256_word(amount), F.lit(OFFSET_WORD), index_word(length), body)

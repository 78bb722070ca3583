"""Plain-Python models used as independent references in tests.

They follow the rules one item at a time, the way a single process would, and share nothing with
the Spark jobs except the Keccak kernel (which is itself checked against hashlib's SHA3-256).
"""

from __future__ import annotations

import hashlib
import re

from rewardledger.functions.keccak import keccak256

CLAIM = "2e7ba6ef"
WITHDRAW = "3ccfd60b"


def hash_fn(name):
    return keccak256 if name == "keccak256" else (lambda b: hashlib.sha256(b).digest())


def leaf(index: int, account: str, amount: int, hash_name="keccak256") -> bytes:
    data = index.to_bytes(32, "big") + bytes.fromhex(account[2:].lower()) + int(amount).to_bytes(32, "big")
    return hash_fn(hash_name)(data)


def layers(leaves: list[bytes], hash_name="keccak256") -> list[list[bytes]]:
    h = hash_fn(hash_name)
    level = sorted(set(leaves))
    if not level:
        raise ValueError("empty tree")
    out = [level]
    while len(level) > 1:
        nxt = []
        for i in range(0, len(level), 2):
            if i + 1 < len(level):
                a, b = sorted([level[i], level[i + 1]])
                nxt.append(h(a + b))
            else:
                nxt.append(level[i])
        level = nxt
        out.append(level)
    return out


def proof(tree: list[list[bytes]], leaf_value: bytes) -> list[bytes]:
    idx = tree[0].index(leaf_value)
    path = []
    for level in tree[:-1]:
        sib = idx ^ 1
        if sib < len(level):
            path.append(level[sib])
        idx //= 2
    return path


def fold(leaf_value: bytes, path: list[bytes], hash_name="keccak256") -> bytes:
    h = hash_fn(hash_name)
    cur = leaf_value
    for p in path:
        a, b = sorted([cur, p])
        cur = h(a + b)
    return cur


def decode(data):
    """(kind, index, account, amount, proof) of raw call data."""
    if data is None:
        return ("malformed", None, None, None, None)
    d = re.sub(r"^0[xX]", "", data).lower()
    if not re.fullmatch(r"[0-9a-f]*", d):
        return ("malformed", None, None, None, None)
    if d == WITHDRAW:
        return ("withdraw", None, None, None, None)
    if not d.startswith(CLAIM) or (len(d) - 8) % 64 or len(d) < 8 + 5 * 64:
        return ("malformed", None, None, None, None)
    words = [d[8 + 64 * i: 8 + 64 * (i + 1)] for i in range((len(d) - 8) // 64)]
    index, acct, amount, offset, length = (int(w, 16) for w in words[:5])
    ok = (index < 2 ** 63 and words[1][:24] == "0" * 24 and amount < 10 ** 38 and offset == 128
          and length == len(words) - 5)
    if not ok:
        return ("malformed", None, None, None, None)
    return ("claim", index, "0x" + words[1][24:], amount, ["0x" + w for w in words[5:]])


def replay(txs, campaigns, entitlements, default_deadline=120):
    """Sequential replay of the distributor rules. ``txs``: dicts of one distinct transaction each;
    returns {tx_hash: (outcome, moved)}."""
    roots = {}
    by_campaign = {}
    for e in entitlements:
        by_campaign.setdefault(e["campaign_id"], set()).add((e["claim_index"], e["account"].lower(), int(e["amount"])))
    for cid, rows in by_campaign.items():
        roots[cid] = layers([leaf(i, a, m) for i, a, m in rows])[-1][0]
    camp = {c["campaign_id"]: c for c in campaigns}
    result = {}
    ordered = sorted(txs, key=lambda t: (t["campaign_id"], t["block_number"], t["tx_index"], t["tx_hash"]))
    state = {}
    for t in ordered:
        kind, index, account, amount, prf = decode(t["input"])
        if kind == "malformed":
            result[t["tx_hash"]] = ("malformed", 0)
            continue
        c = camp.get(t["campaign_id"])
        if c is None:
            result[t["tx_hash"]] = ("unknown_campaign", 0)
            continue
        st = state.setdefault(t["campaign_id"], {"balance": int(c["funding"]), "claimed": set()})
        deadline = c["withdraw_block"] if c["withdraw_block"] is not None else default_deadline
        if kind == "withdraw":
            if t["block_number"] < deadline:
                result[t["tx_hash"]] = ("too_early", 0)
            else:
                result[t["tx_hash"]] = ("swept", st["balance"])
                st["balance"] = 0
            continue
        if index in st["claimed"]:
            result[t["tx_hash"]] = ("already_claimed", 0)
            continue
        root = roots.get(t["campaign_id"])
        valid = root is not None and fold(leaf(index, account, amount), [bytes.fromhex(p[2:]) for p in prf]) == root
        if not valid:
            result[t["tx_hash"]] = ("invalid_proof", 0)
        elif st["balance"] < amount:
            result[t["tx_hash"]] = ("insufficient_funds", 0)
        else:
            st["balance"] -= amount
            st["claimed"].add(index)
            result[t["tx_hash"]] = ("accepted", amount)
    return result

from pyspark.sql import functions as F

from rewardledger.functions import calldata
from rewardledger.plans import audit, commitment
from rewardledger.sources.tables import read_table
from tests import models


def test_decode_matches_model(spark, data_root):
    for table_set in ("sf0.01", "odd"):
        root = f"{data_root}/{table_set}"
        raw = {r["tx_hash"]: r["input"] for r in read_table(spark, root, "claim_txs").collect()}
        got = {r["tx_hash"]: r for r in audit.claim_calldata_decode(spark, root).collect()}
        assert set(got) == set(raw)
        for tx, data in raw.items():
            kind, index, account, amount, proof = models.decode(data)
            r = got[tx]
            assert (r["kind"], r["claim_index"], r["account"]) == (kind, index, account), tx
            assert (None if r["amount"] is None else int(r["amount"])) == amount
            assert (None if r["proof"] is None else list(r["proof"])) == proof


def test_encode_then_decode_round_trip(spark, data_root):
    root = f"{data_root}/sf0.01"
    exported = commitment.claim_calldata_export(spark, root)
    decoded = exported.select("campaign_id", "claim_index",
                              *[calldata.decode_columns(F.col("calldata"))[c].alias("d_" + c)
                                for c in ("kind", "claim_index", "account", "amount", "proof")])
    proofs = {(r["campaign_id"], r["claim_index"]): r for r in commitment.merkle_proofs(spark, root).collect()}
    rows = decoded.collect()
    assert len(rows) == len(proofs)
    for r in rows:
        p = proofs[(r["campaign_id"], r["claim_index"])]
        assert r["d_kind"] == "claim"
        assert (r["d_claim_index"], r["d_account"], r["d_amount"]) == (p["claim_index"], p["account"], p["amount"])
        assert list(r["d_proof"]) == list(p["proof"])


def test_malformed_inputs(spark):
    # Made-up call data covering each malformed shape.
    word = lambda v: format(v, "064x")
    good = "2e7ba6ef" + word(1) + word(0xab) + word(10) + word(128) + word(0)
    samples = {
        "ok": "0x" + good, "upper": "0X" + good.upper(), "bare": good,
        "short": "0x" + good[:-2], "bad_offset": "0x" + good[:8 + 64 * 3] + word(64) + word(0),
        "bad_len": "0x" + good[:-64] + word(1), "big_index": "0x2e7ba6ef" + word(2 ** 63) + good[8 + 64:],
        "big_amount": "0x" + good[:8 + 128] + word(10 ** 38) + good[8 + 192:],
        "foreign": "0xa9059cbb" + word(1) + word(2), "null": None, "withdraw": "0x3CCFD60B", "junk": "0xzz",
    }
    df = spark.createDataFrame([(k, v) for k, v in samples.items()], "k string, input string")
    got = {r["k"]: r["kind"] for r in df.select("k", calldata.decode_columns(F.col("input"))["kind"].alias("kind")).collect()}
    assert got == {"ok": "claim", "upper": "claim", "bare": "claim", "withdraw": "withdraw",
                   **{k: "malformed" for k in samples if k not in ("ok", "upper", "bare", "withdraw")}}


def test_words_are_cut_without_counting_characters(spark):
    # Made-up claims: one with three proof entries, and copies with a letter of two or four bytes at each part.
    word = lambda v: format(v, "064x")
    proof = [word(7), "f" * 64, word(2 ** 255)]
    good = "2e7ba6ef" + word(5) + word(0xab) + word(10 ** 38 - 1) + word(128) + word(3) + "".join(proof)
    broken = [good[:at] + letter + good[at + wide:] for at in range(0, len(good), 31) for letter in "é😀"
              for wide in (1, len(letter.encode()))]
    txs = spark.createDataFrame([(str(i), 1, 1, 0, "0x", "0x", data) for i, data in enumerate([good, *broken])],
                                "tx_hash string, campaign_id bigint, block_number bigint, tx_index int, sender string, to_address string, input string")
    decoded = calldata.decode_calls(txs)
    rows = {r["tx_hash"]: r for r in decoded.collect()}
    assert (rows["0"]["claim_index"], int(rows["0"]["amount"]), rows["0"]["account"]) == (5, 10 ** 38 - 1, "0x" + format(0xab, "040x"))
    assert rows["0"]["proof"] == ["0x" + p for p in proof]
    assert {(r["kind"], r["claim_index"], r["account"], r["amount"], r["proof"]) for k, r in rows.items() if k != "0"} == {
        ("malformed", None, None, None, None)}
    assert "substring(_data" not in decoded._jdf.queryExecution().optimizedPlan().toString()

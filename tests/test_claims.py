from decimal import Decimal

import pytest

from rewardledger.functions.calldata import decode_calls
from rewardledger.operators import claims, merkle
from rewardledger.plans import audit
from rewardledger.sources.tables import read_table
from tests import models
from tests.tables import table

# Made-up addresses for the two claimants, an outsider, the sweep receiver and the distributor.
A = "0x" + "0a" * 20
B = "0x" + "0b" * 20
OUTSIDER = "0x" + "0f" * 20
SWEEP_TO = "0x" + "20" * 20
DISTRIBUTOR = "0x" + "d1" * 20
ENTRIES = [(0, A, 7), (1, B, 12), (2, A, 3)]
TREE = models.layers([models.leaf(i, a, m) for i, a, m in ENTRIES])


def word(v: int) -> str:
    return format(v, "064x")


def claim_data(index, account, amount, proof_of=None):
    ref = proof_of if proof_of is not None else (index, account, amount)
    path = models.proof(TREE, models.leaf(*ref))
    body = word(index) + "0" * 24 + account[2:] + word(amount) + word(128) + word(len(path)) + "".join(p.hex() for p in path)
    return "0x2e7ba6ef" + body


def run(spark, calls, funding=40, deadline=500, entries=ENTRIES):
    txs = table(spark, [(f"0x{i:064x}", 1, block, 0, A, DISTRIBUTOR, data) for i, (block, data) in enumerate(calls)],
                name="claim_txs")
    campaigns = table(spark, [(1, DISTRIBUTOR, "0x" + "70" * 20, 0, deadline, SWEEP_TO, Decimal(funding))],
                      name="campaigns")
    ents = table(spark, [(1, i, a, Decimal(m)) for i, a, m in entries], name="entitlements")
    _, tree = merkle.entitlement_tree(ents)
    audited = claims.audit(decode_calls(txs), campaigns, tree.roots).persist()
    rows = audited.orderBy("block_number", "tx_hash").collect()
    return rows, campaigns, audited


def balances(spark, audited, campaigns):
    bal = claims.account_balances(campaigns, claims.claimed_events(audited),
                                  claims.withdraw_outcomes(audited, campaigns))
    return {r["account"]: int(r["balance"]) for r in bal.collect()}


WITHDRAW = "0x3ccfd60b"


def outcomes(rows):
    return [(r["outcome"], int(r["moved"])) for r in rows]


LIFE = [(310, claim_data(2, A, 3), ("accepted", 3)),
        (320, claim_data(1, B, 12, proof_of=(2, A, 3)), ("invalid_proof", 0)),
        (330, claim_data(1, B, 12), ("accepted", 12)),
        (499, WITHDRAW, ("too_early", 0)),
        (500, WITHDRAW, ("swept", 25)),
        (510, claim_data(0, A, 7), ("insufficient_funds", 0)),
        (520, claim_data(2, A, 3), ("already_claimed", 0)),
        (530, WITHDRAW, ("swept", 0))]


@pytest.mark.parametrize("arrival", [1, -1])
def test_a_campaign_from_first_claim_to_last_sweep(spark, arrival):
    rows, campaigns, audited = run(spark, [(block, data) for block, data, _ in LIFE[::arrival]])
    assert outcomes(rows) == [outcome for _, _, outcome in LIFE]
    assert balances(spark, audited, campaigns) == {A: 3, B: 12, SWEEP_TO: 25, DISTRIBUTOR: 0}


@pytest.mark.parametrize("withdraw", [[], [(450, WITHDRAW)], [(900, WITHDRAW)]])
def test_a_campaign_that_pays_more_than_its_funding_is_an_error(spark, withdraw):
    calls = [(300 + i, claim_data(i, account, amount)) for i, account, amount in ENTRIES]
    with pytest.raises(Exception, match="exceed the funding of campaign 1"):
        run(spark, calls + withdraw, funding=21)
    assert len(run(spark, calls + withdraw, funding=22)[0]) == len(calls + withdraw)


def test_bitmap_word_of_an_index_beyond_exact_doubles(spark):
    events = table(spark, [(1, 2**53 + 255)], "campaign_id long, claim_index long")
    assert claims.claimed_bitmap(events).first()["word_index"] == 2**45


def test_bitmap_words(spark):
    idx = [0, 63, 64, 255, 256]
    events = table(spark, [(1, i) for i in idx], "campaign_id long, claim_index long")
    got = {r["word_index"]: r["word"] for r in claims.claimed_bitmap(events).collect()}
    w0 = (1 << 0) | (1 << 63) | (1 << 64) | (1 << 255)
    assert got == {0: format(w0, "064x"), 1: format(1, "064x")}
    assert got[0][0] == "8" and got[0][-1] == "1"


def test_calls_of_every_kind_are_decoded_once(spark):
    # Made-up calls: a good and a bad proof, copies of a transaction, an unknown campaign, a sweep and broken inputs.
    good, bad = claim_data(1, B, 12), claim_data(1, B, 12, proof_of=(2, A, 3))
    calls = [("0x1", 1, good), ("0x2", 1, bad), ("0x3", 1, good), ("0x3", 1, good), ("0x4", 9, good), ("0x5", 1, WITHDRAW),
             ("0x6", 1, None), ("0x7", 1, ""), ("0x8", None, good), ("0x9", 9, "0x00")]
    txs = table(spark, [(h, campaign, 300, 0, A, DISTRIBUTOR, data) for h, campaign, data in calls], name="claim_txs")
    campaigns = table(spark, [(1, DISTRIBUTOR, "0x" + "70" * 20, 0, 500, SWEEP_TO, Decimal(40))], name="campaigns")
    roots = merkle.entitlement_roots(table(spark, [(1, i, a, Decimal(m)) for i, a, m in ENTRIES], name="entitlements"))
    verified = claims.verified_calls(decode_calls(txs), campaigns, roots)
    assert {r["tx_hash"]: (r["kind"], r["known"], r["proof_valid"]) for r in verified.collect()} == {
        "0x1": ("claim", True, True), "0x2": ("claim", True, False), "0x3": ("claim", True, True),
        "0x4": ("claim", False, None), "0x5": ("withdraw", True, None), "0x6": ("malformed", True, None),
        "0x7": ("malformed", True, None), "0x8": ("claim", False, None), "0x9": ("malformed", False, None)}
    assert verified._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1


def test_claims_beyond_funding_raise(spark):
    with pytest.raises(Exception, match="exceed the funding"):
        run(spark, [(301, claim_data(0, A, 7)), (302, claim_data(1, B, 12)), (530, WITHDRAW)], funding=18)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_audit_equals_sequential_replay(spark, data_root, table_set):
    root = f"{data_root}/{table_set}"
    txs = {r["tx_hash"]: r.asDict() for r in read_table(spark, root, "claim_txs").collect()}
    camps = [r.asDict() for r in read_table(spark, root, "campaigns").collect()]
    ents = [r.asDict() for r in read_table(spark, root, "entitlements").collect()]
    want = models.replay(list(txs.values()), camps, ents)
    got = {r["tx_hash"]: (r["outcome"], int(r["moved"])) for r in audit.claim_audit(spark, root).collect()}
    assert got == want


def test_claim_timeline_running_totals(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = audit.claim_audit(spark, root).collect()
    ents = read_table(spark, root, "entitlements").collect()
    entitled = {}
    for cid, idx, acct, amt in {(e["campaign_id"], e["claim_index"], e["account"].lower(), e["amount"]) for e in ents}:
        entitled[cid] = entitled.get(cid, 0) + amt
    per = {}
    for r in rows:
        if r["outcome"] == "accepted":
            key = (r["campaign_id"], r["block_number"] // 1000)
            n, s = per.get(key, (0, 0))
            per[key] = (n + 1, s + r["amount"])
    got = {(r["campaign_id"], r["from_block"] // 1000): r for r in audit.claim_timeline(spark, root, 1000).collect()}
    assert set(got) == set(per)
    for cid in {k[0] for k in per}:
        cum_n, cum_s = 0, 0
        for key in sorted(k for k in per if k[0] == cid):
            cum_n += per[key][0]
            cum_s += per[key][1]
            r = got[key]
            assert (r["accepted_claims"], r["paid"], r["cumulative_claims"], r["cumulative_paid"]) == \
                (per[key][0], per[key][1], cum_n, cum_s)
            assert r["entitled_total"] == entitled.get(cid)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_reconciliation_laws(spark, data_root, table_set):
    root = f"{data_root}/{table_set}"
    rows = audit.campaign_reconciliation(spark, root).collect()
    swept = {r["campaign_id"] for r in audit.withdraw_outcomes(spark, root).collect() if r["outcome"] == "swept"}
    for r in rows:
        assert r["paid_total"] + r["swept_total"] + r["remaining"] == r["funding"]
        assert r["remaining"] >= 0 and r["paid_total"] <= r["entitled_total"] <= r["funding"]
        if r["campaign_id"] in swept:
            assert r["remaining"] == 0


def test_random_logs_match_sequential_replay(spark):
    # Made-up campaigns and call logs, generated from a fixed seed.
    import random
    rng = random.Random(20240611)
    camps, ents, txs = [], [], []
    for cid in range(1, 31):
        n = rng.randint(1, 6)
        entries = [(i, "0x" + rng.getrandbits(160).to_bytes(20, "big").hex(), rng.randint(1, 50)) for i in range(n)]
        tree = models.layers([models.leaf(*e) for e in entries])
        funding = sum(m for _, _, m in entries) + rng.randint(0, 20)
        deadline = rng.choice([None, rng.randint(5, 40)])
        camps.append((cid, "0x" + format(cid, "040x"), "0x" + "70" * 20, 0, deadline, SWEEP_TO, Decimal(funding)))
        ents += [(cid, i, a, Decimal(m)) for i, a, m in entries]
        for k in range(rng.randint(3, 14)):
            block, tx_index = rng.randint(1, 60), rng.randint(0, 2)
            roll = rng.random()
            if roll < 0.2:
                data = WITHDRAW
            else:
                i, a, m = rng.choice(entries)
                path = models.proof(tree, models.leaf(i, a, m))
                if roll < 0.3:
                    m += 1
                elif roll < 0.35 and path:
                    path = path[:-1]
                data = ("0x2e7ba6ef" + word(i) + "0" * 24 + a[2:] + word(m) + word(128) + word(len(path))
                        + "".join(p.hex() for p in path))
            txs.append((f"0x{cid:032x}{k:032x}", cid, block, tx_index, A, "0x" + format(cid, "040x"), data))
    tx_df = table(spark, txs, name="claim_txs")
    camp_df = table(spark, camps, name="campaigns")
    ent_df = table(spark, ents, name="entitlements")
    _, tree = merkle.entitlement_tree(ent_df)
    got = {r["tx_hash"]: (r["outcome"], int(r["moved"]))
           for r in claims.audit(decode_calls(tx_df), camp_df, tree.roots).collect()}
    cols = ["tx_hash", "campaign_id", "block_number", "tx_index", "sender", "to_address", "input"]
    want = models.replay([dict(zip(cols, t)) for t in txs],
                         [{"campaign_id": c[0], "funding": c[6], "withdraw_block": c[4]} for c in camps],
                         [{"campaign_id": e[0], "claim_index": e[1], "account": e[2], "amount": e[3]} for e in ents])
    assert got == want
    assert {o for o, _ in got.values()} >= {"accepted", "already_claimed", "invalid_proof", "swept", "too_early"}

"""Values of the proof lookup, the calls with their campaign, and the claim status."""

from decimal import Decimal

import pytest
from rewardledger.functions.calldata import decode_calls
from rewardledger.plans import audit, commitment
from rewardledger.sources.tables import read_table
from tests import models
from tests.tables import table
from tests.test_claims import A, B, ENTRIES, OUTSIDER, TREE

REQUEST = "campaign_id bigint, claim_index bigint, account string, amount decimal(38,0)"


def test_only_exact_entries_have_a_proof(spark):
    ents = table(spark, [(1, i, a, Decimal(m)) for i, a, m in ENTRIES], name="entitlements")
    asked = [(1, 0, A, 7), (1, 1, B.upper().replace("0X", "0x"), 12), (1, 2, A, 7), (1, 0, OUTSIDER, 7), (1, 0, A, 8), (1, 0, A, 6), (2, 0, A, 7)]
    requests = table(spark, [(c, i, a, Decimal(m)) for c, i, a, m in asked], REQUEST)
    rows = {(r.campaign_id, r.claim_index, r.account, int(r.amount)): r for r in commitment.lookup_proofs(requests, ents).collect()}
    assert [rows[k].found for k in asked] == [True, True, False, False, False, False, False]
    for key in asked[:2]:
        leaf = models.leaf(key[1], key[2].lower(), key[3])
        assert rows[key].proof == ["0x" + p.hex() for p in models.proof(TREE, leaf)]
    assert all(rows[k].proof is None for k in asked[2:])
    assert commitment.lookup_proofs(requests.limit(0), ents, strict=True).count() == 0
    with pytest.raises(Exception, match="no such entry"):
        commitment.lookup_proofs(requests, ents, strict=True).collect()


def test_calls_and_claim_status_on_the_given_tables(spark, data_root):
    root = f"{data_root}/odd"
    campaigns = {r.campaign_id: r for r in read_table(spark, root, "campaigns").collect()}
    txs = {r.tx_hash: r for r in read_table(spark, root, "claim_txs").collect()}
    calls = audit.calls_with_campaign(spark, root).collect()
    assert {r.tx_hash for r in calls} == {h for h, t in txs.items() if t.campaign_id in campaigns} and len(calls) == len({r.tx_hash for r in calls})
    for r in calls:
        c = campaigns[r.campaign_id]
        deadline = 120 if c.withdraw_block is None else c.withdraw_block
        assert (r.distributor, r.withdraw_block, r.withdraw_address, r.funding) == (c.distributor, deadline, c.withdraw_address, c.funding)
    paid = {(r.campaign_id, r.claim_index): (r.block_number, r.tx_hash) for r in audit.claim_audit(spark, root).where("outcome = 'accepted'").collect()}
    listed = {(r.campaign_id, r.claim_index) for r in read_table(spark, root, "entitlements").collect()}
    status = audit.claim_status(spark, root).collect()
    assert len(status) == len(listed) and {(r.campaign_id, r.claim_index) for r in status} == listed
    for r in status:
        want = paid.get((r.campaign_id, r.claim_index))
        assert (r.is_claimed, r.claimed_block, r.claimed_tx) == (want is not None, *(want or (None, None)))

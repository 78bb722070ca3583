from decimal import Decimal

import pytest

from rewardledger.operators import merkle
from rewardledger.plans import commitment, commitment_sql
from tests.compare import assert_same_rows
from rewardledger.sources.tables import read_table
from tests import models
from tests.tables import table


def entries(spark, n, campaign=1):
    rows = [(campaign, i, "0x" + (i + 1).to_bytes(20, "big").hex(), Decimal(10 * (i + 1))) for i in range(n)]
    return table(spark, rows, name="entitlements")


# Roots of the lists where entry i has index i, account i+1 and amount 10(i+1).
VECTORS = {
    1: ("8c3a85f04f8f6b027e2b953b13200e92af4ff29ff39e44b64b1b7d2619d1ea93",
        "cf3640c62e81e6eeb9776099cb0aedfde2dfcec732b9b49d45bc7c4ca8d37047"),
    2: ("baf9ec4cbd63590d170f1e4d59aaf9d599a447f3b83d1c2746f005c19e8ce0c4",
        "4a7781e67b17757ca681a4782f8e859d381b21d69cb820070f8c8bdaca184b44"),
    3: ("79a4d1ee60edff3645f63e273968c6cf803c1beafdcd7f4071a5c6b47c39a9b2",
        "cbb7e0ed6da7620e76192ecfe54887a0ebaa4dc6746271ccccfe4f0d38c7df97"),
    5: ("b4eb245556bea7351cd374eddf9e2bea5727a4b5756685c171a6320b16a19413",
        "600153638ee92ee74ffef0b1caa25c64a2f4c5e2c135c2a9a10ddfb44d2d6c07"),
}


@pytest.mark.parametrize("n", sorted(VECTORS))
def test_root_vectors(spark, n):
    for i, hash_name in enumerate(("keccak256", "sha256")):
        _, tree = merkle.entitlement_tree(entries(spark, n), hash_name)
        assert tree.roots.collect()[0]["root"].hex() == VECTORS[n][i]


def test_five_leaf_proofs(spark):
    rows, tree = merkle.entitlement_tree(entries(spark, 5), block_bits=2)
    got = {r["claim_index"]: (r["pos"], [p.hex()[:8] for p in r["proof"]])
           for r in merkle.proofs_per_entry(rows, tree).collect()}
    assert got == {
        0: (3, ["763a044a", "cc184c9f", "d078c529"]),
        1: (0, ["2939406a", "ddfc2639", "d078c529"]),
        2: (1, ["22b1e692", "ddfc2639", "d078c529"]),
        3: (4, ["df031c54"]),
        4: (2, ["8c3a85f0", "cc184c9f", "d078c529"]),
    }


@pytest.mark.parametrize("block_bits", [1, 2, 3, 14])
def test_tiers_match_level_by_level_model(spark, block_bits):
    # Several campaigns of ragged sizes in one job, including a single-leaf campaign.
    sizes = {1: 1, 2: 2, 3: 7, 4: 17, 5: 33}
    df = None
    for cid, n in sizes.items():
        part = entries(spark, n, cid)
        df = part if df is None else df.unionByName(part)
    rows, tree = merkle.entitlement_tree(df, block_bits=block_bits)
    roots = {r["campaign_id"]: (r["root"], r["n_leaves"], r["depth"]) for r in tree.roots.collect()}
    layer_rows = tree.layers.collect()
    proofs = {(r["campaign_id"], r["claim_index"]): (r["leaf"], list(r["proof"]))
              for r in merkle.proofs_per_entry(rows, tree).collect()}
    for cid, n in sizes.items():
        leaves = [models.leaf(i, "0x" + (i + 1).to_bytes(20, "big").hex(), 10 * (i + 1)) for i in range(n)]
        model = models.layers(leaves)
        assert roots[cid] == (model[-1][0], n, len(model) - 1)
        got_layers = sorted((r["level"], r["pos"], r["node"]) for r in layer_rows if r["campaign_id"] == cid)
        want_layers = sorted((lv, p, node) for lv, level in enumerate(model) for p, node in enumerate(level))
        assert got_layers == want_layers
        for i in range(n):
            leaf_value, path = proofs[(cid, i)]
            assert path == models.proof(model, leaf_value)
            assert models.fold(leaf_value, path) == model[-1][0]


def test_empty_tree_raises(spark):
    with pytest.raises(merkle.EmptyTreeError):
        merkle.entitlement_tree(entries(spark, 1).filter("false"))


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_real_entitlements_against_model(spark, data_root, table_set):
    root = f"{data_root}/{table_set}"
    ents = read_table(spark, root, "entitlements").distinct().collect()
    by = {}
    for e in ents:
        by.setdefault(e["campaign_id"], set()).add((e["claim_index"], e["account"].lower(), int(e["amount"])))
    got = {r["campaign_id"]: r for r in commitment.merkle_root(spark, root).collect()}
    got_sha = {r["campaign_id"]: r["root"] for r in commitment.merkle_root_sha256(spark, root).collect()}
    assert set(got) == set(by)
    for cid, rows in by.items():
        for hash_name, roots in (("keccak256", {k: v["root"] for k, v in got.items()}), ("sha256", got_sha)):
            model = models.layers([models.leaf(i, a, m, hash_name) for i, a, m in rows], hash_name)
            assert roots[cid] == "0x" + model[-1][0].hex()
    proofs = commitment.merkle_proofs(spark, root).collect()
    roots = {k: bytes.fromhex(v["root"][2:]) for k, v in got.items()}
    for p in proofs:
        path = [bytes.fromhex(x[2:]) for x in p["proof"]]
        assert models.fold(bytes.fromhex(p["leaf"][2:]), path) == roots[p["campaign_id"]]
        assert p["proof_length"] == len(path)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_sha256_roots_match_reference_sql(spark, data_root, table_set):
    root = f"{data_root}/{table_set}"
    assert_same_rows(commitment.merkle_root_sha256(spark, root), commitment_sql.MERKLE_ROOT_SHA256_SQL, root)


@pytest.mark.parametrize("block_bits", [1, 2, 14])
def test_roots_alone_equal_those_of_the_whole_tree(spark, block_bits):
    lists = [entries(spark, n, campaign=n) for n in (1, 2, 5, 9)]
    rows = lists[0].union(lists[1]).union(lists[2]).union(lists[3])
    _, tree = merkle.entitlement_tree(rows, block_bits=block_bits)
    alone = merkle.entitlement_roots(rows, block_bits=block_bits)
    assert {tuple(r) for r in alone.collect()} == {tuple(r) for r in tree.roots.collect()} and alone.count() == 4

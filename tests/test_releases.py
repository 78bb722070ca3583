import json
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rewardledger.operators import linked
from rewardledger.plans import allocation, audit, releases
from rewardledger.sources import claims_manifest
from rewardledger.sources.tables import load_activity, read_table
from tests.tables import table


def wallet(n: int) -> str:
    return f"0x{n:040x}"


def user(user_id, address, current=True):
    return user_id, None, False, False, address, 1, None, None, current


def test_wallets_link_users_through_chains_and_old_profiles(spark):
    a, b, c = (wallet(0xA0 + n) for n in range(3))
    users = table(spark, [
        user(1, a), user(2, a.upper().replace("0X", "0x")), user(2, b, current=False), user(3, b), user(3, b),
        user(4, c), user(5, None), user(6, None), user(7, ""), user(8, ""), user(9, a + "\n")], name="users")
    paid = spark.createDataFrame([(1, 5), (3, 7), (4, 9)], "user_id bigint, tokens bigint")
    rows = {tuple(r) for r in linked.linked_payouts(users, paid).collect()}
    assert rows == {(1, 1, 3, 2, 12), (2, 1, 3, 2, 12), (3, 1, 3, 2, 12)}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_linked_users_equal_a_plain_search(spark, data_root, table_set):
    root = f"{data_root}/{table_set}"
    users = read_table(spark, root, "users")
    owners, wallets = defaultdict(set), defaultdict(set)
    for r in users.where(F.col("wallet").rlike("^0x[0-9a-fA-F]{40}\\z") & F.col("user_id").isNotNull()).collect():
        owners[r.wallet.lower()].add(r.user_id)
        wallets[r.user_id].add(r.wallet.lower())
    expected, seen = set(), set()
    for start in sorted(wallets):
        group, waiting = set(), [start]
        while waiting:
            member = waiting.pop()
            if member not in group:
                group.add(member)
                waiting += [other for w in wallets[member] for other in owners[w]]
        if len(group) > 1 and start not in seen:
            shared = len({w for member in group for w in wallets[member]})
            expected |= {(member, start, len(group), shared) for member in group}
        seen |= group
    assert {tuple(r) for r in linked.linked_users(users).collect()} == expected
    assert expected or table_set != "odd"


def test_own_activity_is_left_out(spark, data_root):
    t = load_activity(spark, f"{data_root}/odd")
    cut = linked.without_self_activity(t)
    tracks = {(r.track_id, r.owner_id) for r in t.tracks.collect()}
    lists = {(r.playlist_id, r.playlist_owner_id) for r in t.playlists.collect()}

    def foreign(kind, item, who):
        own = tracks if kind == "track" else lists if kind in ("playlist", "album") else set()
        return None in (item, who) or (item, who) not in own

    assert cut.plays.count() == sum(foreign("track", r.play_item_id, r.user_id) for r in t.plays.collect())
    assert cut.saves.count() == sum(foreign(r.save_type, r.save_item_id, r.user_id) for r in t.saves.collect())
    assert cut.reposts.count() == sum(foreign(r.repost_type, r.repost_item_id, r.user_id) for r in t.reposts.collect())
    assert cut.follows.count() == sum(r.follower_user_id is None or r.follower_user_id != r.followee_user_id for r in t.follows.collect())


def test_self_engagement_covers_both_allocations(spark, data_root):
    root = f"{data_root}/odd"
    found = releases.self_engagement_impact(spark, root)
    full = allocation.allocation(spark, root).groupBy("user_id").agg(F.sum("tokens").alias("tokens"))
    assert {tuple(r) for r in found.where("tokens > 0").select("user_id", "tokens").collect()} == \
        {tuple(r) for r in full.where("tokens > 0").collect()}
    assert found.count() == found.select("user_id").distinct().count()


@pytest.mark.parametrize("change", [{"amount": "amount + 1"}, {"claim_index": "claim_index + 1"}, {"proof": "array()"}])
def test_a_wrong_list_is_not_released(spark, change):
    claims = spark.createDataFrame([(i, wallet(i + 1), 10 * i + 1) for i in range(5)], "claim_index bigint, account string, amount bigint")
    committed = claims_manifest.commit_claims(claims.withColumn("amount", F.col("amount").cast("decimal(38,0)")))
    assert claims_manifest.check_claims(committed, most=105)["total"] == "105"
    with pytest.raises(claims_manifest.ReleaseCheckError):
        claims_manifest.check_claims(committed, most=104)
    (column, expression), = change.items()
    kind = dict(committed.dtypes)[column]
    with pytest.raises(claims_manifest.ReleaseCheckError):
        claims_manifest.check_claims(committed.withColumn(column, F.expr(expression).cast(kind)))


def test_unpaid_claims_are_issued_anew(spark, data_root):
    root = f"{data_root}/odd"
    owed = defaultdict(int)
    for r in audit.unclaimed_entitlements(spark, root).where("swept").collect():
        owed[r.account.lower()] += r.amount
    reissued = releases.claims_reissue(spark, root)
    assert [(r.claim_index, r.account, r.amount) for r in reissued.orderBy("claim_index").collect()] == \
        [(i, account, owed[account]) for i, account in enumerate(sorted(owed))]
    if owed:
        assert claims_manifest.check_claims(reissued)["claims"] == len(owed)


def test_nothing_unpaid_gives_no_claims(spark):
    none = spark.createDataFrame([], "account string, amount decimal(38,0), swept boolean")
    assert claims_manifest.commit_claims(releases.unpaid_claims(none), require_nonempty=False).count() == 0


def test_features_are_exported_in_user_order(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    exported = releases.user_features_export(spark, root, out=str(tmp_path))
    features = allocation.user_features(spark, root)
    assert exported.drop("position").exceptAll(features).isEmpty() and features.exceptAll(exported.drop("position")).isEmpty()
    in_files = [r for p in sorted(Path(tmp_path, "features").glob("part-*")) for r in spark.read.parquet(str(p)).select("position", "user_id").collect()]
    assert [r.position for r in in_files] == list(range(features.count()))
    ids = [r.user_id for r in in_files if r.user_id is not None]
    assert ids == sorted(ids)

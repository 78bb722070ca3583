import pytest

from rewardledger.plans import allocation as jobs
from rewardledger.plans import allocation_sql as sql
from tests.compare import assert_same_rows

CASES = [
    ("current_users", jobs.current_users, sql.CURRENT_USERS_SQL),
    ("live_follows", jobs.live_follows, sql.LIVE_FOLLOWS_SQL),
    ("collection_saves", jobs.collection_saves, sql.COLLECTION_SAVES_SQL),
    ("follower_counts", jobs.follower_counts, sql.FOLLOWER_COUNTS_SQL),
    ("playlist_saves_received", jobs.playlist_saves_received, sql.PLAYLIST_SAVES_RECEIVED_SQL),
    ("track_play_counts", jobs.track_play_counts, sql.TRACK_PLAY_COUNTS_SQL),
    ("tracks_with_plays", jobs.tracks_with_plays, sql.TRACKS_WITH_PLAYS_SQL),
    ("owner_stream_counts", jobs.owner_stream_counts, sql.OWNER_STREAM_COUNTS_SQL),
    ("repost_counts", jobs.repost_counts, sql.REPOST_COUNTS_SQL),
    ("save_counts", jobs.save_counts, sql.SAVE_COUNTS_SQL),
    ("user_features", jobs.user_features, sql.USER_FEATURES_SQL),
    ("engagement_scores", jobs.engagement_scores, sql.ENGAGEMENT_SCORES_SQL),
    ("eligible_users", jobs.eligible_users, sql.ELIGIBLE_USERS_SQL),
    ("allocation_totals", jobs.allocation_totals, sql.ALLOCATION_TOTALS_SQL),
    ("pro_rata_tokens", jobs.pro_rata_tokens, sql.PRO_RATA_TOKENS_SQL),
    ("wallet_dedup_losers", jobs.wallet_dedup_losers, sql.WALLET_DEDUP_LOSERS_SQL),
    ("allocation_dataset", jobs.allocation_dataset, sql.ALLOCATION_DATASET_SQL),
    ("allocation_rejects", jobs.allocation_rejects, sql.ALLOCATION_REJECTS_SQL),
    ("wallet_case_conflicts", jobs.wallet_case_conflicts, sql.WALLET_CASE_CONFLICTS_SQL),
    ("payout_shortfall", jobs.payout_shortfall, sql.PAYOUT_SHORTFALL_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, table_set, name, job, query):
    root = f"{data_root}/{table_set}"
    assert_same_rows(job(spark, root), query, root)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_default_policy_reproduces_the_allocation(spark, data_root, table_set):
    root = f"{data_root}/{table_set}"
    rows = {r["policy_id"]: r for r in jobs.policy_what_if(spark, root).collect()}
    alloc = jobs.allocation(spark, root).collect()
    totals = jobs.allocation_totals(spark, root).collect()[0]
    d = rows["default"]
    assert (d["eligible_rows"], d["output_rows"], d["paid_tokens"], d["max_tokens"]) == (
        totals["eligible_rows"], len(alloc), sum(r["tokens"] for r in alloc), max(r["tokens"] for r in alloc))
    assert rows["pool_100m"]["eligible_rows"] == d["eligible_rows"]
    assert rows["threshold_0.01"]["eligible_rows"] <= d["eligible_rows"]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_payout_laws(spark, data_root, table_set):
    root = f"{data_root}/{table_set}"
    s = jobs.payout_shortfall(spark, root).collect()[0]
    eligible = jobs.allocation_totals(spark, root).collect()[0]["eligible_rows"]
    assert s["pool"] == s["paid"] + s["dedup_loss"] + s["rounding_loss"]
    assert 0 <= s["rounding_loss"] < max(eligible, 1)
    assert 0 <= s["unusable"] <= s["paid"] <= s["pool"]


def test_allocation_as_of_block_uses_versions_at_that_height(spark):
    import datetime
    from tests.tables import table_dir
    ts = datetime.datetime(2020, 1, 1)
    w1 = "0x" + "11" * 20
    users = [(1, "one", False, False, w1, 5, ts, ts, True), (2, "two", False, False, "0x" + "22" * 20, 5, ts, ts, True)]
    # Made-up follow edges: 60 followers of user 1 at block 10; 5 of them removed at block 20.
    follows = [(100 + i, 1, True, False, 10, ts) for i in range(60)]
    follows = [(f, e, i >= 5, d, b, t) for i, (f, e, c, d, b, t) in enumerate(follows)]
    follows += [(100 + i, 1, True, True, 20, ts) for i in range(5)]
    root = table_dir({"users": users, "follows": follows, "playlists": [], "saves": [], "tracks": [], "plays": [],
                      "reposts": []})
    before = jobs.allocation_as_of_block(spark, root, block=15).collect()
    after = jobs.allocation_as_of_block(spark, root, block=25).collect()
    assert [(r["user_id"], r["num_users_following_user"], r["tokens"]) for r in before] == [(1, 60, 50_000_000)]
    assert after == []
    assert [r["num_users_following_user"] for r in jobs.user_features(spark, root).collect() if r["user_id"] == 1] == [55]

"""Follower influence against the solution of its equations, found by plain linear algebra."""

from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from rewardledger.operators import influence
from rewardledger.operators.influence import follower_influence
from rewardledger.plans import allocation
from rewardledger.session import materialize_by
from tests.tables import table


def solve(edges, damping):
    """``{user: (followers, influence)}`` of ``(follower, followee)`` pairs."""
    users = sorted({u for e in edges for u in e})
    at = {u: i for i, u in enumerate(users)}
    links = np.zeros((len(users), len(users)))
    for follower, followee in edges:
        if follower != followee:
            links[at[followee], at[follower]] = 1
    followed = links.sum(axis=0)
    handed = np.where(followed > 0, links / np.maximum(followed, 1), 1 / len(users))
    influence = np.linalg.solve(np.eye(len(users)) - damping * handed, np.full(len(users), 1 - damping))
    return {u: (int(links[i].sum()), influence[i]) for u, i in at.items()}


def check(got, edges, damping):
    want = solve(edges, damping)
    assert got.keys() == want.keys()
    for user, (followers, influence) in want.items():
        assert got[user][0] == followers
        assert got[user][1] == pytest.approx(influence, rel=0.001)
    assert sum(i for _, i in got.values()) == pytest.approx(len(want))


def found(df):
    return {r.user_id: (r.followers, r.influence) for r in df.collect()}


def test_given_follows(spark, data_root):
    root = f"{data_root}/odd"
    edges = {(r["follower_user_id"], r["followee_user_id"]) for r in pq.read_table(f"{root}/follows.parquet").to_pylist()
             if r["is_current"] and r["is_delete"] is False}
    check(found(allocation.follower_influence(spark, root)), edges, 0.85)


@pytest.mark.parametrize("damping", [0.0, 0.5])
def test_rings_repeats_and_follows_of_oneself(spark, damping):
    edges = [(1, 2), (2, 1), (1, 2), (3, 1), (4, 4), (5, 6), (6, 7)]
    day = datetime(2020, 1, 1)
    rows = [(a, b, True, False, 1, day) for a, b in edges] + [(8, 1, True, True, 1, day), (9, 1, None, False, 1, day)]
    check(found(follower_influence(table(spark, rows, name="follows"), damping)), edges, damping)


def test_no_follows(spark):
    assert follower_influence(table(spark, [], name="follows")).collect() == []
    with pytest.raises(ValueError):
        follower_influence(table(spark, [], name="follows"), 1.0)


def test_rows_stored_by_user_are_joined_and_summed_where_they_lie(spark):
    links = spark.range(1000).selectExpr("id % 90 AS follower", "id AS followee").repartition(4, "follower")
    users = spark.range(100).repartition(4, "id")
    links, users = materialize_by(links, "follower", 4), materialize_by(users, "id", 4)
    sums = links.join(users.hint("merge"), links.follower == users.id).groupBy("follower").count()
    assert "Exchange" not in sums._jdf.queryExecution().executedPlan().toString()
    assert {r["follower"]: r["count"] for r in sums.collect()} == {i: 12 if i < 10 else 11 for i in range(90)}


def test_influence_is_handed_on_without_shuffling_the_links_again(spark, monkeypatch):
    stored = []

    def watched(df, key, buckets, purpose):
        stored.append((key, df._jdf.queryExecution().executedPlan().toString()))
        return materialize_by(df, key, buckets, purpose)

    monkeypatch.setattr(influence, "materialize_by", watched)
    monkeypatch.setattr(influence, "BUCKET_LINKS", 30)
    day = datetime(2020, 1, 1)
    edges = [(i, j) for i in range(60) for j in (0, (i * i + 1) % 60, (7 * i + 3) % 71)]
    rows = [(a, b, True, False, 1, day) for a, b in edges]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        check(found(follower_influence(table(spark, rows, name="follows"), 0.9)), edges, 0.9)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    steps = [plan for _, plan in stored[2:]]
    # Only the sums are shuffled: once to add them up, once to where their users are stored.
    assert steps and all(plan.count("Exchange hashpartitioning") == 2 for plan in steps)

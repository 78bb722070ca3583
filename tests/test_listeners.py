"""The listener jobs against exact counts over the given tables."""

from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from rewardledger.plans import allocation, listeners


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def test_unique_listeners_are_within_five_percent(spark, data_root):
    root, exact = f"{data_root}/odd", defaultdict(set)
    week = (date(2019, 12, 28), date(2020, 1, 3))
    for p in rows(root, "plays"):
        if p["user_id"] is not None:
            day = p["created_at"].date()
            last = (date(day.year + day.month // 12, day.month % 12 + 1, 1) - date.resolution)
            exact[day.replace(day=1), last, p["play_item_id"]].add(p["user_id"])
            exact[date(day.year, 1, 1), date(day.year, 12, 31), p["play_item_id"]].add(p["user_id"])
            if week[0] <= day <= week[1]:
                exact[(*week, p["play_item_id"])].add(p["user_id"])
    got = {tuple(r)[:3]: r.listeners for r in listeners.unique_listeners(spark, root).collect()}
    got |= {tuple(r)[:3]: r.listeners for r in listeners.unique_listeners(spark, root, [week, week]).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k] == pytest.approx(len(users), rel=0.05) for k, users in exact.items())


def test_listener_concentration_equals_plain_counts(spark, data_root):
    root, heard, paid = f"{data_root}/odd", defaultdict(Counter), Counter()
    owners = defaultdict(list)
    for t in rows(root, "tracks"):
        if t["is_current"] and t["is_delete"] is False:
            owners[t["track_id"]].append(t["owner_id"])
    for p in rows(root, "plays"):
        for owner in owners[p["play_item_id"]]:
            heard[owner][p["user_id"]] += 1
    counted = {}
    for r in allocation.allocation(spark, root).collect():
        paid[r.user_id] += r.tokens
        counted[r.user_id] = r.num_streams_of_users_tracks
    got = {r.user_id: tuple(r)[1:] for r in listeners.listener_concentration(spark, root).collect()}
    assert got.keys() == paid.keys()
    for user, figures in got.items():
        known = {k: n for k, n in heard[user].items() if k is not None}
        assert figures == (paid[user], sum(heard[user].values()), heard[user][None], len(known), max(known.values(), default=0))
        assert figures[1] == counted[user]

"""Listening sessions from streams against a plain walk through each user's plays."""

import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from rewardledger import schemas
from rewardledger.plans import streams
from rewardledger.streaming.sessions import run_listening_sessions
from tests.test_streams import split_into


def walk(plays, pause=timedelta(minutes=30)):
    """Sessions of ``(id, user, item, time)`` rows."""
    by_user, sessions = defaultdict(list), []
    for _, user, item, at in {p[0]: p for p in plays if p[1] is not None}.values():
        by_user[user].append((at, item))
    for user, heard in by_user.items():
        heard.sort()
        runs = [[heard[0]]]
        for before, play in zip(heard, heard[1:]):
            if play[0] - before[0] < pause:
                runs[-1].append(play)
            else:
                runs.append([play])
        sessions += [(user, r[0][0], r[-1][0], len(r), len({i for _, i in r})) for r in runs]
    return sorted(sessions)


def found(df):
    assert df.columns == ["user_id", "started_at", "ended_at", "plays", "tracks"]
    return sorted(tuple(r) for r in df.collect())


def test_given_plays_in_several_batches_and_a_restart(spark, data_root):
    root = f"{data_root}/odd"
    src, out = tempfile.mkdtemp(prefix="sessions-src-"), tempfile.mkdtemp(prefix="sessions-out-")
    split_into(src, f"{root}/plays.parquet", "plays", 5, 0, 3)
    run_listening_sessions(spark, src, f"{out}/t", f"{out}/ck", max_files_per_trigger=1)
    split_into(src, f"{root}/plays.parquet", "plays", 5, 3, 5)
    got = found(run_listening_sessions(spark, src, f"{out}/t", f"{out}/ck").sessions())
    want = walk([(r["id"], r["user_id"], r["play_item_id"], r["created_at"]) for r in pq.read_table(f"{root}/plays.parquet").to_pylist()])
    assert got == want == found(streams.listening_sessions(spark, root))


def test_a_late_play_joins_two_sessions(spark):
    noon = datetime(2020, 3, 29, 0, 50)
    src, out = tempfile.mkdtemp(prefix="late-src-"), tempfile.mkdtemp(prefix="late-out-")
    seen = []

    def deliver(*plays):
        seen.extend((i, user, item, noon + timedelta(minutes=m)) for i, user, item, m in plays)
        rows = [(i, user, item, "web", noon + timedelta(minutes=m)) for i, user, item, m in plays]
        spark.createDataFrame(rows, schemas.PLAYS).coalesce(1).write.mode("append").parquet(src)
        got = found(run_listening_sessions(spark, src, f"{out}/t", f"{out}/ck").sessions())
        assert got == walk(seen)
        return len(got)

    # Exactly half an hour starts a session; half an hour less a minute doesn't.
    assert deliver((1, 7, 1, 0), (2, 7, 1, 30), (3, 7, 2, 59), (4, None, 1, 3), (5, 8, 1, 0)) == 3
    assert deliver((6, 7, 3, 100), (1, 7, 1, 0)) == 4
    assert deliver((7, 7, 3, 15)) == 3
    assert deliver((8, 7, 3, 80)) == 2

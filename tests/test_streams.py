import tempfile
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rewardledger import schemas
from rewardledger.functions.calldata import decode_calls, quarantine
from rewardledger.plans import allocation, audit, streams
from rewardledger.sources.tables import read_table
from rewardledger.streaming.claims import ClaimAuditStream, run_claim_audit_stream
from rewardledger.streaming.engagement import run_engagement_stream
from rewardledger.streaming.plays import COUNT_STATE_ROWS, run_play_counts
from tests import models
from tests.compare import duck_connect, rows_of_spark
from tests.tables import table
from tests.test_claims import A, B, DISTRIBUTOR, SWEEP_TO, WITHDRAW, word


def split_into(folder: str, source: str, name: str, parts: int, start: int = 0, stop: int | None = None):
    """Copy slices of a table into ``parts`` files named ``<name>-<i>.parquet`` (file order kept)."""
    t = pq.read_table(source)
    step = -(-t.num_rows // parts)
    for i in range(start, parts if stop is None else stop):
        pq.write_table(t.slice(i * step, step), f"{folder}/{name}-{i:03d}.parquet")


def test_claim_stream_equals_batch_across_restarts(spark, data_root):
    root = f"{data_root}/odd"
    src = tempfile.mkdtemp(prefix="claim-src-")
    out = tempfile.mkdtemp(prefix="claim-out-")
    campaigns, ents = read_table(spark, root, "campaigns"), read_table(spark, root, "entitlements")
    split_into(src, f"{root}/claim_txs.parquet", "claim_txs", 6, 0, 2)
    run_claim_audit_stream(spark, src, campaigns, ents, f"{out}/t", f"{out}/ck", max_files_per_trigger=1)
    split_into(src, f"{root}/claim_txs.parquet", "claim_txs", 6, 2, 6)
    job = run_claim_audit_stream(spark, src, campaigns, ents, f"{out}/t", f"{out}/ck", max_files_per_trigger=2)
    got = rows_of_spark(job.outcome_table())
    assert got == rows_of_spark(audit.claim_audit(spark, root))
    assert rows_of_spark(job.balance_table()) == rows_of_spark(audit.campaign_reconciliation(spark, root))
    # A restart with nothing new changes nothing.
    again = run_claim_audit_stream(spark, src, campaigns, ents, f"{out}/t", f"{out}/ck")
    assert rows_of_spark(again.outcome_table()) == got
    paid = [r for r in got if r[8] == "accepted"]
    assert len({(r[1], r[5]) for r in paid}) == len(paid)


def test_a_batch_that_runs_again_changes_nothing(spark, data_root):
    root = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="claim-out-")
    job = ClaimAuditStream(spark, read_table(spark, root, "campaigns"), read_table(spark, root, "entitlements"), out)
    batch = read_table(spark, root, "claim_txs")
    job.handle(batch, 0)
    before = rows_of_spark(job.outcome_table()), rows_of_spark(job.balance_table())
    job.handle(batch, 0)
    assert (rows_of_spark(job.outcome_table()), rows_of_spark(job.balance_table())) == before


def test_only_changed_indices_are_settled_again(spark, data_root):
    """Later claims arrive first and sweeps last, so that winners are replaced and then turned away."""
    root = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="claim-out-")
    job = ClaimAuditStream(spark, read_table(spark, root, "campaigns"), read_table(spark, root, "entitlements"), out)
    txs = read_table(spark, root, "claim_txs")
    sweep = F.col("input").rlike("(?i)^(0x)?3ccfd60b")
    middle = txs.approxQuantile("block_number", [0.5], 0.0)[0]
    after = F.col("block_number") > middle
    for i, part in enumerate((~sweep & after, ~sweep & ~after, sweep)):
        job.handle(txs.where(F.coalesce(part, F.lit(i == 0))), i)
    assert rows_of_spark(job.outcome_table()) == rows_of_spark(audit.claim_audit(spark, root))
    assert rows_of_spark(job.balance_table()) == rows_of_spark(audit.campaign_reconciliation(spark, root))
    one = txs.where(~sweep).limit(1)
    job.handle(one, 3)
    written = job.read("outcomes").where("batch = 3 AND kind = 'claim'").select("campaign_id", "claim_index").distinct().count()
    assert written <= 1
    assert rows_of_spark(job.balance_table()) == rows_of_spark(audit.campaign_reconciliation(spark, root))


def test_play_counts_stream_dedups_replays(spark, data_root):
    root = f"{data_root}/odd"
    src = tempfile.mkdtemp(prefix="plays-src-")
    out = tempfile.mkdtemp(prefix="plays-out-")
    split_into(src, f"{root}/plays.parquet", "plays", 5, 0, 3)
    run_play_counts(spark, src, f"{out}/t", f"{out}/ck", max_files_per_trigger=1)
    split_into(src, f"{root}/plays.parquet", "plays", 5, 3, 5)
    job = run_play_counts(spark, src, f"{out}/t", f"{out}/ck")
    pdf = pq.read_table(f"{root}/plays.parquet").to_pandas()
    want = {}
    for item, g in pdf.groupby("play_item_id"):
        want[int(item)] = (g["id"].nunique(), g["created_at"].max().to_pydatetime())
    got = {r["play_item_id"]: (r["plays"], r["last_played_at"]) for r in job.result().collect()}
    assert got == want


def without_ended_rows(root: str) -> str:
    """A copy of the activity tables in which rows of an edge from before its deletion are no longer current."""
    folder = tempfile.mkdtemp(prefix="ended-")
    edges = {"follows": "follower_user_id, followee_user_id", "saves": "user_id, save_item_id, save_type",
             "reposts": "user_id, repost_item_id, repost_type"}
    con = duck_connect(root)
    for name in schemas.ACTIVITY_TABLES:
        query = f"FROM {name}"
        if name in edges:
            query = f"""SELECT * REPLACE (is_current AND blocknumber >= coalesce(max(blocknumber) FILTER (is_current AND is_delete)
                        OVER (PARTITION BY {edges[name]}), 0) AS is_current) FROM {name}"""
        con.execute(f"COPY ({query}) TO '{folder}/{name}.parquet'")
    return folder


def test_play_counts_go_on_from_state_whose_rows_were_counted(spark):
    src, out = tempfile.mkdtemp(prefix="plays-src-"), tempfile.mkdtemp(prefix="plays-out-")
    # Made-up plays (id, item, hour): the later batch repeats one, has a late one, and one without an id.
    for counted, batch in (("true", [(1, 7, 9), (2, 7, 8), (3, 8, 9)]), (None, [(2, 7, 8), (4, 7, 5), (5, 8, 11), (None, 9, 1), (None, 9, 1)])):
        plays = spark.createDataFrame([(i, item, datetime(2024, 1, 1, hour)) for i, item, hour in batch],
                                      "id bigint, play_item_id bigint, created_at timestamp_ntz")
        plays.coalesce(1).write.mode("append").parquet(src)
        spark.conf.unset(COUNT_STATE_ROWS)
        if counted:
            spark.conf.set(COUNT_STATE_ROWS, counted)
        job = run_play_counts(spark, src, f"{out}/t", f"{out}/ck")
        assert spark.conf.get(COUNT_STATE_ROWS) == (counted or "false")
    assert {tuple(r) for r in job.result().collect()} == {
        (7, 3, datetime(2024, 1, 1, 9)), (8, 2, datetime(2024, 1, 1, 11)), (9, 1, datetime(2024, 1, 1, 1))}


def test_a_later_unfollow_lowers_the_score(spark):
    day = datetime(2020, 1, 1)
    users = table(spark, [(1, "a", False, False, None, 1, day, day, True)], name="users")
    tracks, playlists = table(spark, [], name="tracks"), table(spark, [], name="playlists")
    src, out = tempfile.mkdtemp(prefix="unfollow-src-"), tempfile.mkdtemp(prefix="unfollow-out-")
    for name in ("follows", "saves", "reposts", "plays"):
        spark.createDataFrame([], schemas.TABLES[name]).coalesce(1).write.parquet(f"{src}/{name}-0.parquet")

    def points(batch, *rows):
        follows = [(follower, 1, True, deleted, block, day) for follower, deleted, block in rows]
        spark.createDataFrame(follows, schemas.TABLES["follows"]).coalesce(1).write.parquet(f"{src}/follows-{batch}.parquet")
        return run_engagement_stream(spark, src, users, tracks, playlists, f"{out}/t", f"{out}/ck").scores().first().points

    assert points(1, (2, False, 10), (3, False, 10), (3, False, 10)) == 3
    assert points(2, (2, True, 20), (4, True, 20)) == 2
    assert points(3, (2, False, 30), (4, False, 10)) == 3    # followed again; a follow that arrives after its end


def test_engagement_stream_equals_batch(spark, data_root):
    root = f"{data_root}/odd"
    src = tempfile.mkdtemp(prefix="eng-src-")
    out = tempfile.mkdtemp(prefix="eng-out-")
    for name in ("follows", "saves", "reposts", "plays"):
        split_into(src, f"{root}/{name}.parquet", name, 3)
    job = run_engagement_stream(spark, src, read_table(spark, root, "users"), read_table(spark, root, "tracks"),
                                read_table(spark, root, "playlists"), f"{out}/t", f"{out}/ck",
                                max_files_per_trigger=1)
    assert rows_of_spark(job.scores()) == rows_of_spark(allocation.engagement_scores(spark, without_ended_rows(root)))


def test_a_sweep_may_arrive_after_claims_that_it_turns_away(spark):
    """Funding of 40, claims of 30 and 30 and a sweep between them, which only the second run delivers."""
    entries = [(0, A, 30), (1, B, 30)]
    tree = models.layers([models.leaf(*e) for e in entries])

    def claim(i, account, amount):
        path = models.proof(tree, models.leaf(i, account, amount))
        return "0x2e7ba6ef" + word(i) + "0" * 24 + account[2:] + word(amount) + word(128) + word(len(path)) + "".join(p.hex() for p in path)

    calls = [(600, claim(*entries[0])), (620, claim(*entries[1])), (610, WITHDRAW)]
    txs = [(f"0x{i}", 1, block, 0, A, DISTRIBUTOR, data) for i, (block, data) in enumerate(calls)]
    campaigns = table(spark, [(1, DISTRIBUTOR, "0x" + "70" * 20, 0, 500, SWEEP_TO, Decimal(40))], name="campaigns")
    ents = table(spark, [(1, i, a, Decimal(m)) for i, a, m in entries], name="entitlements")
    src, out = tempfile.mkdtemp(prefix="sweep-src-"), tempfile.mkdtemp(prefix="sweep-out-")

    def deliver(rows):
        spark.createDataFrame(rows, schemas.CLAIM_TXS).coalesce(1).write.mode("append").parquet(src)
        return run_claim_audit_stream(spark, src, campaigns, ents, f"{out}/t", f"{out}/ck")

    with pytest.raises(Exception, match="exceed the funding"):
        deliver(txs[:2]).outcome_table().collect()
    job = deliver(txs[2:])
    assert {r.tx_hash: (r.outcome, int(r.moved)) for r in job.outcome_table().collect()} == {
        "0x0": ("accepted", 30), "0x1": ("insufficient_funds", 0), "0x2": ("swept", 10)}
    assert [int(r.remaining) for r in job.balance_table().collect()] == [0]


def test_stream_jobs_read_tables_stored_as_folders_of_parts(spark, data_root):
    root = f"{data_root}/sf0.001"
    parts = tempfile.mkdtemp(prefix="parts-")
    for name in (*schemas.ACTIVITY_TABLES, "campaigns", "entitlements", "claim_txs"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    for job, batch in ((streams.claim_audit_stream, audit.claim_audit),
                       (streams.campaign_balance_stream, audit.campaign_reconciliation),
                       (streams.stream_track_play_counts, streams.stream_track_play_counts),
                       (streams.stream_engagement_scores, lambda s, r: allocation.engagement_scores(s, without_ended_rows(r)))):
        got = rows_of_spark(job(spark, parts))
        assert got and got == rows_of_spark(batch(spark, root))


def test_quarantine_survives_a_failure_before_the_calls_were_stored(spark, data_root, monkeypatch):
    root = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="claim-out-")
    job = ClaimAuditStream(spark, read_table(spark, root, "campaigns"), read_table(spark, root, "entitlements"), out)
    batch, store = read_table(spark, root, "claim_txs"), job.store

    def fail(name, rows, batch_id):
        if name == "calls":
            raise OSError("made-up failure")
        store(name, rows, batch_id)

    monkeypatch.setattr(job, "store", fail)
    with pytest.raises(OSError):
        job.handle(batch, 0)
    monkeypatch.setattr(job, "store", store)
    job.handle(batch, 0)
    assert job.read("quarantine").count() == quarantine(decode_calls(batch, keep_input=True)).count() > 0

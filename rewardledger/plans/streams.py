"""Streaming jobs run to completion over the tables available now (``availableNow`` trigger).

Each call uses a fresh output and checkpoint folder under the session's checkpoint folder; the
job classes in ``rewardledger.streaming`` resume from an existing checkpoint when given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardledger.session import work_dir
from rewardledger.sources.tables import read_table
from rewardledger.streaming.claims import run_claim_audit_stream
from rewardledger.streaming.engagement import run_engagement_stream
from rewardledger.streaming.plays import run_play_counts
from rewardledger.streaming.sessions import run_listening_sessions


def _files(root: str, name: str) -> str:
    """A pattern for one table, stored as a file or as a folder of parts: as a plain path, a stream
    accepts folders only."""
    return f"{root.rstrip('/')}/{name}[.]parquet"


def _claim_job(spark: SparkSession, root: str):
    out = work_dir(spark, "claim-stream")
    return run_claim_audit_stream(spark, _files(root, "claim_txs"), read_table(spark, root, "campaigns"),
                                  read_table(spark, root, "entitlements"), f"{out}/tables", f"{out}/checkpoint")


def claim_audit_stream(spark: SparkSession, root: str) -> DataFrame:
    return _claim_job(spark, root).outcome_table()


def campaign_balance_stream(spark: SparkSession, root: str) -> DataFrame:
    return _claim_job(spark, root).balance_table()


def stream_track_play_counts(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "play-count-stream")
    return run_play_counts(spark, _files(root, "plays"), f"{out}/table", f"{out}/checkpoint").result()


def stream_engagement_scores(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "engagement-stream")
    job = run_engagement_stream(spark, root, read_table(spark, root, "users"), read_table(spark, root, "tracks"),
                                read_table(spark, root, "playlists"), f"{out}/table", f"{out}/checkpoint")
    return job.scores()


def listening_sessions(spark: SparkSession, root: str, pause: str = "30 minutes") -> DataFrame:
    """Each user's plays grouped into sessions, to spot listening that no person would do."""
    out = work_dir(spark, "session-stream")
    return run_listening_sessions(spark, _files(root, "plays"), f"{out}/table", f"{out}/checkpoint", pause).sessions()

import random
from collections import defaultdict

from pyspark.sql import functions as F

from rewardledger.llm import sharding
from tests.llm.rows import ODD_TEXTS, documents, empty_documents


def jump(key: int, shards: int) -> int:
    """The published algorithm with ordinary unbounded integers."""
    shard, at = -1, 0
    while at < shards:
        shard = at
        key = (key * sharding.MULTIPLIER + 1) % 2**64
        at = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


def test_hash_equals_the_published_algorithm(spark):
    rng = random.Random(1)
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *(rng.randint(-(2**63), 2**63 - 1) for _ in range(500))]
    df = spark.createDataFrame([(k,) for k in keys], "key long")
    for shards in (1, 2, 8, 9, 100):
        for row in df.select("key", sharding.jump_hash(F.col("key"), shards).alias("shard")).collect():
            assert row.shard == jump(row.key % 2**64, shards)


def test_a_new_shard_takes_its_share_and_nothing_else_moves(spark):
    ids = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    rows = sharding.assign_shards(ids, 8).collect()
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {8}
    assert abs(len(moved) / 20_000 - 1 / 9) < 0.01
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(len(s) - 2500) < 250 for s in slots.values())


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = sharding.assign_shards(docs, 3).collect()
    assert len(rows) == 3 * len(ODD_TEXTS)
    assert all(r.size == len((ODD_TEXTS[r.doc_id] or "").encode()) + 1 for r in rows if r.doc_id is not None)
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(empty_documents(spark), 3).count() == 0

"""Exact duplicates through an extendible-hash index on shared storage.

Texts are keyed by a 64-bit hash. A directory maps key prefixes to buckets: while a bucket would hold
more texts than allowed, the directory doubles and the bucket splits. Each bucket is one file range of
the index, written by the task that owns it. Different texts with the same key form a chain in their
bucket; they are told apart by their bytes, since grouping compares whole texts, never hashes alone.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardledger.llm.names import spare_name
from rewardledger.session import materialize

#: Distinct texts that a bucket may hold before it splits.
BUCKET_TEXTS = 1_000_000
#: The directory has at most 2^16 entries, which bounds what the driver sees of the keys.
MAX_DEPTH = 16

BLANKS = "[\\x20\\x09-\\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII blanks replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def build_directory(cells: dict[int, int], limit: int, max_depth: int) -> list[tuple[int, int]]:
    """Split buckets until none holds over ``limit`` texts: ``(prefix, depth)`` of every bucket.

    ``cells`` counts texts by the first ``max_depth`` bits of their key, at which splitting ends.
    """
    buckets, open_prefixes = [], [0]
    for depth in range(max_depth + 1):
        sizes: Counter = Counter()
        for cell, texts in cells.items():
            sizes[cell >> (max_depth - depth)] += texts
        overfull = {p for p in open_prefixes if sizes[p] > limit and depth < max_depth}
        buckets += [(p, depth) for p in open_prefixes if p not in overfull]
        open_prefixes = [2 * p + bit for p in sorted(overfull) for bit in (0, 1)]
        if not open_prefixes:
            break
    return sorted(buckets, key=lambda b: b[0] << (max_depth - b[1]))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, key, text_sha256)`` of every row: the key finds the bucket, the digest the place in its chain."""
    text = normalised(F.col(text_col))
    return (docs.select(F.col(id_col).alias("id"), text.alias("text"))
            .select("id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256")))


def bucket_owners(keys: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """The directory as ``(cell, bucket)``: which bucket holds the keys that begin with each prefix.
    It has at most 2^16 rows, whatever the number of keys."""
    cells = {r["cell"]: r["count"] for r in keys.select("key").distinct().groupBy(_cell().alias("cell")).count().collect()}
    directory = build_directory(cells, bucket_texts, MAX_DEPTH)
    first_cells = [prefix << (MAX_DEPTH - depth) for prefix, depth in directory]
    # An Arrow table, unlike a list of rows, needs no Python workers of its own.
    starts = keys.sparkSession.createDataFrame(pa.table({
        "bucket": pa.array(range(len(first_cells)), pa.int32()), "first": pa.array(first_cells, pa.int32()),
        "until": pa.array([*first_cells[1:], 1 << MAX_DEPTH], pa.int32())}))
    return starts.select("bucket", F.explode(F.sequence("first", F.col("until") - 1)).alias("cell"))


def _cell() -> Column:
    return F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int")


def duplicate_index(docs: DataFrame, owners: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: ``(bucket, key, chain, text_sha256, keep_id, group_size)``.

    A text goes to the bucket that owns its key. Inside the bucket, texts with the same key are compared
    byte by byte: equal ones are one entry, different ones form a chain, numbered from 0. Copies are merged
    before the shuffle, so a text with any number of copies sends one row per task. ``keep_id`` is the
    smallest id of an entry's rows (NULL only if all their ids are).
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text")).withColumn("key", F.xxhash64("text"))
    entries = (texts.withColumn("cell", _cell()).join(F.broadcast(owners), "cell")
               .groupBy("bucket", "key", "text").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256")) - 1
    return entries.withColumn("chain", chain).select("bucket", "key", "chain", "text_sha256", "keep_id", "group_size")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row.

    Rows whose texts are equal after blank runs become one space form a group; the row with the
    smallest id stays. Rows repeated with the same id and text are one document and stay together.
    NULL texts count as empty; a row without an id stays only if no row of its group has one.
    """
    rows = materialize(fingerprints(docs, id_col, text_col), "fingerprints")
    owners = materialize(bucket_owners(rows, bucket_texts), "directory")
    index = materialize(duplicate_index(docs, owners, id_col, text_col), "duplicate-index")
    # Each row goes to the bucket of its key and along the chain to the entry with its text.
    found = (rows.withColumn("cell", _cell()).join(F.broadcast(owners), "cell").join(index, ["bucket", "key", "text_sha256"]))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that repeat an earlier text, columns unchanged.

    Rows repeated with the same id are reduced to one. A row without an id stays if no row with an id has
    its text; of several such rows with equal texts, one stays.
    """
    other, digest = spare_name(docs, "dropped"), spare_name(docs, "digest")
    copies = materialize(find_copies(docs.select(id_col, text_col), id_col, text_col), "copies")
    dropped = copies.where(~F.col("kept") & F.col(id_col).isNotNull()).select(F.col(id_col).alias(other))
    named = (docs.where(F.col(id_col).isNotNull()).join(dropped, F.col(id_col) == F.col(other), "left_anti")
             .dropDuplicates([id_col]))
    covered = copies.where(F.col(id_col).isNull() & ~F.col("kept")).select(F.col("text_sha256").alias(other)).distinct()
    unnamed = (docs.where(F.col(id_col).isNull()).withColumn(digest, F.sha2(normalised(F.col(text_col)), 256))
               .join(covered, F.col(digest) == F.col(other), "left_anti").dropDuplicates([digest]).drop(digest))
    return named.unionByName(unnamed)

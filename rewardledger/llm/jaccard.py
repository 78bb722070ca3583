"""Similarity join on word n-grams: MinHash banding finds candidates, full n-gram sets decide.

1. Every text gets a MinHash signature, cut into bands. Texts with the same n-gram set form a class,
   and only one member of a class goes on, so copies cost nothing.
2. Classes that share a band are candidates. They are linked through the smallest member of the band,
   which needs one edge per member, and fall into components.
3. Each component's texts are gathered once and compared on their full n-gram sets. A component above
   a fixed size is cut into parts, and each pair of parts is a task of its own; a pair of texts is
   never written out as a row, only each text's number of links and one edge towards its group.
"""

from __future__ import annotations

from math import ceil, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.llm.names import spare_name
from rewardledger.llm.text_hash import Words, mix, slices
from rewardledger.llm.workers import prepare_workers
from rewardledger.operators.components import connected_components
from rewardledger.session import materialize

NGRAM = 5
THRESHOLD = 0.8
#: Share of pairs exactly at the threshold that the bands should bring together.
RECALL = 0.999
MAX_HASHES = 64
#: Characters of text that a part of a component may hold before the component is cut further.
PART_CHARS = 4_000_000


def choose_bands(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """``(bands, rows)``: the most rows per band, hence the fewest false candidates, that reach the
    recall within ``max_hashes`` hash functions."""
    for rows in range(min(max_hashes, 30), 0, -1):
        bands = ceil(log1p(-recall) / log1p(-min(threshold, 1 - 1e-12)**rows))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("the recall needs more hash functions")


def band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One row of band hashes per non-empty n-gram set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros((len(sets), bands), dtype=np.uint64)
    for i, factor in enumerate(factors):
        values = flat * factor
        band = i // rows
        out[:, band] = mix(out[:, band] ^ np.minimum.reduceat(values ^ (values >> np.uint64(31)), starts))
    return out


def _signatures(bands: int, rows: int, ngram: int):
    kind = pa.struct([("size", pa.int32()), ("set_key", pa.int64()), ("bands", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<size: int, set_key: bigint, bands: array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        out = []
        for _, run in slices(texts.to_pylist()):
            sets = Words(run).shingles(ngram)
            full = [s for s in sets if len(s)]
            signed = iter(band_hashes(full, bands, rows).view(np.int64).tolist() if full else ())
            out += [{"size": len(s), "set_key": int(mix(s).sum().view(np.int64)), "bands": next(signed)} if len(s)
                    else {"size": 0, "set_key": 0, "bands": []} for s in sets]
        return pa.array(out, kind)

    return sign


def compare_sets(sets: list[np.ndarray], bands: np.ndarray, left: np.ndarray, right: np.ndarray,
                 threshold: float) -> list[tuple[int, int]]:
    """Pairs ``(i, j)`` of ``left`` x ``right``, i before j, that share a band and whose n-gram sets
    have at least the given Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(ids.max(initial=0) + 1, dtype=bool)
    pairs = []
    for i in left:
        others = right[right > i]
        near = np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i])
        others = others[near]
        others = others[(bands[others] == bands[i]).any(axis=1)]
        if not len(others):
            continue
        mark[ids[starts[i]:starts[i + 1]]] = True
        common = np.array([np.count_nonzero(mark[ids[starts[j]:starts[j + 1]]]) for j in others])
        mark[ids[starts[i]:starts[i + 1]]] = False
        similar = common >= threshold * (sizes[others] + sizes[i] - common) - 1e-9
        pairs += [(i, j) for j in others[similar]]
    return pairs


def _verifier(ngram: int, threshold: float):
    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by("rep")
        reps, parts = table["rep"].to_numpy(), table["part"].to_numpy()
        copies = table["copies"].to_numpy()
        bands = np.array(table["bands"].to_pylist(), dtype=np.int64)
        sets = [s for _, run in slices(table["text"].to_pylist()) for s in Words(run).shingles(ngram)]
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        links, root = np.zeros(len(reps), dtype=np.int64), np.arange(len(reps))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        first, second = np.flatnonzero(parts == low), np.flatnonzero(parts == high)
        for left, right in ((first, second),) if low == high else ((first, second), (second, first)):
            for i, j in compare_sets(sets, bands, left, right, threshold):
                links[i] += copies[j]
                links[j] += copies[i]
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
        return pa.table({"rep": reps, "links": links, "hub": reps[[find(i) for i in range(len(reps))]]})

    return verify


def similarity_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                    ngram: int = NGRAM, recall: float = RECALL, part_chars: int = PART_CHARS) -> DataFrame:
    """``(id, class_id, group_id, n_links)`` for every row, ids being 64-bit integers.

    ``class_id`` is the smallest id with the same n-gram set, ``n_links`` counts the other rows whose
    similarity reaches the threshold (copies included), and ``group_id`` is the smallest id that a
    chain of links reaches. Case and punctuation don't count. A text without words, NULL or empty, is
    like no other: its class and group are its own id. Ids should be unique; rows without an id are
    counted as copies but never stand for a class.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    bands, rows = choose_bands(threshold, recall)
    signed = materialize(docs.select(F.col(id_col).cast("long").alias("id"), _signatures(bands, rows, ngram)(text_col).alias("s"))
                         .select("id", "s.*"), "signatures")
    classes = materialize(signed.where("size > 0").groupBy("set_key", "size")
                          .agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")), "classes")
    named = classes.where("rep IS NOT NULL")
    banded = named.select("rep", F.posexplode("bands").alias("band", "hash"))
    shared = (banded.groupBy("band", "hash").agg(F.min("rep").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("band", "hash", "hub"))
    candidates = connected_components(banded.join(shared, ["band", "hash"]).where("rep <> hub").select("rep", "hub"), "rep", "hub")
    member = candidates.union(candidates.select("root", "root").distinct()).toDF("rep", "root")

    texts = docs.select(F.col(id_col).cast("long").alias("rep"), F.col(text_col).alias("text"))
    gathered = member.join(named.select("rep", "copies", "bands", "size"), "rep")
    cuts = gathered.groupBy("root").agg(F.ceil(F.sum("size") * 6 / part_chars).cast("int").alias("parts"))
    placed = (gathered.join(cuts, "root").withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int"))
              .join(texts, "rep").dropDuplicates(["rep"])
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    units = placed.select("root", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                          "rep", "part", "copies", "bands", "text")
    checked = materialize(units.groupBy("root", "low", "high")
                          .applyInArrow(_verifier(ngram, threshold), "rep long, links long, hub long"), "links")
    links = checked.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(checked.where("rep <> hub"), "rep", "hub")
    found = (named.select("set_key", "size", "rep", "copies").join(links, "rep", "left")
             .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
             .select("set_key", "size", "rep", F.coalesce("root", "rep").alias("group_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (signed.join(found, ["set_key", "size"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("rep", "id").alias("class_id"),
                    F.coalesce("group_id", "id").alias("group_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one row of each similarity group, the one with the smallest id; columns unchanged.
    Rows without an id stay."""
    dropped = similarity_join(docs, id_col, text_col, **settings).where(F.col(id_col) != F.col("group_id"))
    other = spare_name(docs, "dropped")
    return docs.join(dropped.select(F.col(id_col).alias(other)), F.col(id_col) == F.col(other), "left_anti")

"""Nearest neighbours by cosine through collision counting on single projections.

Every vector is projected on many random lines, and each line keeps its rows in sorted order. A query
looks at a window around its own place on every line. A vector inside the window collides with the
query there, and one that collides on enough lines is compared exactly. If the answers found so far lie
farther away than the windows reach, all windows grow and collisions are counted again; one set of sorted
arrays serves every radius.

The rows are dealt into blocks with an index each, and the queries into groups; a task searches one
block for one group, and the best answers of all blocks are merged. Nothing is fitted to the data.
"""

from __future__ import annotations

from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardledger.llm.workers import prepare_workers
from rewardledger.session import materialize

LINES = 64
#: Half a window, in radii. Wide windows tell near from far best, as the lines are independent.
REACH = 1.0
#: Share of the vectors exactly at the radius that may collide too rarely to be compared.
MISSED = 0.05
FIRST_RADIUS = 0.2
#: Rows of a block at most, and rows that are worth a task of their own.
BLOCK_ROWS, TASK_ROWS = 50_000, 8_192
GROUP_QUERIES = 2_048
#: Rounding of single-precision products, beyond which two scores are certainly in order.
SLACK = 1e-5


@lru_cache(maxsize=4)
def lines_for(dim: int, count: int = LINES) -> tuple[np.ndarray, int]:
    """Random lines in sets at right angles, scaled so that a difference of length 1 has a projection of
    mean square 1, and the collisions that all but ``MISSED`` of the vectors at the radius reach."""
    rng = np.random.default_rng(dim)
    width = min(dim, count)
    sets = [np.linalg.qr(rng.standard_normal((dim, width)))[0] for _ in range(ceil(count / width))]
    lines = np.concatenate(sets, axis=1)[:, :count] * np.sqrt(dim)
    differences = rng.standard_normal((4000, dim))
    differences /= np.linalg.norm(differences, axis=1, keepdims=True)
    collisions = np.sort((np.abs(differences @ lines) <= REACH).sum(axis=1))
    return lines, max(1, int(collisions[int(MISSED * len(collisions))]))


def scaled(rows: np.ndarray) -> np.ndarray:
    """Rows times a power of two each, which changes no cosine and keeps squares from overflowing."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def cosines(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosines in double precision, the same for equal rows wherever they stand."""
    return (rows * query).sum(axis=1) / (np.sqrt((rows * rows).sum(axis=1)) * np.sqrt((query * query).sum()))


class LineIndex:
    """The rows of one block in sorted order on every line."""

    def __init__(self, rows: np.ndarray):
        self.rows = scaled(rows)
        self.unit = self.rows / np.linalg.norm(self.rows, axis=1, keepdims=True)
        self.lines, self.enough = lines_for(rows.shape[1])
        # Lines lie end to end in one sorted array, so that one search finds all windows of a query.
        self.shift = 4 * np.sqrt(rows.shape[1]) * np.arange(self.lines.shape[1])
        projected = (self.unit @ self.lines + self.shift).T
        order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, order, axis=1).ravel()
        self.ranks = np.empty(order.shape, dtype=np.uint16 if len(rows) < 1 << 16 else np.uint32)
        np.put_along_axis(self.ranks, order, np.arange(len(rows), dtype=self.ranks.dtype)[None, :], axis=1)
        self.first = len(rows) * np.arange(self.lines.shape[1])
        self.unit = self.unit.astype(np.float32)

    def colliding(self, centre: np.ndarray, radius: float) -> np.ndarray:
        """Rows inside the query's window on enough lines. Nothing on the sphere is farther away than 2."""
        if radius >= 2:
            return np.arange(len(self.rows))
        low, high = (np.clip(np.searchsorted(self.sorted, centre + side * REACH * radius) - self.first, 0, len(self.rows)).astype(self.ranks.dtype)
                     for side in (-1, 1))
        # Unsigned numbers wrap, so ranks below the window come out above its width.
        inside = self.ranks - low[:, None] < (high - low)[:, None]
        return np.flatnonzero(inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= self.enough)


def search(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[list, int]:
    """``(place of query, places of rows, cosines)`` with each query's best ``k`` rows of another id, ties
    at the end included, and the number of comparisons."""
    index, queries = LineIndex(rows), scaled(queries)
    unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    centres, unit = unit @ index.lines + index.shift, unit.astype(np.float32)
    found, compared = [], 0
    for q, own in enumerate(query_ids):
        radius = FIRST_RADIUS
        while True:
            near = index.colliding(centres[q], radius)
            near = near[ids[near] != own]
            scores = index.unit[near] @ unit[q]
            compared += len(near)
            last = np.partition(scores, -k)[-k] if len(near) > k else scores.min(initial=1)
            if radius >= 2:
                break
            if len(near) < k:
                radius *= 2
                continue
            farthest = np.sqrt(max(0, 2 - 2 * float(last)))
            if farthest <= radius:
                break
            # The answers lie within this distance, so the next windows reach far enough.
            radius = farthest * 1.001 + 0.001
        near = near[scores >= last - SLACK]
        found.append((q, near, cosines(queries[q], index.rows[near])))
    return found, compared


def _matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def _searcher(k: int):
    kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(rows) or not len(queries):
            return kind.empty_table()
        dim = rows["dim"][0].as_py()
        ids, query_ids = rows["id"].to_numpy(), queries["id"].to_numpy()
        out = []
        for q, best, scores in search(_matrix(rows["vector"], dim), ids, _matrix(queries["vector"], dim), query_ids, k)[0]:
            first = np.lexsort((ids[best], -scores))[:k]
            out.append((np.full(len(first), query_ids[q]), ids[best[first]], scores[first]))
        return pa.table([np.concatenate(c) for c in zip(*out)], schema=kind)

    return run


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL or zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` nearest to each row of ``queries``.

    Both tables have a 64-bit id and an array of numbers. Score is the cosine in double precision; the
    nearest comes first, and ties go to the smaller id. A row with the query's id is not among its
    answers, and with fewer other rows than ``k`` all of them are. Rows without an id or a direction take
    no part, and vectors of different lengths are never compared. Of several rows with one id, the one
    with the smallest vector counts. The search may miss a neighbour; its recall is above 0.9.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)

    def clean(table: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return (table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
                .where(F.col("id").isNotNull() & usable(F.col("vector")))
                .groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dim", F.size("vector")))

    rows, asked = materialize(clean(vectors), "vectors"), materialize(clean(queries), "query-vectors")
    n = rows.count()
    blocks = max(1, ceil(n / BLOCK_ROWS), min(spark.sparkContext.defaultParallelism, ceil(n / TASK_ROWS)))
    groups = max(1, ceil(asked.count() / GROUP_QUERIES))
    own = F.xxhash64("id", F.lit(1))
    dealt = (rows.withColumn("block", F.pmod(own, F.lit(blocks)).cast("int"))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    spread = (asked.withColumn("group", F.pmod(own, F.lit(groups)).cast("int"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    # A fixed number of partitions: the tasks have few bytes but much to compute.
    tasks, keys = 2 * blocks * groups, ["dim", "block", "group"]
    found = (dealt.repartition(tasks, *keys).groupBy(*keys).cogroup(spread.repartition(tasks, *keys).groupBy(*keys))
             .applyInArrow(_searcher(k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

import math

import numpy as np
import pytest

from rewardledger.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int, score string"    # working names as extra columns


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 7, "x") for i, v in rows], SCHEMA)


def brute_force(rows, queries, k):
    """Every query against every usable row of the same length."""
    def direction(v):
        return v is not None and len(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)
    out = {}
    for q, a in queries:
        if q is None or not direction(a):
            continue
        a = np.array(a, dtype=np.float32).astype(np.float64)
        scores = []
        for i, b in rows:
            if i is not None and i != q and direction(b) and len(b) == len(a):
                b = np.array(b, dtype=np.float32).astype(np.float64)
                scores.append((-float((a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum()))), i))
        if scores:
            out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def answers(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TASK_ROWS", 500)
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", 40)
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(48)
    # Noise without structure, and one large group of near copies.
    vectors = [*rng.standard_normal((1500, 48)), *(centre + 0.05 * rng.standard_normal((700, 48)))]
    rows = list(enumerate(vectors))
    want = brute_force(rows, rows[::25], 5)
    got = answers(neighbours.nearest(table(spark, rows), table(spark, rows[::25]), 5))
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 5 * len(want)
    exact = {(q, i): s for q in want for i, s in want[q]}
    assert all(s == pytest.approx(exact[q, i], abs=1e-15) for q in got for i, s in got[q] if (q, i) in exact)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1, 0]), (1, [2, 0]), (2, [0.5, 0]), (3, [0, 1]), (4, None), (5, []), (6, [0, 0]), (7, [1, None]), (8, [nan, 1]),
            (9, [inf, 1]), (10, [1, 0, 0]), (None, [1, 0]), (11, [-1, 0]), (12, [3e38, 3e38]), (3, [0, 1])]
    got = answers(neighbours.nearest(table(spark, rows), table(spark, rows), 3))
    want = brute_force(dict(rows).items(), dict(rows).items(), 3)
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i, _ in found] for q, found in want.items()}
    assert got[0][:2] == [(1, 1.0), (2, 1.0)]    # equal directions tie, the smaller id first
    assert 10 not in got                          # no other vector has its length


def test_few_and_no_rows(spark):
    one = table(spark, [(1, [1, 2])])
    assert neighbours.nearest(one, one, 5).count() == 0
    none = one.limit(0)
    assert neighbours.nearest(none, none, 5).count() == neighbours.nearest(none, one, 5).count() == neighbours.nearest(one, none, 5).count() == 0


def test_copies_beyond_the_number_asked_for(spark):
    rows = [(i, [3, 4, 5]) for i in range(200)] + [(900, [5, 4, 3])]
    got = answers(neighbours.nearest(table(spark, rows), table(spark, rows[-1:]), 5))
    assert [i for i, _ in got[900]] == [0, 1, 2, 3, 4]

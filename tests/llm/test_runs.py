import random

import numpy as np
import pytest

from rewardledger.llm import jobs, runs
from tests.llm.rows import ODD_TEXTS, documents, empty_documents


def brute_force(words, min_exponent, min_length):
    """Every stretch in which words equal those one period later, for every period; the shortest counts."""
    n, found = len(words), {}
    for period in range(1, n // min_exponent + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_length, min_exponent * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("limits", [(4, 6), (3, 1), (2, 2), (5, 20)])
def test_every_run_is_caught(limits):
    rng = random.Random(5)
    for _ in range(1500):
        n, letters = rng.randint(0, 70), rng.randint(1, 4)
        words = [rng.randrange(letters) for _ in range(n)]
        if n and rng.random() < 0.6:
            start = rng.randrange(n)
            period = rng.randint(1, max(1, (n - start) // 2))
            words = [words[start + (i - start) % period] if i >= start else w for i, w in enumerate(words)]
        assert runs.catch_runs(np.array(words, dtype=np.int64), *limits) == brute_force(words, *limits)


def test_long_texts_with_short_and_long_periods():
    flat = np.zeros(200_000, dtype=np.int64)
    assert runs.catch_runs(flat, 4, 6) == [(0, 200_000, 1)]
    two = flat.copy()
    two[90_000] = 1
    assert runs.catch_runs(two, 4, 6) == [(0, 90_000, 1), (90_001, 109_999, 1)]
    assert runs.catch_runs(np.arange(200_000) % 30_011, 4, 6) == [(0, 200_000, 30_011)]


def test_documents(spark):
    texts = [*ODD_TEXTS, "so a b\ta  b\na b a b end", "x x x x x", "x\xa0x " * 7]
    rows = runs.find_runs(documents(spark, texts)).collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row, text in zip(rows, texts):
        words = (text or "").encode().split()
        names = {w: i for i, w in enumerate(dict.fromkeys(words))}
        want = brute_force([names[w] for w in words[:2000]], 4, 6) if len(words) <= 2000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row.runs] == want
        gone = {i for s, length, p in want for i in range(s + p, s + length)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert row.n_words == len(words)
    assert rows[-3].collapsed == "so a b end"
    assert rows[-2].runs == []
    assert runs.find_runs(empty_documents(spark)).count() == 0


def test_report_names_the_longest_run(spark):
    rows = jobs.repetition_report(documents(spark, ["a a a a a a - b c b c b c b c", "a a a a a a a a - b c b c b c b c", None])).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [
        (2, 7, 8, 2, 4000), (2, 0, 8, 1, 8000), (0, None, None, None, None)]
    assert all(r.runs_sha256 and r.collapsed_sha256 for r in rows)

import random
import re
from collections import Counter, defaultdict

import numpy as np

from rewardledger.llm import divergence
from tests.llm.rows import ODD_TEXTS, documents, empty_documents


def brute_force(rows, min_docs, top):
    """The definition term by term, in unbounded integers."""
    texts = defaultdict(list)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        texts[lang or "", source or ""].append(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered))
    out = set()
    for lang in {lang for lang, _ in texts}:
        own = {s: t for (lg, s), t in texts.items() if lg == lang}
        seen = Counter(w for t in own.values() for terms in t for w in set(terms))
        kept = sorted(w for w, n in seen.items() if n >= min_docs)
        counts = {s: Counter(w for terms in t for w in terms) for s, t in own.items()}
        everything = sum(counts.values(), Counter())

        def share(c):
            total = sum(c[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 1_000_000_000 * (c[w] + 2) // total for w in kept}

        p, q = {s: share(c) for s, c in counts.items()}, share(everything)
        f = lambda a, b: (a - b) * (a - b) // (a + b)
        for s in own:
            pairs = [(-sum(f(p[s][w], p[o][w]) for w in kept), o.encode()) for o in own if o != s]
            terms = [(-f(p[s][w], q[w]), w.encode()) for w in kept if counts[s][w] and p[s][w] > q[w]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(ranked)}
    return out


def test_equals_the_definition(spark, monkeypatch):
    monkeypatch.setattr(divergence, "MAX_COUNTS", 50)      # many partial counts
    monkeypatch.setattr(divergence, "PART_VALUES", 60)     # many parts of the vocabulary
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("Ab", "é", "zu", "ß") for b in ("", "ra", "X", "-", "9")]
    rows = [(" ".join(rng.choice(words) for _ in range(rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "", None, "ü"]))
            for _ in range(250)]
    rows += [(t, "odd", "s") for t in ODD_TEXTS] + [("alone " * 3, "xx", "only"), (None, "en", "silent")]
    rows += rows[:40]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int")
    got = [tuple(r) for r in divergence.compare_sources(docs).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, 10, 10)


def test_no_vocabulary_and_no_rows(spark):
    docs = documents(spark, ["a b", "c"]).selectExpr("text", "lang", "CAST(doc_id AS STRING) AS source")
    assert {tuple(r) for r in divergence.compare_sources(docs).collect()} == {("en", "0", "pair", "1", 0, 1), ("en", "1", "pair", "0", 0, 1)}
    assert divergence.compare_sources(empty_documents(spark)).count() == 0


def test_shares_stay_exact_for_large_counts():
    total = 80_000_000_000_001
    counts = np.array([0, 1, 7_654_321_987, total - 2])
    assert divergence.shares(counts, total).tolist() == [1 + 1_000_000_000 * (int(c) + 2) // total for c in counts]


def test_runs_of_equal_values_give_the_same_sum():
    rng = np.random.default_rng(3)
    weights = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 500))])
    p, q = (np.repeat(rng.integers(1, 50, 100), rng.multinomial(500, np.full(100, 0.01))) for _ in range(2))
    want = int(((p - q) ** 2 // (p + q) * np.diff(weights)).sum())
    assert divergence.run_difference(divergence.run_length(p), divergence.run_length(q), weights) == want

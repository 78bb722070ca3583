import random
import re

from pyspark.sql import functions as F

from rewardledger.llm import jaccard
from rewardledger.operators import components
from tests.llm.rows import ODD_TEXTS, documents, empty_documents


def word_sets(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[A-Za-z0-9\x80-\U0010ffff]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return sets


def expected(texts):
    """Links and groups by comparing every pair."""
    sets = word_sets(texts)
    links, root = [0] * len(texts), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return links, root


def near_texts(rng, groups=6, size=12):
    texts = []
    for _ in range(groups):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.randint(60, 120))]
        for _ in range(size):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(500)}"
            texts.append(" ".join(words))
    return texts


def test_links_equal_a_comparison_of_all_pairs(spark):
    texts = [*ODD_TEXTS, *near_texts(random.Random(3)), "One, two; three four five six!", "one two three four five six"]
    links, root = expected(texts)
    for part_chars in (jaccard.PART_CHARS, 1500):    # the second cuts every group into several parts
        rows = {r.doc_id: r for r in jaccard.similarity_join(documents(spark, texts), part_chars=part_chars).collect()}
        assert [rows[i].n_links for i in range(len(texts))] == links
        assert [rows[i].group_id for i in range(len(texts))] == root


def test_one_of_each_group_stays(spark):
    texts = near_texts(random.Random(5), groups=3)
    docs = documents(spark, texts)
    kept = jaccard.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected(texts)[1])


def test_rows_without_ids_and_repeated_rows(spark):
    docs = documents(spark, ["some words that are long enough to compare"] * 3 + [None])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    rows = jaccard.similarity_join(docs.union(docs)).collect()
    assert len(rows) == 8
    assert {r.n_links for r in rows if r.doc_id != 3} == {5}
    assert jaccard.drop_near_copies(docs).count() == 3


def test_empty_table(spark):
    assert jaccard.similarity_join(empty_documents(spark)).count() == 0


def test_bands_reach_the_recall():
    for threshold in (0.5, 0.8, 0.95):
        bands, rows = jaccard.choose_bands(threshold, 0.99)
        assert bands * rows <= jaccard.MAX_HASHES
        assert 1 - (1 - threshold**rows) ** bands >= 0.99


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 55), (70, 70)]
    rows = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.root for r in rows} == {**{i: 1 for i in range(2, 41)}, 55: 50, 60: 50}

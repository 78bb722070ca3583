import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from rewardledger.llm import exact_dedup
from tests.llm.rows import ODD_TEXTS, documents, empty_documents


def groups_of(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(i)
    return groups


def test_copies_equal_a_plain_grouping(spark):
    texts = [*ODD_TEXTS, *["many copies\nof this"] * 40, "many copies of this", " a b c", "a\xa0b c"]
    rows = {r.doc_id: r for r in exact_dedup.find_copies(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for text, ids in groups_of(texts).items():
        for i in ids:
            r = rows[i]
            assert (r.keep_id, r.group_size, r.kept) == (ids[0], len(ids), i == ids[0])
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_kept_documents_are_unchanged(spark):
    docs = documents(spark, ODD_TEXTS)
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(ids[0] for ids in groups_of(ODD_TEXTS).values())


def test_rows_without_an_id(spark):
    docs = documents(spark, ["a", "b", "b"]).withColumn("doc_id", F.when(F.col("doc_id") == 0, 0))
    assert sorted(r.text for r in exact_dedup.drop_copies(docs).collect()) == ["a", "b"]


def test_unnamed_copies_of_each_other_and_of_named_rows(spark):
    docs = spark.createDataFrame([(None, "a  b", 1), (None, "a b", 2), (None, "named", 3), (5, "named", 4), (5, "named", 4), (6, None, 5)],
                                 "doc_id long, text string, dropped int")
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(re.sub(" +", " ", r.text or "") for r in kept.collect()) == ["", "a b", "named"]


def test_directory_splits_only_overfull_buckets():
    cells = {0b0000: 5, 0b0001: 5, 0b1000: 3, 0b1111: 3}
    buckets = exact_dedup.build_directory(cells, 6, 4)
    assert buckets == [(0b0000, 4), (0b0001, 4), (0b001, 3), (0b01, 2), (0b1, 1)]
    assert exact_dedup.build_directory({3: 100}, 6, 2) == [(0, 1), (2, 2), (3, 2)]
    assert exact_dedup.build_directory({}, 6, 4) == [(0, 0)]


def test_small_buckets_give_the_same_groups(spark):
    docs = documents(spark, [f"text {i % 70}" for i in range(200)])
    owners = exact_dedup.bucket_owners(exact_dedup.fingerprints(docs), bucket_texts=4)
    index = exact_dedup.duplicate_index(docs, owners).collect()
    assert len({r.bucket for r in index}) > 8
    assert sorted(r.keep_id for r in index) == list(range(70))
    assert {r.chain for r in index} == {0}
    found = exact_dedup.find_copies(docs, bucket_texts=4).collect()
    assert {r.doc_id: r.keep_id for r in found} == {i: i % 70 for i in range(200)}


def test_empty_table(spark):
    assert exact_dedup.find_copies(empty_documents(spark)).count() == 0
    assert exact_dedup.drop_copies(empty_documents(spark)).count() == 0

"""The corpus operators applied to a folder of tables.

Every job is a function ``(spark, root) -> DataFrame`` over ``<root>/<table>.parquet`` that reads whole
tables and whole texts. Tokenizer files come from the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardledger.llm import (
    bpe,
    divergence,
    exact_dedup,
    jaccard,
    langid,
    line_rules,
    neighbours,
    ordinal,
    packing,
    runs,
    sharding,
    toxicity,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    coded = bpe.encode_documents(_table(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.tokenize_pieces(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return (packing.pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document: the document that stays of those with its text, and how many there are."""
    return exact_dedup.find_copies(_table(spark, root, "documents"))


def corpus_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """The shard and place of every document, and its shard once one more is added."""
    return (sharding.assign_shards(_table(spark, root, "documents"), shards)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document, and whether it stays once frequent lines are taken away."""
    return (line_rules.judge(_table(spark, root, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_chars"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that never saw the fourth that is held out."""
    docs = _table(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = langid.train(docs.where(~F.col("held_out")))
    return langid.predict(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def usefulness_ratings(labels: DataFrame) -> DataFrame:
    """Graded ratings from the two labels: 0 poor, 1 sound but toxic, 2 sound and clean."""
    rating = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    return labels.select("doc_id", rating.alias("rating"))


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected rating of every document, and whether it is probably sound (rated 1 or better)."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = ordinal.train(docs, usefulness_ratings(_table(spark, root, "labels")), "rating")
    return (ordinal.grade(docs, model, wanted=1).withColumn("kept", F.col("tail_probability") >= 0.5)
            .select("doc_id", "expected_grade", "tail_probability", "kept"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its class, its group of near copies, and how many documents it resembles."""
    return jaccard.similarity_join(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the fifth that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train(docs, _table(spark, root, "labels").where(~held_out))
    return (toxicity.score(docs, model).withColumn("held_out", held_out)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")).select("doc_id", "held_out", "score", "predicted"))


def nearest_vectors(spark: SparkSession, root: str, k: int = 5, every: int = 50) -> DataFrame:
    """The nearest vectors of every row whose id is a multiple of ``every``, searched among all rows."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k)


def repetition_report(docs: DataFrame) -> DataFrame:
    """For every document: its periodic runs, the longest of them, and digests of all runs and of the text
    without repetitions."""
    found = runs.find_runs(docs)
    # The longest run, then the first, then the one with the shortest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
                    F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
                    F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each source apart."""
    return divergence.compare_sources(_table(spark, root, "documents"))

"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame that is stored before the next stage
reads it. All but the last return rows of the documents table, unchanged; ``root`` is the folder of the
tables, where the stages that learn find their labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardledger.llm import exact_dedup, jaccard, jobs, ordinal, packing, toxicity
from rewardledger.llm.names import spare_name
from rewardledger.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = toxicity.train(docs, labels)
    chance = spare_name(docs, "toxicity")
    return toxicity.score(docs, model, name=chance).where(F.col(chance) < 0.5).drop(chance)


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that would probably be rated poor."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = ordinal.train(docs, jobs.usefulness_ratings(labels), "rating")
    grade, chance = spare_name(docs, "grade"), spare_name(docs, "chance")
    return ordinal.grade(docs, model, wanted=1, names=(grade, chance)).where(F.col(chance) >= 0.5).drop(grade, chance)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest id."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents linked by a word 5-gram similarity of 0.8 or more, keep the one with the smallest id."""
    return jaccard.drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, in pieces, with their places in sequences of 2048 tokens."""
    return packing.pack(packing.tokenize_pieces(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; each result is stored under the checkpoint folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

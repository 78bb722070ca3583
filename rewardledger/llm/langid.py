"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of a bounded sample inside the tasks; only one count vector per language
and task reaches the driver. The log-probability matrix has a fixed number of rows and is broadcast,
and whole batches of texts are scored by looking up and summing its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.llm.samples import labelled_sample
from rewardledger.llm.text_hash import SLICE_BYTES, slices
from rewardledger.llm.workers import prepare_workers

ORDERS = (1, 2, 3)
BITS = 16
#: Documents whose n-grams are counted.
SAMPLE = 20_000
TRAIN_TASKS = 8
UNKNOWN = "und"

_FACTOR = np.uint32(0x9E3779B1)
_PLAIN = np.full(128, 32, dtype=np.uint32)
_PLAIN[97:123] = np.arange(97, 123)


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(buckets, starts)``: for every character position the bucket of the n-gram of each order that
    ends there, and the first position of each text. ASCII characters other than letters are blanks."""
    raw = [f" {t.lower()} ".encode("utf-32-le", "replace") for t in texts]
    codes = np.frombuffer(b"".join(raw), dtype="<u4")
    codes = np.where(codes < 128, _PLAIN[np.minimum(codes, 127)], codes)
    buckets, h = [], np.zeros(len(codes), dtype=np.uint32)
    for order in range(1, max(ORDERS) + 1):
        h = (h ^ np.concatenate([np.full(min(order - 1, len(codes)), 32, np.uint32), codes[:max(0, len(codes) - order + 1)]])
             ) * _FACTOR + np.uint32(order)
        if order in ORDERS:
            buckets.append((h ^ (h >> np.uint32(15))) * _FACTOR >> np.uint32(32 - BITS))
    return np.stack(buckets), np.cumsum([0, *(len(r) // 4 for r in raw[:-1])])


def _parts(texts: list[str | None], limit: int = SLICE_BYTES) -> Iterator[tuple[list[int], list[str]]]:
    """Places and pieces of texts, about ``limit`` characters at a time. Longer texts are cut at the blank
    before a word, where the pieces' n-grams are those of the whole text but for a few at the cut."""
    for first, run in slices(texts, limit):
        if len(run[-1]) <= limit:
            yield list(range(first, first + len(run))), run
            continue
        if len(run) > 1:
            yield list(range(first, first + len(run) - 1)), run[:-1]
        text, at = run[-1], 0
        while at < len(text):
            blank = text.rfind(" ", at + 1, at + limit)
            end = len(text) if at + limit >= len(text) else blank if blank > at else at + limit
            yield [first + len(run) - 1], [text[at:end]]
            at = end


class LanguageModel:
    """Languages with their log priors and the log-probabilities of each bucket."""

    def __init__(self, counts: dict[str, np.ndarray], documents: dict[str, int]):
        self.languages = sorted(counts)
        table = np.stack([counts[x] for x in self.languages], axis=1).astype(np.float64) + 0.5
        self.log_probabilities = np.log(table / table.sum(axis=0)).astype(np.float32)
        priors = np.array([documents[x] for x in self.languages], dtype=np.float64)
        self.log_priors = np.log(priors / priors.sum())

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """Posterior probability of each language for each text."""
        total = np.zeros((len(texts), len(self.languages)))
        for owners, run in _parts(texts):
            buckets, starts = ngram_buckets(run)
            rows = sum(self.log_probabilities[b] for b in buckets)
            total[owners] += np.add.reduceat(rows, starts, axis=0, dtype=np.float64)
        # Each character counts once and not with every order, or the model would be far too sure of itself.
        total = total / len(ORDERS) + self.log_priors
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample: int = SAMPLE) -> LanguageModel:
    """Fit on at most ``sample`` of the rows that have a language and a text."""
    prepare_workers(docs.sparkSession)
    usable = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = labelled_sample(usable, usable.select(id_col, F.col(lang_col).alias("_lang")), sample, id_col, text_col)

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            langs = np.array(batch["_lang"].to_pylist(), dtype=object)
            texts = np.array(batch["text"].to_pylist(), dtype=object)
            for lang in set(langs):
                own = texts[langs == lang].tolist()
                documents[lang] = documents.get(lang, 0) + len(own)
                total = counts.setdefault(lang, np.zeros(1 << BITS, dtype=np.int64))
                for _, run in slices(own):
                    total += np.bincount(ngram_buckets(run)[0].ravel(), minlength=1 << BITS)
        yield pa.RecordBatch.from_pydict({"lang": list(counts), "documents": [documents[x] for x in counts],
                                          "counts": pa.array([c.tobytes() for c in counts.values()], pa.binary())},
                                         schema=pa.schema([("lang", pa.string()), ("documents", pa.int64()), ("counts", pa.binary())]))

    counts: dict[str, np.ndarray] = {}
    documents: dict[str, int] = {}
    for r in rows.select("_lang", "text").repartition(TRAIN_TASKS).mapInArrow(count, "lang string, documents long, counts binary").collect():
        counts[r.lang] = counts.get(r.lang, 0) + np.frombuffer(r.counts, dtype=np.int64)
        documents[r.lang] = documents.get(r.lang, 0) + r.documents
    return LanguageModel(counts, documents) if counts else LanguageModel({UNKNOWN: np.zeros(1 << BITS)}, {UNKNOWN: 1})


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    A text without letters, NULL or empty gets ``und`` with score 0.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def score(texts: pa.Array) -> pa.Array:
        known = shared.value
        if not len(texts):
            return pa.array([], pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))
        chances = known.probabilities(texts.to_pylist())
        best = chances.argmax(axis=1)
        return pa.StructArray.from_arrays([pa.array(np.array(known.languages, dtype=object)[best], pa.string()),
                                           pa.array(chances[np.arange(len(best)), best])], ["lang_pred", "score"])

    letters = F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False))
    return (docs.withColumn("_letters", letters).withColumn("_scored", score(text_col))
            .withColumn("lang_pred", F.when(F.col("_letters"), F.col("_scored.lang_pred")).otherwise(UNKNOWN))
            .withColumn("score", F.when(F.col("_letters"), F.col("_scored.score")).otherwise(0.0)).drop("_letters", "_scored"))

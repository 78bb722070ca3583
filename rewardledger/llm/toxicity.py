"""Toxicity scoring: abusive terms, misspelled ones too, weighed by the words around them.

The lexicon is learned from labelled documents and kept in a trie. A word of a text becomes a
Levenshtein automaton that accepts everything within one edit, and walking trie and automaton together
finds the terms it may stand for without comparing it with each of them. A hit between quotation marks
or next to a verb of reporting counts as quoted, unless the reader is addressed. A logistic model turns
the counts of plain, misspelled and quoted hits into a probability.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardledger.llm.samples import labelled_sample
from rewardledger.llm.text_hash import Words, slices
from rewardledger.llm.workers import prepare_workers
from rewardledger.session import materialize

#: Labelled documents that lexicon and model are learned from.
SAMPLE = 20_000
#: A term needs this many different toxic texts, this share of toxic ones, and this likelihood ratio.
MIN_TEXTS, MIN_SHARE, MIN_RATIO = 3, 0.6, 15.0
#: Shorter terms have too many neighbours among ordinary words to be looked for in other spellings.
MIN_FUZZY_TERM = 4
CONTEXT = 40
MAX_CACHED_WORDS = 100_000

WORD = re.compile(r"\w+")
QUOTES = re.compile("[\"'«»“”„‘’]")
REPORTING = re.compile(r"\b(said|says|called|wrote|quoted?|reported|the word|sagte|schrieb|nannte|dit|appelé|écrit|dijo|llamó|escribió)\b")
ADDRESS = re.compile(r"\b(you|your|you're|u|du|dich|dein|ihr|tu|toi|vous|tú|eres|usted)\b")


class Lexicon:
    """Terms in a forward and a backward trie, intersected with the automaton of one word at a time.

    A single edit, a swap of neighbours included, leaves the letters before or behind it intact. The
    intact half is looked up letter by letter, and the automaton only runs below the node it leads to.
    """

    def __init__(self, terms: list[str], harmless: list[str] = ()):
        self.terms = frozenset(terms)
        self.harmless = frozenset(harmless)    # known words that happen to be near a term
        long = [t for t in terms if len(t) >= MIN_FUZZY_TERM]
        self.forward, self.backward = self._trie(long), self._trie([t[::-1] for t in long])

    @staticmethod
    def _trie(terms: list[str]) -> list[dict[str, int]]:
        """Nodes as a list, each with the places of its children by letter; "" marks the end of a term."""
        nodes: list[dict[str, int]] = [{}]
        for term in terms:
            at = 0
            for letter in term:
                following = nodes[at].setdefault(letter, len(nodes))
                if following == len(nodes):
                    nodes.append({})
                at = following
            nodes[at][""] = at
        return nodes

    def near(self, word: str) -> bool:
        """Whether one edit turns ``word`` into a term: a letter more, less or another, or two swapped."""
        half = len(word) // 2
        return self._reach(self.forward, word, max(0, half - 1)) or self._reach(self.backward, word[::-1], len(word) - half)

    @staticmethod
    def _reach(nodes: list[dict[str, int]], word: str, intact: int) -> bool:
        node = nodes[0]
        for letter in word[:intact]:
            if letter not in node:
                return False
            node = nodes[node[letter]]
        places: dict[str, int] = {}
        for i, letter in enumerate(word[intact:], intact):
            places[letter] = places.get(letter, 0) | 1 << i
        final = 1 << len(word)
        # Bit i of a state: the first i letters are read, without an edit, with one, and with letter i still
        # to come after the one behind it.
        stack = [(node, 1 << intact, 2 << intact, 0)]
        while stack:
            node, exact, edited, swapped = stack.pop()
            if edited & final and "" in node:
                return True
            for letter, child in node.items():
                if letter:
                    at = places.get(letter, 0)
                    on = (exact & at) << 1
                    off = (edited & at) << 1 | exact << 1 | exact | on << 1 | (swapped & at) << 2
                    crossed = exact & at >> 1
                    if off & (2 * final - 1):
                        stack.append((nodes[child], on, off, crossed))
        return False


class HitFinder:
    """Counts the hits of a text; each distinct word is matched once while it stays in the cache."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self._kinds: dict[str, int] = {}

    def kind(self, word: str) -> int:
        """0 for no hit, 1 for a term, 2 for a misspelled term."""
        if word in self.lexicon.terms:
            return 1
        if word in self.lexicon.harmless:
            return 0
        return 2 * self.lexicon.near(word)

    def features(self, text: str | None) -> list[float]:
        """Log counts of plain, misspelled and quoted hits, their density, and whether there is one."""
        text = (text or "").lower()
        words = WORD.findall(text)
        if len(self._kinds) > MAX_CACHED_WORDS:
            self._kinds = {}
        kinds = self._kinds
        hits = set()
        for word in set(words):
            kind = kinds.get(word)
            if kind is None:
                kind = kinds[word] = self.kind(word)
            if kind:
                hits.add(word)
        if not hits:
            return [0.0] * 5
        counts = [0, 0, 0]
        for found in WORD.finditer(text):
            if found[0] in hits:
                before, after = text[max(0, found.start() - CONTEXT):found.start()], text[found.end():found.end() + CONTEXT]
                marked = QUOTES.search(before) and QUOTES.search(after)
                quoted = (marked or REPORTING.search(before)) and not ADDRESS.search(before + " " + after)
                counts[2 if quoted else kinds[found[0]] - 1] += 1
        plain, misspelled, quoted = counts
        return [float(np.log1p(plain)), float(np.log1p(misspelled)), float(np.log1p(quoted)),
                float(np.log1p(100 * (plain + misspelled) / len(words))), float(plain > 0)]


class ToxicityModel:
    def __init__(self, lexicon: Lexicon, weights: np.ndarray):
        self.lexicon, self.weights = lexicon, weights
        self._finder = None

    def scores(self, texts: list[str | None]) -> np.ndarray:
        self._finder = self._finder or HitFinder(self.lexicon)
        rows = np.array([self._finder.features(t) for t in texts], dtype=np.float64).reshape(-1, 5)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + rows @ self.weights[1:], -35, 35)))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Intercept and weights by Newton's method with a ridge penalty on the weights."""
    x = np.column_stack([np.ones(len(rows)), rows])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-3, *[ridge] * rows.shape[1]])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - labels) + penalty @ w)
    return w


@F.arrow_udf(T.LongType())
def _sketch(texts: pa.Array) -> pa.Array:
    """The smallest hash of a text's runs of five words; near copies mostly share it."""
    sets = [s for _, run in slices(texts.to_pylist()) for s in Words(run).shingles(5)]
    return pa.array([int(s[0].view(np.int64)) if len(s) else 0 for s in sets], pa.int64())


def word_counts(rows: DataFrame) -> DataFrame:
    """``(word, toxic, clean)``: how many different texts of either label have each word.

    Near copies count once, or a single text copied often would turn all its words into evidence.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("text"), "[^\\p{L}\\p{N}_]+"), lambda w: w != ""))
    # Both are computed once per text before its words become rows.
    texts = rows.select("_toxic", _sketch("text").alias("like"), words.alias("words"))
    return (texts.select("_toxic", "like", F.explode("words").alias("word"))
            .groupBy("word").agg(F.count_distinct(F.when(F.col("_toxic") == 1, F.col("like"))).alias("toxic"),
                                 F.count_distinct(F.when(F.col("_toxic") == 0, F.col("like"))).alias("clean")))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
          sample: int = SAMPLE) -> ToxicityModel:
    """Learn lexicon and weights from at most ``sample`` labelled documents.

    Two thirds give the lexicon, the rest the weights, which would otherwise trust the terms too much.
    Without labels of both kinds every text scores below one half.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("_toxic"))
    rows = materialize(labelled_sample(docs, known, sample, id_col, text_col).where("text IS NOT NULL"), "toxicity-sample")
    part = F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(3))
    counts = materialize(word_counts(rows.where(part > 0)), "toxicity-words")
    totals = {r["_toxic"]: r["n"] for r in rows.where(part > 0).groupBy("_toxic")
              .agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    toxic, clean = max(1, totals.get(1, 0)), max(1, totals.get(0, 0))
    base = toxic / (toxic + clean)
    n = F.col("toxic") + F.col("clean")
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / (n * base))
                 + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - base)))).otherwise(0.0))
    terms = [r["word"] for r in counts.where((F.col("toxic") >= MIN_TEXTS) & (F.col("toxic") >= MIN_SHARE * n))
             .where(ratio >= MIN_RATIO).orderBy("word").collect()]
    bare = spark.sparkContext.broadcast(Lexicon(terms))

    @F.arrow_udf("boolean")
    def near_a_term(words: pa.Array) -> pa.Array:
        return pa.array([bare.value.near(w) for w in words.to_pylist()], pa.bool_())

    usual = counts.where("clean > 0") if terms else counts.limit(0)
    lexicon = Lexicon(terms, [r["word"] for r in usual.where(near_a_term("word")).select("word").collect()])
    shared = spark.sparkContext.broadcast(lexicon)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        finder = HitFinder(shared.value)
        return pa.array([finder.features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    held = rows.where(part == 0).select("_toxic", features("text").alias("f")).groupBy("_toxic", "f").count().collect()
    if {r["_toxic"] for r in held} != {0, 1}:
        return ToxicityModel(lexicon, np.array([-2.0, 2, 1, 0, 1, 1]) if terms else np.array([-2.0, 0, 0, 0, 0, 0]))
    order = sorted(range(len(held)), key=lambda i: (held[i]["_toxic"], held[i]["f"]))
    values = np.array([held[i]["f"] for i in order]), np.array([held[i]["_toxic"] for i in order])
    repeated = np.repeat(np.arange(len(held)), [held[i]["count"] for i in order])
    return ToxicityModel(lexicon, fit_logistic(values[0][repeated], values[1][repeated]))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is toxic. NULL and empty texts score like texts
    without any hit."""
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts.to_pylist()), pa.float64())

    return docs.withColumn(name, chance(text_col))

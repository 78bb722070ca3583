"""How far the sources of a language differ in their words, and which words set a source apart.

Every source has a column with the share of each term in it, and two sources are compared by a sum over
all terms. Most terms are rare, so most of a column are the same few numbers. Terms are put in an order in
which equal counts stand together, each column is stored as runs of equal values, and two columns are
compared run by run: the difference is worked out once for each stretch in which neither column changes,
and multiplied by its length. Terms with the same counts in all sources are merged beforehand.

All arithmetic is exact. Shares are integers in billionths, smoothed so that none is zero.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardledger.llm.workers import prepare_workers
from rewardledger.session import materialize

UNIT = 1_000_000_000
SMOOTHING = 2
#: Counts that a task collects before it passes them on.
MAX_COUNTS = 400_000
#: Values of all columns in one part of the vocabulary.
PART_VALUES = 4_000_000

#: Bytes of a term become lower case, all others blanks: terms are runs of letters and of anything beyond ASCII.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _count_terms(batches):
    """Partial counts of each term in each source: how often it occurs and in how many texts. The empty
    term stands for the texts themselves, so that sources without terms appear too."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def collected():
        for (lang, source), found in docs.items():
            terms = list(found)
            yield pa.record_batch([pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                                   pa.array([counts[lang, source][t] for t in terms], pa.int64()), pa.array(found.values(), pa.int64())], schema=_COUNTS)
        counts.clear()
        docs.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(i) for i in range(3))):
            key, terms = (lang.as_py(), source.as_py()), text.as_py().translate(TERM_BYTES).split()
            own = docs[key]
            size -= len(own)
            counts[key].update(terms)
            own.update({b"", *terms})
            size += len(own)
            if size > MAX_COUNTS:
                yield from collected()
                size = 0
    yield from collected()


def count_terms(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each term in each source, and texts that have it.
    NULL counts as empty; the empty term counts texts only."""
    prepare_workers(docs.sparkSession)
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = docs.select(empty(lang_col).alias("lang"), empty(source_col).alias("source"), empty(text_col).cast("binary").alias("text"))
    partial = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(UNIT * (count + SMOOTHING) / total)`` in two steps, each within 64 bits up to a total of 9e13."""
    high, rest = np.divmod((counts + SMOOTHING) % total * 10_000, total)
    return 1 + (counts + SMOOTHING) // total * UNIT + high * (UNIT // 10_000) + rest * (UNIT // 10_000) // total


def run_length(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of equal values begin, and their values."""
    starts = np.flatnonzero(np.diff(column, prepend=column[0] - 1))
    return starts, column[starts]


def run_difference(a: tuple, b: tuple, weights: np.ndarray) -> int:
    """Sum of the terms' differences between two columns of runs. ``weights[i]`` is the number of terms
    before place ``i``."""
    bounds = np.union1d(a[0], b[0])
    p, q = (values[np.searchsorted(starts, bounds, side="right") - 1] for starts, values in (a, b))
    lengths = np.diff(weights[np.append(bounds, len(weights) - 1)])
    return int(((p - q) ** 2 // (p + q) * lengths).sum())


def _compare_sources(profiles: pa.Table, sources: pa.Table) -> pa.Table:
    """Partial differences of all pairs of sources over one part of a language's vocabulary."""
    sources = sources.sort_by("source")
    names = sources["source"].to_pylist()
    kind = pa.schema([("lang", pa.string()), ("a", pa.string()), ("b", pa.string()), ("value", pa.int64())])
    if not len(profiles) or len(names) < 2:
        return kind.empty_table()
    cells = profiles["cells"].combine_chunks()
    owners = np.repeat(np.arange(len(cells)), np.diff(cells.offsets.to_numpy()))
    flat = cells.flatten()
    columns = np.zeros((len(names), len(cells)), dtype=np.int64)
    place = {name: i for i, name in enumerate(names)}
    columns[[place[s] for s in flat.field("source").to_pylist()], owners] = flat.field("n").to_numpy()
    # The largest sources change most often from term to term, so they are sorted last.
    order = np.lexsort(columns[np.argsort(-columns.sum(axis=1), kind="stable")])
    weights = np.concatenate([[0], np.cumsum(profiles["terms"].to_numpy()[order])])
    runs = [run_length(shares(column[order], total)) for column, total in zip(columns, sources["total"].to_pylist())]
    rows = [(names[i], names[j], run_difference(runs[i], runs[j], weights)) for i in range(len(names)) for j in range(i)]
    a, b, values = zip(*rows)
    return pa.table([[sources["lang"][0].as_py()] * len(rows), a, b, values], schema=kind)


def _share(n: Column, total: Column) -> Column:
    """The same share as a column of any size."""
    wide = lambda c: c.cast("decimal(19,0)")
    scaled = (wide(n) + SMOOTHING) * F.lit(UNIT).cast("decimal(10,0)")
    return (F.call_function("div", scaled, wide(total)) + 1).cast("long")


def compare_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                    min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    A language's vocabulary are the terms in at least ``min_docs`` of its texts. Rows of part ``pair``
    name every other source of the language with the difference from it, the sum of
    ``floor((p - q)^2 / (p + q))`` over the vocabulary for the shares p and q; a language without a
    vocabulary gives 0. Rows of part ``term`` name the ``top_terms`` words that the source uses more than
    its language does, by the same measure. Ranks begin at 1 with the largest value, ties in byte order.
    NULL texts, languages and sources count as empty ones; an empty table gives an empty result.
    """
    counts = materialize(count_terms(docs, text_col, lang_col, source_col), "term-counts")
    vocabulary = materialize(
        counts.where("term <> ''").groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("cells"))
        .where(F.col("docs") >= min_docs).drop("docs"), "vocabulary")
    cells = vocabulary.select("lang", "term", "lang_n", F.explode("cells").alias("c")).select("lang", "term", "lang_n", "c.*")
    used = cells.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    langs = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("n"))
    smoothing = 2 * F.coalesce("terms", F.lit(0))
    sources = materialize(
        counts.where("term = ''").select("lang", "source").join(used, ["lang", "source"], "left")
        .join(langs.select("lang", "terms", F.col("n").alias("lang_n")), "lang", "left")
        .select("lang", "source", (F.coalesce("n", F.lit(0)) + smoothing).alias("total"),
                (F.coalesce("lang_n", F.lit(0)) + smoothing).alias("lang_total")), "sources")

    widest = sources.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    parts = max(1, ceil(vocabulary.count() * widest / PART_VALUES))
    part = F.pmod(F.xxhash64("cells"), F.lit(parts)).cast("int")
    profiles = vocabulary.groupBy("lang", "cells").agg(F.count(F.lit(1)).alias("terms")).withColumn("part", part)
    everywhere = sources.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    partial = (profiles.groupBy("lang", "part").cogroup(everywhere.groupBy("lang", "part"))
               .applyInArrow(_compare_sources, "lang string, a string, b string, value long"))
    other = sources.select("lang", F.col("source").alias("item"))
    both = partial.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                    F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("p"), "value")
    sums = both.select("lang", "p.*", "value").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (sources.select("lang", "source").join(other, "lang").where("source <> item")
             .join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    p, q = _share(F.col("n"), F.col("total")), _share(F.col("lang_n"), F.col("lang_total"))
    terms = (cells.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
             .where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .union(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms)))

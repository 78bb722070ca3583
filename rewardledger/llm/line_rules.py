"""Quality rules with cross-document line frequency, in DataFrame functions only.

Boilerplate is found by counting: a line that very many different texts of one host contain is
navigation, a notice or a template, not content. Such lines are taken away, and a document that has
too little left is rejected. A few rules on the single text come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardledger.session import materialize

BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A line is boilerplate above this share of its host's texts, and above this number of them.
LINE_SHARE = 0.02
LINE_TEXTS = 10
#: A document is depleted when less than this share of its characters is left.
MIN_LEFT = 0.3


def _pairs(hashes: str, distance: int) -> Column:
    """Hashes of runs twice as long: each value combined with the one ``distance`` further on."""
    n = F.greatest(F.size(hashes) - distance, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, distance + 1, n), lambda a, b: F.xxhash64(a, b))


def _covered(spots: Column) -> Column:
    """Words covered by windows that begin at the given ascending positions."""
    n = F.size(spots)
    gaps = F.zip_with(F.slice(spots, 1, n - 1), F.slice(spots, 2, n - 1), lambda a, b: F.least(b - a, F.lit(WINDOW)))
    return F.when(n == 0, 0).otherwise(F.aggregate(gaps, F.lit(WINDOW), lambda total, gap: total + gap))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for every row.

    Words are runs without ASCII blanks. ``n_repeat_words`` counts the words inside 8-word windows that
    occur twice or more in the text. NULL and empty texts have zeros everywhere. Columns named in
    ``carried`` follow unchanged.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    read = docs.select(
        F.col(id_col), F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "").alias("words"), lines.alias("lines"),
        F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"), *carried)
    # One step for each doubling: a later step reads the arrays of the step before.
    runs = read.select(id_col, "n_symbols", F.size("words").cast("long").alias("n_words"),
                       F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       F.transform("words", lambda w: F.xxhash64(w)).alias("one"), *carried)
    for short, long, distance in (("one", "two", 1), ("two", "four", 2), ("four", "eight", 4)):
        runs = runs.withColumn(long, _pairs(short, distance)).drop(short)
    repeats = F.size(F.array_distinct("eight")) < F.size("eight")
    ordered = F.when(repeats, F.array_sort(F.transform("eight", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    runs = runs.withColumn("windows", ordered).drop("eight")
    n = F.size("windows")
    nothing = F.array(F.lit(None).cast("struct<h: bigint, i: int>"))
    beside = F.arrays_zip(F.col("windows").alias("own"), F.concat(nothing, F.slice("windows", 1, n - 1)).alias("last"),
                          F.concat(F.slice("windows", 2, n - 1), nothing).alias("next"))
    runs = runs.withColumn("beside", F.when(F.col("windows").isNotNull(), beside)).drop("windows")
    again = F.filter("beside", lambda w: F.coalesce(w["own"]["h"] == w["last"]["h"], F.lit(False))
                     | F.coalesce(w["own"]["h"] == w["next"]["h"], F.lit(False)))
    runs = runs.withColumn("spots", F.array_sort(F.transform(again, lambda w: w["own"]["i"]))).drop("beside")
    return runs.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       F.coalesce(F.when(F.col("spots").isNotNull(), _covered(F.col("spots"))), F.lit(0)).cast("long").alias("n_repeat_words"), *carried)


def _line_keys(text: Column) -> Column:
    """The hash of each line, NULL for blank ones; case, digits and outer blanks don't count."""
    plain = F.regexp_replace(F.lower(text), "[0-9]+", "0")
    lines = F.transform(F.split(plain, "\n"), lambda line: F.trim(line, F.lit(BLANKS)))
    return F.transform(lines, lambda line: F.when(line != "", F.xxhash64(line)))


def frequent_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                   share: float = LINE_SHARE, least: int = LINE_TEXTS) -> DataFrame:
    """``(host, line)`` of lines that too many different texts of their host contain.

    Copies of a text count once, for a line and for the limit: copying a good page neither turns its
    lines into boilerplate nor hides the boilerplate of others.
    """
    texts = docs.select(F.col(host_col).alias("host"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    limits = (texts.groupBy("host").agg(F.count_distinct("text_key").alias("texts"))
              .select(F.col("host").alias("of"), F.greatest(F.lit(least), F.col("texts") * share).alias("limit")))
    lines = texts.select("host", "text_key", F.explode(F.array_distinct(F.array_compact(_line_keys(F.col("text"))))).alias("line"))
    counted = lines.groupBy("host", "line").agg(F.count_distinct("text_key").alias("n")).where(F.col("n") > least)
    return counted.join(limits, F.col("host").eqNullSafe(F.col("of"))).where(F.col("n") > F.col("limit")).select("host", "line")


def remove_frequent_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                          share: float = LINE_SHARE, least: int = LINE_TEXTS) -> DataFrame:
    """``docs`` with ``cleaned_text``, the text without its host's frequent lines, and ``removed_chars``.

    All other lines stay as they are, blank ones too. ``removed_chars`` counts the removed lines without
    their outer blanks. A NULL host is a host of its own, and a NULL text stays NULL.
    """
    # A host has at most 50 times as many frequent lines as its texts have on average. Once stored, their
    # size is known, and the texts are only shuffled if the lines of all hosts are too many to broadcast.
    frequent = materialize(frequent_lines(docs, host_col, text_col, share, least)
                           .groupBy(F.col("host").alias("_host")).agg(F.collect_list("line").alias("_frequent")), "frequent-lines")
    text = F.col(text_col)
    found = F.array_intersect(_line_keys(text), "_frequent")
    rows = (docs.join(frequent, F.col(host_col).eqNullSafe(F.col("_host")), "left")
            .withColumn("_found", F.when(F.col("_frequent").isNotNull(), found)).drop("_host", "_frequent"))
    lines = F.zip_with(F.split(text, "\n"), _line_keys(text), lambda line, key: F.struct(
        line.alias("line"), F.coalesce(F.array_contains("_found", key), F.lit(False)).alias("frequent")))
    rows = rows.withColumn("_lines", F.when(F.size("_found") > 0, lines)).drop("_found")
    left = F.transform(F.filter("_lines", lambda x: ~x["frequent"]), lambda x: x["line"])
    removed = F.aggregate(F.filter("_lines", lambda x: x["frequent"]), F.lit(0).cast("long"),
                          lambda total, x: total + F.char_length(F.trim(x["line"], F.lit(BLANKS))))
    return (rows.withColumn("cleaned_text", F.when(F.col("_lines").isNull(), text).otherwise(F.array_join(left, "\n")))
            .withColumn("removed_chars", F.coalesce(removed, F.lit(0).cast("long"))).drop("_lines"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          share: float = LINE_SHARE, least: int = LINE_TEXTS, min_left: float = MIN_LEFT) -> DataFrame:
    """The measures of every row with ``cleaned_text``, ``removed_chars``, ``base_failed`` and ``kept``.

    ``cleaned_text`` is the text without frequent lines. ``base_failed``: fewer than 20 words, or over
    30 % of them in repeated windows. ``kept`` is false for those and for documents of whose lines too
    little is left once frequent ones are removed. Every row is judged by its own text and host.
    """
    texts = docs.select(F.col(id_col), F.col(text_col), F.col(host_col))
    cleaned = remove_frequent_lines(texts, host_col, text_col, share, least)
    measured = text_measures(cleaned, id_col, text_col, ("cleaned_text", "removed_chars"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # Characters of a text's lines are about its words and one blank after each.
    depleted = F.col("removed_chars") > (1 - min_left) * (F.col("word_chars") + F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted)

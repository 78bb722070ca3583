import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from rewardledger.llm import line_rules
from tests.llm.rows import ODD_TEXTS, documents, empty_documents


def measures(text):
    text = text or ""
    words = [w for w in re.split("[ \t-\r]+", text) if w]
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i:i + 8])].append(i)
    covered = {i + k for spots in windows.values() if len(spots) > 1 for i in spots for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "a b\x0b\x0cc\r\nd\n\n \n", "# * $ |<>\n# * $ |<>"]
    texts += ["".join(rng.choice(["a ", "b ", "c ", "é\n", "d  "]) for _ in range(rng.randint(0, 80))) for _ in range(150)]
    rows = {r.doc_id: r[1:] for r in line_rules.text_measures(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i]) == measures(text), text


def page(i, notice):
    rng = random.Random(i)
    body = "\n".join(" ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(12)) for _ in range(4))
    return f"{notice}\n{body}"


def test_pages_of_boilerplate_go(spark):
    notice = "This site uses cookies, so read our 2 notices and accept them all before you go on to any other page here."
    texts = [page(i, notice) for i in range(40)] + [f"{notice}\nfew new words {w}" for w in ("one", "two")]
    rows = {r.doc_id: r for r in line_rules.judge(documents(spark, texts)).collect()}
    assert all(rows[i].kept and rows[i].removed_chars == len(notice) for i in range(40))
    assert not any(rows[i].kept or rows[i].base_failed for i in (40, 41))
    # The same lines on many small hosts are no boilerplate of any of them.
    spread = documents(spark, texts).withColumn("source", F.col("doc_id").cast("string"))
    assert all(r.kept for r in line_rules.judge(spread).collect())


def test_frequent_lines_are_taken_out_of_the_text(spark):
    notice = "Page 1 of this site, which uses cookies."
    bodies = [page(i, " First line,\t\n") for i in range(20)]
    texts = [f"{body}\n  {notice.replace('1', str(i))}\r\n\nlast {'x' * i}\n" for i, body in enumerate(bodies)]
    docs = documents(spark, texts).union(documents(spark, [texts[3], None, ""], source=None))
    rows = line_rules.judge(docs).select("doc_id", "cleaned_text", "removed_chars").collect()
    for i, body in enumerate(bodies):
        assert rows[i].cleaned_text == body.removeprefix(" First line,\t\n") + f"\n\nlast {'x' * i}\n"
        assert rows[i].removed_chars == len("First line,") + len(notice) + (i > 9)
    # Another host has its own lines.
    assert [tuple(r)[1:] for r in rows[20:]] == [(texts[3], 0), (None, 0), ("", 0)]


def test_copies_of_a_good_page_stay(spark):
    docs = documents(spark, [page(1, "A line of this page alone, with some words.")] * 50)
    assert all(r.kept for r in line_rules.judge(docs).collect())


def test_copies_of_a_page_do_not_hide_boilerplate(spark):
    notice = "All rights reserved by the owner of this site."
    docs = documents(spark, ["A page that was copied very often."] * 1500 + [page(i, notice) for i in range(20)])
    assert line_rules.frequent_lines(docs).count() == 1


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("source", F.lit(None).cast("string"))
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = line_rules.judge(docs).collect()
    assert len(rows) == 3 * len(ODD_TEXTS)
    assert all(r.base_failed and not r.kept for r in rows if r.n_words < 20)
    assert line_rules.judge(empty_documents(spark)).count() == 0

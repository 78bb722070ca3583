import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rewardledger.llm import jobs, langid, ordinal, samples, toxicity
from tests.llm.rows import ODD_TEXTS, documents, empty_documents

# All sentences here are made up for the tests.
WORDS = {"en": "the of and to house water with from that this".split(), "de": "der die und das haus wasser mit von nicht für".split()}


def sentences(rng, lang, n):
    return [" ".join(rng.choice(WORDS[lang]) for _ in range(rng.randint(10, 30))) for _ in range(n)]


def test_languages(spark):
    rng = random.Random(1)
    german = documents(spark, sentences(rng, "de", 30), "de").withColumn("doc_id", F.col("doc_id") + 100)
    unknown = documents(spark, sentences(rng, "en", 30), None).withColumn("doc_id", F.col("doc_id") + 200)
    model = langid.train(documents(spark, sentences(rng, "en", 60), "en").union(german).union(unknown))
    assert model.languages == ["de", "en"]
    new = documents(spark, [*sentences(rng, "de", 20), None, "", "12 -- 3"], "en")
    rows = {r.doc_id: r for r in langid.predict(new, model).collect()}
    assert all(rows[i].lang_pred == "de" and 0.5 <= rows[i].score <= 1 for i in range(20))
    assert all((rows[i].lang_pred, rows[i].score) == ("und", 0) for i in (20, 21, 22))
    assert langid.predict(documents(spark, ODD_TEXTS), model).count() == len(ODD_TEXTS)


def test_languages_equal_plain_naive_bayes():
    """Scores against sums over every n-gram by itself, and long texts against the same text in one piece."""
    rng = random.Random(9)
    own = {lang: sentences(rng, lang, 20) for lang in WORDS}
    counts = {lang: sum(np.bincount(langid.ngram_buckets([t])[0].ravel(), minlength=1 << langid.BITS) for t in texts) for lang, texts in own.items()}
    model = langid.LanguageModel(counts, {"en": 20, "de": 60})
    for text in ["das haus the", "", "with", *own["en"][:3]]:
        logs = []
        for lang, prior in (("de", 0.75), ("en", 0.25)):
            total = counts[lang].sum() + 0.5 * (1 << langid.BITS)
            grams = langid.ngram_buckets([text])[0].ravel()
            logs.append(np.log(prior) + sum(np.log((counts[lang][g] + 0.5) / total) for g in grams) / len(langid.ORDERS))
        want = np.exp(logs - np.max(logs))
        assert model.probabilities([text])[0] == pytest.approx(want / want.sum(), rel=1e-3)
    texts = ["haus " * 50, "the house " * 40, "", "x" * 300]
    whole = [sum(len(t) for t in run) for _, run in langid._parts(texts, 10_000)]
    parts = list(langid._parts(texts, 64))
    assert whole == [sum(map(len, texts))] and max(len(t) for _, run in parts for t in run) <= 64
    for i, text in enumerate(texts):
        assert "".join(t for owners, run in parts for o, t in zip(owners, run) if o == i) == text


def test_repeated_ids_fill_no_sample(spark):
    docs = documents(spark, ["a b"] * 300).withColumn("doc_id", F.lit(1).cast("long"))
    assert samples.labelled_sample(docs, docs.select("doc_id", F.lit(1).alias("kind")), 200).count() == 1


def test_nothing_to_learn_from(spark):
    none = empty_documents(spark)
    assert {r.lang_pred for r in langid.predict(documents(spark, ["abc", None]), langid.train(none)).collect()} == {"und"}
    ratings = spark.createDataFrame([], "doc_id long, rating int, toxic int")
    graded = ordinal.grade(documents(spark, ODD_TEXTS), ordinal.train(none, ratings, "rating"), 1)
    assert {r.expected_grade for r in graded.collect()} == {0}
    scored = toxicity.score(documents(spark, ODD_TEXTS), toxicity.train(none, ratings))
    assert all(r.score < 0.5 for r in scored.collect())


def test_ordinal_model_orders_its_grades():
    rng = np.random.default_rng(3)
    texts, grades = [], []
    for _ in range(900):
        good = rng.random()
        texts.append(" ".join("fine" if rng.random() < good else "junk" for _ in range(40)))
        grades.append(int(good * 4))
    model = ordinal.fit(*ordinal.text_features(texts[:600]), np.array(grades[:600]))
    assert model.grades == [0, 1, 2, 3]
    assert (np.diff(model.thresholds) > 0).all()
    at_most = model.at_most(texts[600:])
    assert (np.diff(at_most, axis=1) >= 0).all()
    expected = 3 - at_most.sum(axis=1)
    assert np.abs(expected - np.array(grades[600:])).mean() < 0.5


def test_gradient_matches_finite_differences():
    texts = ["a b c", "b c d e", "x y", "a x", "d d", "c"]
    columns, values, starts = ordinal.text_features(texts)
    y = np.array([0, 1, 2, 0, 2, 1])
    model = ordinal.fit(columns, values, starts, y)

    def loss(thresholds):
        scores = np.add.reduceat(model.weights[columns] * values, starts)
        at_most = np.column_stack([np.zeros(6), 1 / (1 + np.exp(scores[:, None] - thresholds)), np.ones(6)])
        return -np.log(np.diff(at_most, axis=1)[np.arange(6), y]).mean()

    # At the optimum, moving any threshold doesn't help.
    best = loss(model.thresholds)
    for k in (0, 1):
        for step in (-0.3, 0.3):
            assert loss(model.thresholds + step * np.eye(2)[k]) > best - 1e-4


def test_grades_of_documents(spark):
    texts = ["good words here " * 5] * 30 + ["### $$$ %%% junk"] * 30 + [None, ""]
    ratings = spark.createDataFrame([(i, int(i < 30)) for i in range(60)] + [(60, None), (999, 1)], "doc_id long, rating int")
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in ordinal.grade(docs, ordinal.train(docs, ratings, "rating"), 1).collect()}
    assert len(rows) == len(texts)
    assert all((rows[i].tail_probability > 0.5) == (i < 30) for i in range(60))
    assert all(0 <= r.expected_grade <= 1 for r in rows.values())


def edits(word, letters):
    """All texts one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1})


def test_automaton_finds_exactly_the_words_one_edit_away():
    rng = random.Random(4)
    terms = {"".join(rng.choice("abc") for _ in range(rng.randint(4, 7))) for _ in range(12)}
    lexicon = toxicity.Lexicon(sorted(terms))
    near = set().union(*(edits(t, "abcd") for t in terms))
    words = {"".join(rng.choice("abcd") for _ in range(rng.randint(3, 8))) for _ in range(3000)} | near
    for word in words - terms:
        assert lexicon.near(word) == (word in near)


def test_quotation_is_told_from_abuse():
    finder = toxicity.HitFinder(toxicity.Lexicon(["grumblor"]))    # a made-up term
    plain, misspelled, quoted = (0, 1, 2)
    assert finder.features("a grumblor walks")[plain] > 0
    assert finder.features("a grumblorr walks")[misspelled] > 0
    assert finder.features('he wrote "grumblor" on it')[quoted] > 0
    assert finder.features('you "grumblor" there')[plain] > 0
    assert finder.features("a gurmblor walks")[misspelled] > 0
    assert finder.features(None) == finder.features("nothing") == [0.0] * 5


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    texts = []
    for i in range(300):
        words = [rng.choice(WORDS["en"]) + rng.choice(["", "s", "x"]) for _ in range(40)]
        if i % 4 == 0:
            words[rng.randrange(40)] = words[rng.randrange(40)] = "grumblor"
        texts.append(" ".join(words))
    return texts, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")


def test_toxicity_of_unseen_documents(spark, labelled):
    texts, labels = labelled
    docs = documents(spark, [*texts, None, "", "x" * 50_000])
    model = toxicity.train(docs, labels)
    assert "grumblor" in model.lexicon.terms
    rows = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((rows[i] >= 0.5) == (i % 4 == 0) for i in range(200, 300))
    assert all(0 <= rows[i] < 0.5 for i in (300, 301, 302))


def test_held_out_accuracy(spark, data_root):
    root = f"{data_root}/sf0.01"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = [r for r in jobs.document_languages(spark, root).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.98

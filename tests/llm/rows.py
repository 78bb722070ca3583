"""Small document tables with odd rows, all made up for the tests."""

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string, text_sha256 string"

LONG = "word " * 5000


def documents(spark, texts, lang="en", source="src"):
    """One row per text, ids from 0, with extra columns whose names clash with working columns."""
    rows = [(i, t, lang, source, None if t is None else len(t), "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS_SCHEMA)


def empty_documents(spark):
    return spark.createDataFrame([], DOCS_SCHEMA)


ODD_TEXTS = [None, "", " ", "\n\n", "a", "a", "é\t ß\n", "no-blanks-" * 400, LONG, LONG, "a  b\tc", "a b c", "👩‍👩‍👧 ok", "12 34"]

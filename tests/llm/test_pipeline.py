"""The stages of the corpus pipeline on documents whose fate is known. All texts and labels are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, empty_documents

WORDS = "the house of water with from that this river field stone light after under other small great quiet".split()
TOXIC, POOR, LABELLED = range(120, 180), range(180, 240), 240
COPY, SPACED_COPY, NEAR_COPY, OTHER, UNSEEN_TOXIC, UNSEEN_POOR, NULL, EMPTY = range(LABELLED, LABELLED + 8)


def corpus():
    rng = random.Random(11)

    def sound():
        return [rng.choice(WORDS) + rng.choice(["", "s", "ed"]) for _ in range(60)]

    def toxic():
        words = sound()
        for i in rng.sample(range(60), 2):
            words[i] = "grumblor"    # a made-up term of abuse
        return words

    def poor():
        return [rng.choice(["###", "$$$", "click", "%%%", "|||"]) for _ in range(60)]

    texts = [" ".join(toxic() if i in TOXIC else poor() if i in POOR else sound()) for i in range(LABELLED)]
    near = " ".join([*texts[1].split()[:-1], "changed"])
    return [*texts, texts[0], texts[0].replace(" ", " \n "), near, " ".join(sound()), " ".join(toxic()), " ".join(poor()), None, ""]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i not in POOR), int(i in TOXIC)) for i in range(LABELLED)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    # The names of the extra columns are those of the operators' own results.
    docs = documents(spark, corpus())
    for name in ("score", "expected_grade", "tail_probability", "toxicity", "dropped"):
        docs = docs.withColumn(name, F.lit("kept as it is"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_each_stage_drops_what_it_should(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rows, stages = {tuple(r) for r in docs.collect()}, dict(corpus_pipeline.STAGES)
    dropped = {"toxicity": {*TOXIC, UNSEEN_TOXIC}, "quality classifier": {*POOR, UNSEEN_POOR},
               "exact dedup": {COPY, SPACED_COPY, EMPTY}, "near-duplicate join": {NEAR_COPY}}
    assert [*stages] == [*dropped, "packing"]
    for name, expected in dropped.items():
        # Texts without words may pass or fail the quality model, so they go around it.
        around = {r for r in rows if not r[1]} if name == "quality classifier" else set()
        kept = stages[name](spark, spark.createDataFrame(sorted(rows - around), docs.schema), root)
        assert kept.columns == docs.columns
        after = {tuple(r) for r in kept.collect()} | around
        assert after <= rows
        assert {r[0] for r in rows - after} == expected, name
        rows = after
    pieces = stages["packing"](spark, spark.createDataFrame(sorted(rows), docs.schema), root)
    assert ids(pieces) == {r[0] for r in rows} == {*range(120), OTHER, NULL}


def test_the_run_applies_all_stages(spark, root):
    rows = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in rows} - {NULL, EMPTY} == {*range(120), OTHER}
    taken = {}
    for r in rows:
        taken.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in taken.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_stages_take_an_empty_table(spark, root):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_documents(spark), root).count() == 0

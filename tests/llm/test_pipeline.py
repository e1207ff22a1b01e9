"""The corpus pipeline on a small made-up corpus with planted cases, and the classifier on held-out labels."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from revlens.llm import classifier, jobs

ITEM = "Which of the nine lanterns on the harbour wall was lit by the youngest keeper in the winter of the long frost?"
CLEAN, COPY, LEAK, REPEAT, BAD = range(100), 200, 201, 202, range(300, 360)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with made-up documents, labels and benchmark items."""
    rng = random.Random(11)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(3000)]

    def prose(n: int) -> str:
        return ". ".join(" ".join(rng.choices(words, k=12)).capitalize() for _ in range(n // 12)) + "."

    texts = {i: prose(rng.randrange(80, 400)) for i in CLEAN}
    passage = prose(60)
    texts[5] += " " + passage
    texts |= {COPY: texts[3], LEAK: f"{prose(100)} {ITEM} {prose(100)}", REPEAT: f"{prose(100)} {passage} {prose(100)}"}
    texts |= {i: " ".join(rng.choice(["BUY!!!", "$$$", "###", "CLICK"]) for _ in range(rng.randrange(40, 200))) for i in BAD}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, len(t), "web") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars int, source string").write.parquet(f"{folder}/documents.parquet")
    marks = [(i, int(i not in BAD)) for i in texts]
    spark.createDataFrame(marks, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, passage


def test_pipeline_drops_planted_cases_and_keeps_the_rest(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus[0]).collect()
    assert {r["doc_id"] for r in packed} == {*CLEAN, REPEAT}


def test_passage_stays_where_it_stood_first(spark, corpus):
    folder, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cleaned = corpus_pipeline.remove_repeated_passages(spark, docs, folder)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert passage in texts[5] and passage[50:200] not in texts[REPEAT]


def test_passage_shared_with_a_leaking_document_stays_once(spark, corpus):
    folder, _ = corpus
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(n))
    passage = prose(60)
    rows = [(1, f"{prose(80)} {passage} {ITEM} {prose(80)}"), (2, f"{prose(80)} {passage} {prose(80)}"), (3, f"{prose(80)} {passage} {prose(80)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = corpus_pipeline.remove_repeated_passages(spark, docs, folder)
    left = corpus_pipeline.drop_benchmark_leaks(spark, cleaned, folder).collect()
    assert {r["doc_id"]: passage in r["text"] for r in left} == {2: True, 3: False}


def test_repeats_leave_documents_with_a_benchmark_item_too(spark, corpus):
    folder, _ = corpus
    rng = random.Random(13)
    prose = lambda n: " ".join("".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(n))
    passage = prose(60)
    rows = [(1, f"{prose(80)} {passage} {ITEM}"), (2, f"{prose(80)} {passage} {prose(80)}"), (3, f"{ITEM} {prose(80)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(corpus_pipeline.remove_repeated_passages(spark, docs, folder).collect())
    assert {k: passage[5:-5] in t for k, t in texts.items()} == {1: False, 2: True, 3: False}
    assert ITEM in texts[1] and ITEM[5:-5] not in texts[3]


def test_stages_take_empty_tables_and_null_texts(spark, corpus):
    folder, _ = corpus
    docs = spark.createDataFrame([(None, None, "k"), (1, None, "k"), (2, "", "k")], "doc_id long, text string, key string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).count() == 0
        assert stage(spark, docs, folder).columns == docs.columns
    assert corpus_pipeline.pack_sequences(spark, docs, folder).count() == 3


def test_scores_agree_with_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality").filter("quality IN (0, 1)")
    right = jobs.quality_scores(spark, sf001).filter("held_out").join(labels, "doc_id").selectExpr("avg(int(predicted = quality))")
    assert right.first()[0] > 0.97


def test_learning_needs_one_python_worker_per_task(spark, corpus, monkeypatch):
    plans, fit = [], classifier.fit

    def noted(measured, labels):
        plans.append(measured._jdf.queryExecution().executedPlan().toString())
        return fit(measured, labels)

    monkeypatch.setattr(classifier, "fit", noted)
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    assert corpus_pipeline.keep_good_quality(spark, docs, corpus[0]).count() == docs.count() - len(BAD)
    assert len(plans) == 1 and "Python" not in plans[0]

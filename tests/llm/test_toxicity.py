"""Tests for the toxicity classifier, using made-up words as placeholders for toxic terms."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wakeline.llm.toxicity import ToxicityModel
from wakeline.llm.toxicity_training import ToxicitySettings, train_toxicity

TOXIC_WORDS = ["grumblewort", "snarkfish", "blighter", "vexmonger", "poxwit"]


def sample_text(doc_id):
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randrange(10, 300)).split()
    for _ in range((2 + len(words) // 50) * (doc_id % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, sample_text(doc_id)) for doc_id in range(900)]
    rows += [*enumerate(EDGE_CASE_TEXTS, 1000), (None, "no id"), rows[0], rows[1]]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(900)]
    label_rows += [(1000, 1), (None, 1), (3, None), (5, 1)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    return train_toxicity(
        docs_df, labels(spark, label_rows), ToxicitySettings(sample_texts=500)
    )


def test_classifies_held_out_texts_accurately(spark, model):
    holdout_df = documents(
        spark, [(doc_id, sample_text(doc_id)) for doc_id in range(2000, 2500)]
    )
    predictions = model.classify(holdout_df).collect()
    assert sum(row.predicted == (row.doc_id % 5 == 0) for row in predictions) >= 495
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )


def test_model_save_and_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    assert ToxicityModel.load(spark, str(tmp_path / "model.json")) == model


def test_keeps_edge_case_texts_and_drops_long_text_with_toxic_suffix(spark, model):
    toxic_suffix = " ".join(
        f"{word.upper()}, {generate_text(1, 5)}!" for word in TOXIC_WORDS * 1500
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        f"{generate_text(1, 200_000)} {toxic_suffix}",
    ]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [row.text for row in filtered_df.orderBy("doc_id").collect()] == texts[:-1]


@pytest.mark.parametrize("known", [[], [(1, 0), (2, 0)]])
def test_model_trained_without_toxic_examples_drops_no_rows(spark, known):
    docs_df = documents(spark, [(doc_id, sample_text(doc_id)) for doc_id in range(6)])
    classifier = train_toxicity(docs_df, labels(spark, known))
    assert classifier.drop_toxic(docs_df).count() == 6
    assert classifier.classify(documents(spark, [])).collect() == []

"""Tests for recurrent networks, model export and pretrained language model inference."""

import base64
import gzip
import json

import numpy as np
import onnxruntime
import pytest
from tokenizers import Tokenizer, models
from tests.support import records, run_sql, read_table_rows
from wakeline.learning.network import forward, gradients, initial_weights
from wakeline.learning.task_sums import passes_over
from wakeline.learning.zero_shot import HYPOTHESIS_TEMPLATE, RISK_LABELS
from wakeline.plans import traffic, traffic_sql
from wakeline.settings import NetworkSettings, TrainingSettings

SMALL_NETWORK_SETTINGS = TrainingSettings(
    model_kind="recurrent",
    window_size=3,
    network=NetworkSettings(lstm_units=24, epochs=12, batch_size=8, learning_rate=0.01),
)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    base_weights = initial_weights(
        inputs=3, lstm_units=[4, 3], dense_units=5, outputs=2, seed=0
    )
    weights = {
        name: values.astype(float) + 0.01 for name, values in base_weights.items()
    }
    windows = rng.normal(size=(6, 3, 3))
    output_grads = rng.normal(size=(6, 2))

    def run_forward(overrides):
        return forward(weights | overrides, windows, 0.3, np.random.default_rng(1))

    grads = gradients(weights, run_forward({})[1], output_grads)
    for name, values in weights.items():
        step = 1e-6 * rng.normal(size=values.shape)
        delta = (
            run_forward({name: values + step})[0]
            - run_forward({name: values - step})[0]
        )
        assert (grads[name] * step).sum() == pytest.approx(
            (delta * output_grads).sum() / 2, rel=1e-5
        )


def test_partition_vectors_are_summed_on_executors(spark):
    examples_df = spark.range(100, numPartitions=9).selectExpr(
        "double(id) as a", "1D as b"
    )
    with passes_over(examples_df, fan_in=4) as run_pass:
        sums = run_pass(lambda matrices: sum(matrix.sum(axis=0) for matrix in matrices))
    assert sums.tolist() == [4950, 100]


def test_zero_shot_scores_match_unbatched_inference(spark, sample_tables):
    file_rows = read_table_rows(sample_tables, "risk_model_files")
    files = {
        row["file_name"]: base64.b64decode(row["content_base64"]) for row in file_rows
    }
    session = onnxruntime.InferenceSession(files["model.onnx"])
    tokenizer = Tokenizer.from_buffer(files["tokenizer.json"])
    entailment_id = json.loads(files["config.json"])["label2id"]["entailment"]
    rows = records(traffic.zero_shot_risk_labels(spark, sample_tables))
    assert len(rows) == len(run_sql(sample_tables, traffic_sql.RISK_NARRATIVES))
    for row in rows:
        exp_logits = []
        for label in row["labels"]:
            ids = np.int64(
                [
                    tokenizer.encode(
                        row["narrative"], HYPOTHESIS_TEMPLATE.format(label)
                    ).ids
                ]
            )
            [logits] = session.run(
                None, {"input_ids": ids, "attention_mask": np.ones_like(ids)}
            )
            exp_logits.append(np.exp(logits[0, entailment_id]))
        assert sorted(row["labels"]) == sorted(RISK_LABELS)
        assert row["scores"] == pytest.approx(exp_logits / np.sum(exp_logits), abs=1e-4)

"""Zero-shot risk classification of narratives.

A pretrained natural language inference (NLI) model scores how strongly a narrative entails each
label. It runs on the executors through ONNX Runtime and is loaded once per Python worker. The
library does not bundle a model or provide a fallback.
"""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    col,
    exp,
    length,
    lit,
    struct,
    transform,
    zip_with,
)

from wakeline.functions.literals import texts
from wakeline.operators.risk import with_ranking
from wakeline.shipping import ship_library

# Candidate labels and the template that turns each one into an NLI hypothesis.
RISK_LABELS = (
    "nominal flight",
    "watch flight",
    "critical landing risk",
    "ground operation",
)
HYPOTHESIS_TEMPLATE = "This example is {}."
MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
_INFERENCE_BATCH_SIZE = 16


def classify_narratives(
    narratives_df: DataFrame, model_files_df: DataFrame
) -> DataFrame:
    """Add the risk labels, ranked by softmax score.

    ``model_files_df`` must contain the ``file_name`` and binary ``content`` of all ``MODEL_FILES``.
    Narratives of similar length are batched together to reduce padding.
    """
    exp_logits = transform("_logits", lambda logit: exp(logit - array_max("_logits")))
    total = aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)
    label_scores = zip_with(
        texts(RISK_LABELS),
        exp_logits,
        lambda label, exp_logit: struct(
            label.alias("label"), (exp_logit / total).alias("score")
        ),
    )
    sorted_df = narratives_df.sortWithinPartitions(length("narrative"))
    scored_df = sorted_df.withColumn("_logits", _score_entailment(model_files_df))
    return with_ranking(scored_df, label_scores).drop("_logits")


def _score_entailment(model_files_df: DataFrame) -> Column:
    required_files_df = model_files_df.filter(col("file_name").isin(*MODEL_FILES))
    contents = dict(required_files_df.select("file_name", "content").collect())
    if missing := [name for name in MODEL_FILES if name not in contents]:
        raise FileNotFoundError(f"the language model lacks {', '.join(missing)}")
    spark = model_files_df.sparkSession
    ship_library(spark)
    broadcast_files = spark.sparkContext.broadcast(
        [bytes(contents[name]) for name in MODEL_FILES]
    )

    @arrow_udf("array<double>")
    def entailment_udf(narratives: pa.Array) -> pa.Array:
        model = _load_model(*broadcast_files.value)
        logits = []
        for start in range(0, len(narratives), _INFERENCE_BATCH_SIZE):
            logits += model.score(
                narratives[start : start + _INFERENCE_BATCH_SIZE].to_pylist()
            )
        return pa.array(logits, pa.list_(pa.float64()))

    return entailment_udf("narrative")


class _InferenceModel:
    def __init__(self, model: bytes, tokenizer_json: bytes, config_json: bytes) -> None:
        # Import lazily: these optional dependencies are only needed to run a language model.
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(model, options)
        config = json.loads(config_json)
        self._entails = {name.lower(): i for name, i in config["label2id"].items()}[
            "entailment"
        ]
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.enable_padding(pad_id=config.get("pad_token_id", 0))

    def score(self, narratives: list[str]) -> list[list[float]]:
        """Return one entailment logit per label for each narrative."""
        encodings = self._tokenizer.encode_batch(
            [
                (text, HYPOTHESIS_TEMPLATE.format(label))
                for text in narratives
                for label in RISK_LABELS
            ]
        )
        features = {
            "input_ids": [encoding.ids for encoding in encodings],
            "attention_mask": [encoding.attention_mask for encoding in encodings],
            "token_type_ids": [encoding.type_ids for encoding in encodings],
        }
        inputs = {
            spec.name: np.int64(features[spec.name])
            for spec in self._session.get_inputs()
        }
        logits = self._session.run(None, inputs)[0]
        return logits[:, self._entails].reshape(len(narratives), -1).tolist()


@lru_cache(maxsize=1)
def _load_model(*contents: bytes) -> _InferenceModel:
    return _InferenceModel(*contents)

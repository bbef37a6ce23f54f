"""Queries that build, split and scale the training sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from wakeline.jobs.train import fit_and_save_scales
from wakeline.learning.importance import draw_sample
from wakeline.learning.predictor import PREPROCESSING_FILE
from wakeline.learning.scaling import Preprocessing
from wakeline.operators.aircraft import model_requests
from wakeline.operators.evaluation import compute_class_weights
from wakeline.operators.ordering import number_limited_rows
from wakeline.operators.sequences import (
    PAIR_COLUMNS,
    SEQUENCE_ORDER,
    DatasetSplit,
    build_sequences,
    feature_matrix,
    get_latest_sequences,
    split_by_time,
    compute_track_statistics,
    window_columns,
)
from wakeline.plans.ingest import read_history
from wakeline.settings import ExplainSettings, TrainingSettings
from wakeline.sources.files import join
from wakeline.sources.workspace import new_scratch_path


def read_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each usable state with its features and the next state as the target."""
    return build_sequences(read_history(spark, tables_dir))


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair each state with the aircraft's next state, unless the time gap is too large."""
    return read_sequences(spark, tables_dir).select(*PAIR_COLUMNS)


def window_sequences(
    spark: SparkSession, tables_dir: str, window_size: int = 2
) -> DataFrame:
    """Build sliding windows of consecutive states, each with the next state as the target."""
    return build_sequences(read_history(spark, tables_dir), window_size).select(
        "target_state_id",
        "icao24",
        array(*window_columns("state_id", window_size)).alias("state_ids"),
        feature_matrix(window_size).alias("features"),
        "target_time",
        "target_latitude",
        "target_longitude",
        "target_on_ground",
    )


def recent_sequences(
    spark: SparkSession, tables_dir: str, limit: int = 12_000
) -> DataFrame:
    """Return the most recent sequences with row numbers in chronological order."""
    recent_df = get_latest_sequences(_sequence_keys(spark, tables_dir), limit)
    return number_limited_rows(recent_df, SEQUENCE_ORDER, "recent_pos").select(
        "state_id", "recent_pos", "icao24", "target_state_id", "target_time"
    )


def temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each sequence a chronological position and a subset: fit, validation or test."""
    split = split_by_time(_sequence_keys(spark, tables_dir))
    return split.rows.select(
        "state_id", "icao24", "target_time", "sequence_pos", "subset"
    )


def explain_sample(spark: SparkSession, tables_dir: str, size: int = 1000) -> DataFrame:
    """Draw a reproducible uniform sample of the test sequences."""
    test_df = split_by_time(_sequence_keys(spark, tables_dir)).test
    sample_df = draw_sample(test_df, size, ExplainSettings.seed)
    return number_limited_rows(sample_df, ["sequence_pos"], "sample_pos").select(
        "state_id", "icao24", "target_time", "sequence_pos", "sample_pos"
    )


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute balanced class weights for the on-ground label on the training set."""
    labelled_df = read_sequences(spark, tables_dir).select(
        *SEQUENCE_ORDER, "target_on_ground"
    )
    return compute_class_weights(split_by_time(labelled_df).training)


def feature_scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the median, mean and scale of each feature and target, and save them for scoring."""
    path = join(new_scratch_path(spark, "models"), PREPROCESSING_FILE)
    return fit_and_save_scales(_split(spark, tables_dir).training, path)


def scaled_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute and standardise all sequences for the model using training set statistics."""
    split = _split(spark, tables_dir)
    preprocessing = Preprocessing.fit(split.training, TrainingSettings())
    latitude_expr, longitude_expr = preprocessing.scaled_targets()
    return split.rows.selectExpr(
        "state_id",
        "subset",
        f"array({', '.join(preprocessing.scaled_features())}) as features",
        f"{latitude_expr} as scaled_delta_latitude",
        f"{longitude_expr} as scaled_delta_longitude",
        "target_on_ground",
    )


def track_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise how much usable training history each aircraft has."""
    return compute_track_statistics(read_history(spark, tables_dir))


def inference_windows(
    spark: SparkSession, tables_dir: str, window_size: int = 2
) -> DataFrame:
    """Build an inference request from each aircraft's latest states, or report the skip reason."""
    return model_requests(read_history(spark, tables_dir), window_size)


def _sequence_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sequences(spark, tables_dir).select("state_id", *SEQUENCE_ORDER)


def _split(spark: SparkSession, tables_dir: str) -> DatasetSplit:
    return split_by_time(read_sequences(spark, tables_dir))

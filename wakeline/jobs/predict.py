"""Batch scoring of every aircraft in the latest snapshot."""

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wakeline.functions.literals import complex_literal
from wakeline.functions.text import display_name
from wakeline.jobs.preprocess import Processed
from wakeline.learning.predictor import PREDICTION_COLUMNS, Predictor
from wakeline.learning.serving import predict_aircraft
from wakeline.operators.aircraft import distinct_aircraft, states_of
from wakeline.operators.balance import Lookup, shuffles_sized_for
from wakeline.operators.history import with_state_id
from wakeline.sources.stored import StoredTable
from wakeline.sources.workspace import cached

BATCH_PATTERN = "batch_offline_prediction"
_PREDICTED = "predicted"
_SKIP_REASONS = {
    "not_found": "The history has no state of this aircraft with a time of contact.",
    "too_short": "The history has fewer states of this aircraft than the models' window.",
    "no_position": "The latest state of this aircraft has no position.",
}


class PredictionBatch:
    """The current prediction batch in a directory. Its rows and metadata are committed together."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = StoredTable(spark, folder, partition=col("status"))

    @property
    def header(self) -> dict[str, Any]:
        """Metadata: timestamp, source snapshot, model generation, predicted and skipped counts."""
        return self.table.notes

    def predictions(self) -> DataFrame:
        return self.table.read([_PREDICTED]).drop("status", "reason")

    def skipped(self) -> DataFrame:
        return self.table.read(_SKIP_REASONS).select("icao24", "status", "reason")


def predict_latest_snapshot(
    spark: SparkSession, processed_dir: str, models_dir: str, output_dir: str
) -> PredictionBatch:
    """Run ``predict_snapshot`` on the latest snapshot and the history in ``processed_dir``."""
    processed = Processed.open(spark, processed_dir)
    snapshot = with_state_id(processed.newest_snapshot())
    history = with_state_id(processed.history.states())
    return predict_snapshot(snapshot, history, models_dir, output_dir)


def predict_snapshot(
    snapshot: DataFrame,
    history: DataFrame,
    models_dir: str,
    output_dir: str,
    **tags: Any
) -> PredictionBatch:
    """Score all aircraft in a snapshot with the saved models and overwrite the previous batch.

    ``tags`` are added to the batch metadata.
    """
    spark = snapshot.sparkSession
    predictor = Predictor.load(spark, models_dir)
    batch = PredictionBatch(spark, output_dir)
    with shuffles_sized_for(history), cached(
        _build_batch_predictions(snapshot, history, predictor)
    ) as batch_df:
        counts = dict(batch_df.groupBy("status").count().collect())
        batch.table.replace(
            batch.table.clustered(batch_df),
            status="available",
            pattern=BATCH_PATTERN,
            generated_at_utc=datetime.now(UTC).isoformat(),
            source_snapshot=snapshot.agg(F.max("source_snapshot")).first()[0],
            count=counts.get(_PREDICTED, 0),
            skipped_count=sum(counts.get(status, 0) for status in _SKIP_REASONS),
            model_generation=predictor.generation,
            **tags,
        )
    return batch


def _build_batch_predictions(
    snapshot: DataFrame, history: DataFrame, predictor: Predictor
) -> DataFrame:
    aircraft = Lookup(distinct_aircraft(snapshot))
    # A snapshot covers few of the aircraft in a long history, so filter to avoid sorting the rest.
    return predict_aircraft(
        aircraft.rows, states_of(aircraft, history), predictor
    ).select(
        "icao24",
        "state_id",
        display_name().alias("callsign"),
        col("outcome").alias("status"),
        *PREDICTION_COLUMNS,
        complex_literal(_SKIP_REASONS, "map<string,string>")[col("outcome")].alias(
            "reason"
        ),
    )

"""The persistent model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from wakeline.concurrency import run_concurrently
from wakeline.functions.coerce import floor_to_interval
from wakeline.operators.history import DAY_S
from wakeline.operators.registry import (
    get_accepted_changes,
    combine_stages,
    get_current_stages,
    get_rejected_changes,
)
from wakeline.sources.files import join
from wakeline.sources.keyed import KeyedTable

LEDGER_PERIOD_S = 7 * DAY_S
_MODEL_KEY_COLUMNS = ["site_id", "model_key"]
_CHANGE_KEY_COLUMNS = [*_MODEL_KEY_COLUMNS, "change_id", "updated_at"]


class ModelRegistry:
    """Tables of current ``stages``, a ``ledger`` of accepted changes, and ``rejected`` changes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        partition = floor_to_interval(unix_seconds("updated_at"), LEDGER_PERIOD_S).cast(
            "string"
        )
        self.stages = KeyedTable(spark, join(path, "stages"), _MODEL_KEY_COLUMNS)
        self.ledger = KeyedTable(
            spark, join(path, "ledger"), _CHANGE_KEY_COLUMNS, partition
        )
        self.rejected = KeyedTable(spark, join(path, "rejected"), ["change_id"])

    def apply(self, changes_df: DataFrame) -> DataFrame:
        """Apply the requested stage changes and return the current stages.

        The ledger deduplicates changes, so order and replays do not matter. Only the weekly
        partitions of the given changes are read. Any later call completes an interrupted one.
        """
        run_concurrently(
            self._spark,
            lambda: self._accept(get_accepted_changes(changes_df)),
            lambda: self.rejected.upsert(get_rejected_changes(changes_df).distinct()),
        )
        return self.stages.read()

    def _accept(self, accepted_df: DataFrame) -> None:
        self._catch_up()
        partitions = self.ledger.partitions_of(accepted_df)
        new_df = accepted_df.distinct()
        if self.ledger.exists:
            new_df = new_df.join(
                self.ledger.read(partitions), _CHANGE_KEY_COLUMNS, "left_anti"
            )
        batch_id = self.ledger.version + 1
        entries_df = new_df.select(*accepted_df.columns, lit(batch_id).alias("intake"))
        self.ledger.upsert(entries_df, intake=batch_id, periods=partitions)
        self._catch_up()

    def _catch_up(self) -> None:
        """Merge the latest ledger batch into ``stages``, unless its metadata shows it's applied."""
        batch_id = self.ledger.notes.get("intake")
        if batch_id == self.stages.notes.get("intake"):
            return
        entries_df = self.ledger.read(self.ledger.notes["periods"]).filter(
            col("intake") == batch_id
        )
        stages_df = get_current_stages(entries_df)
        if self.stages.exists:
            existing_df = self.stages.read().join(
                entries_df, _MODEL_KEY_COLUMNS, "left_semi"
            )
            stages_df = combine_stages(stages_df.unionByName(existing_df))
        self.stages.upsert(stages_df, intake=batch_id)

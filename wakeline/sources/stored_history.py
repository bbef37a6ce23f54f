"""The history table shared by preprocessing, upserts and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.operators.history import (
    history_partition,
    with_upsert_flags,
    cast_history_timestamps,
)
from wakeline.schema import HISTORY_COLUMNS, HISTORY_KEY
from wakeline.sources.keyed import KeyedTable

# States from a file carry their position in it; states from the feed, an arrival sequence number.
_DELIVERY_COLUMN_TYPES = {"pos": "int", "state_id": "bigint"}


class StoredHistory(KeyedTable):
    """One row per state (history columns, ``pos``, ``state_id``), partitioned by contact hour."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str | None = None
    ) -> None:
        super().__init__(spark, path, HISTORY_KEY, history_partition(), file_format)

    def states(self) -> DataFrame:
        """Read the history in the flattened-file schema: with ``pos``, without ``state_id``."""
        return self.read().drop("state_id")

    def rebuild(self, history: DataFrame) -> None:
        """Replace the entire table with ``history``, sorted by contact time."""
        sort_columns = ["last_contact", "source_snapshot", "pos"]
        self.replace(self.in_order(_conform_to_schema(history), sort_columns))

    def compare(self, batch: DataFrame) -> DataFrame:
        """Flag rows with ``is_known`` (key exists) and ``is_later`` (newer than any stored row)."""
        incoming = _conform_to_schema(batch)
        if not self.parts:
            return incoming.selectExpr("*", "false as is_known", "true as is_later")
        return with_upsert_flags(incoming, self.near(incoming))

    def overwrite(self, batch: DataFrame) -> None:
        """Upsert the batch, replacing stored states that have the same key."""
        self.upsert(_conform_to_schema(batch))


def _conform_to_schema(history: DataFrame) -> DataFrame:
    missing_columns = {
        name: dtype
        for name, dtype in _DELIVERY_COLUMN_TYPES.items()
        if name not in history.columns
    }
    padded = history.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing_columns.items()}
    )
    return cast_history_timestamps(padded).select(
        *HISTORY_COLUMNS, *_DELIVERY_COLUMN_TYPES
    )

"""Readers for externally written history: Parquet, or plain CSV files with identical headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    nanvl,
    struct,
)

from wakeline.functions.coerce import from_text
from wakeline.schema import HISTORY_TYPES
from wakeline.sources.workspace import materialize


def read_history_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``.parquet`` or CSV history without casting. CSV columns are read as strings."""
    if path.rstrip("/").lower().endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.csv(path, header=True, escape='"')


def read_typed_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a history file and cast it to the training types. Invalid values become null.

    If the file has no ``state_id`` column, its row order is used as the arrival order.
    """
    raw_df = read_history_file(spark, path)
    typed_columns = {
        name: _coerce_column(name, source_type)
        for name, source_type in raw_df.dtypes
        if name in HISTORY_TYPES
    }
    if "state_id" in raw_df.columns:
        return raw_df.withColumns(
            typed_columns | {"state_id": col("state_id").cast("bigint")}
        )
    row_position = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    return materialize(raw_df.withColumns(typed_columns | {"state_id": row_position}))


def _coerce_column(name: str, source_type: str) -> Column:
    value = col(name)
    target_type = HISTORY_TYPES[name]
    if source_type == "string":
        convert = from_json if target_type.startswith("array") else from_text
        return convert(value, target_type)
    if source_type in ("float", "double"):
        value = nanvl(value, lit(None))
    return value.try_cast(target_type)

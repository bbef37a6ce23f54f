"""Build literals and small local DataFrames, each sent to the JVM in a single call."""

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, array_compact, from_json, inline, lit, when
from pyspark.sql.types import StructType

from wakeline.schema import to_ddl


def complex_literal(value: Any, data_type: str) -> Column:
    """Return an array, map or struct literal that Catalyst constant-folds before any task runs."""
    return from_json(lit(json.dumps(value)), data_type)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows that can be read without a Python worker."""
    column_names = StructType.fromDDL(schema).names
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        inline(complex_literal(records, f"array<struct<{schema}>>"))
    )


def collect_small_result(df: DataFrame) -> tuple[list[Row], DataFrame]:
    """Collect a small, fixed-size result once and return it as rows and as a local DataFrame."""
    rows = df.collect()
    return rows, create_local_df(df.sparkSession, rows, to_ddl(dict(df.dtypes)))


def texts(values: Iterable[str]) -> Column:
    """Return an ``array<string>`` literal."""
    return complex_literal(list(values), "array<string>")


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )

"""Column helpers shared by the text operators."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from wakeline.llm.arrays import bounded_slices, byte_lengths
from wakeline.shipping import ship_library

# Bytes of text a task processes per batch, which bounds the size of its temporary arrays.
BATCH_BYTES = 2 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to workers and cap the Arrow batch size unless a limit is already set.

    By default Spark sends 10,000 documents per batch, held off-heap by both the JVM and Python.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, 8_000_000)


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to the Arrow schema used for task output."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``BATCH_BYTES`` of ``text``, or one oversized row."""
    for batch in batches:
        for batch_slice in _iter_batch_slices(batch["text"]):
            yield batch[batch_slice]


def apply_per_batch(
    func: Callable[..., pa.Array], *cols: Column, result: str
) -> Column:
    """Apply a vectorised function in batches bounded by the size of the first column.

    The first column must contain non-null binary values or lists.
    """
    prepare_workers(SparkSession.active())
    result_type = to_arrow_type(DataType.fromDDL(result))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for batch_slice in _iter_batch_slices(arrays[0]):
                yield func(*[values[batch_slice] for values in arrays]).cast(
                    result_type
                )

    return arrow_udf(process_batches, result)(*cols)


def apply_per_document(func: Callable[..., Any], *cols: Column, result: str) -> Column:
    """Apply a row-at-a-time function using ``apply_per_batch``."""
    result_type = to_arrow_type(DataType.fromDDL(result))

    def process_documents(*batch: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *[values.to_pylist() for values in batch]), result_type
        )

    return apply_per_batch(process_documents, *cols, result=result)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns of the same name in place.

    The struct is passed through ``explode`` so that downstream filters do not recompute it.
    """
    name = unique_column_name(df, "fields")
    exploded_df = df.withColumn(name, explode(array(struct)))
    fields = exploded_df.schema[name].dataType.names
    return exploded_df.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _iter_batch_slices(values: pa.Array) -> Iterator[slice]:
    is_list = isinstance(values, pa.ListArray)
    sizes = values.value_lengths().to_numpy() if is_list else byte_lengths(values)
    yield from bounded_slices(sizes, BATCH_BYTES)
    # Spark reuses Python workers, and Arrow would otherwise retain peak memory while they are idle.
    pa.default_memory_pool().release_unused()

"""Readers for the input tables, each a ``<name>.parquet`` file or directory in one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wakeline.schema import TABLE_SCHEMAS
from wakeline.sources.files import join, limit_listing_parallelism

# Cap the files per micro-batch so that stopping partway through a backlog loses little work.
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        join(tables_dir, f"{name}.parquet")
    )


def read_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read every delivered aircraft state, including duplicates."""
    return read_table(spark, tables_dir, "state_vectors")


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = file_stream(spark, TABLE_SCHEMAS[name], files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob matching only that file.
    return reader.parquet(join(tables_dir, f"{{{name}}}.parquet"))


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Return a stream reader that picks up files regardless of their modification time."""
    limit_listing_parallelism(spark)
    options = {"maxFileAge": "36500d", "maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options)

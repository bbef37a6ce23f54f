"""Maintenance of stored tables. Run only when there are no concurrent writers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.literals import create_local_df
from wakeline.sources.stored import StoredTable


def maintain_tables(spark: SparkSession, table_dirs: Sequence[str]) -> DataFrame:
    """Compact each table and return its obsolete paths in the ``superseded`` column.

    Nothing is deleted: running queries may still read those paths, so expiring them is left to the
    storage retention policy.
    """
    rows = []
    for table_dir in table_dirs:
        table = StoredTable(spark, table_dir)
        if not table.exists:
            raise FileNotFoundError(f"{table_dir} is no stored table")
        table.compact()
        rows += [(table_dir, path) for path in table.superseded()]
    return create_local_df(spark, rows, "stored_table string, superseded string")

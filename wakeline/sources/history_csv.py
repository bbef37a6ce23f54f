r"""CSV reader and writer that round-trip data losslessly.

Null is written as ``\N`` to distinguish it from an empty string. Backslashes, line breaks and
percent signs in strings are percent-encoded, so no value collides with the null marker and each
record stays on one line, which keeps the files splittable. Arrays and structs are stored as JSON.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, from_json, to_json
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}
_ESCAPED_CHARS = "%\\\n\r\0"
_NESTED_TYPES = (ArrayType, StructType)


def create_csv_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Encode string and nested columns and return a writer for CSV files with a header."""
    encoded_columns = {}
    for field in df.schema:
        if isinstance(field.dataType, _NESTED_TYPES):
            encoded_columns[field.name] = to_json(field.name)
        elif isinstance(field.dataType, StringType) and field.name not in partition_by:
            encoded_columns[field.name] = expr(_encode(field.name))
    return df.withColumns(encoded_columns).write.format("csv").options(**_CSV_OPTIONS)


def read_csv(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files written with ``create_csv_writer`` and decode them to the original schema."""
    csv_fields, decoded_columns = [], {}
    for field in schema:
        is_nested = isinstance(field.dataType, _NESTED_TYPES)
        csv_fields.append(
            StructField(field.name, StringType() if is_nested else field.dataType)
        )
        if is_nested:
            decoded_columns[field.name] = from_json(field.name, field.dataType)
        elif isinstance(field.dataType, StringType):
            decoded_columns[field.name] = expr(_decode(field.name))
    reader = spark.read.schema(StructType(csv_fields)).options(
        **_CSV_OPTIONS, mode="FAILFAST"
    )
    return reader.csv(list(folders)).withColumns(decoded_columns)


def _encode(sql_expr: str) -> str:
    for code in map(ord, _ESCAPED_CHARS):
        sql_expr = f"replace({sql_expr}, char({code}), '%{code:02X}')"
    return sql_expr


def _decode(sql_expr: str) -> str:
    for code in map(ord, reversed(_ESCAPED_CHARS)):
        sql_expr = f"replace({sql_expr}, '%{code:02X}', char({code}))"
    return sql_expr

"""Strict parsing of strings that must contain exactly one JSON value."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, expr, from_json, inline, lit

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def parse_documents(df: DataFrame, column: str, fields: str | None = None) -> DataFrame:
    """Replace a JSON string column with a parsed variant, or a struct if ``fields`` is given.

    Truncated, malformed or mistyped input becomes null. Spark's parser ignores anything after the
    first value, so trailing content is detected by wrapping the input in an array whose second
    element is a random sentinel. The result is projected through a generator (``inline``) so that
    downstream filters do not parse the JSON again.

    For duplicate keys, the last value is kept. Spark only exposes this as a session config, which
    this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = uuid.uuid4().hex
    if fields is None:
        element_type = "variant"
        sentinel_expr = "try_variant_get(get(_values, 1), '$._end', 'string')"
    else:
        element_type = f"struct<{fields}, _end: string>"
        sentinel_expr = "get(_values, 1)._end"
    envelope = concat(lit('{"_values":['), column, lit(f',{{"_end":"{sentinel}"}}]}}'))
    parsed = from_json(
        envelope,
        f"_values array<{element_type}>, _corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = f"{sentinel_expr} = '{sentinel}' and _corrupt is null"
    return (
        df.select("*", inline(array(parsed)))
        .withColumn(column, expr(f"if({is_valid}, _values[0], null)"))
        .drop("_values", "_corrupt")
    )

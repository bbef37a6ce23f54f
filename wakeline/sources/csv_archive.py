"""Parsing of archived CSV history files, stored one file per row, each with its own header.

Spark's CSV reader requires one schema for all files, so this module matches columns by name. Each
file's header is resolved once, and only the resulting column positions are attached to its lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    array_position,
    array_size,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from wakeline.functions.coerce import from_text
from wakeline.functions.literals import texts
from wakeline.operators.balance import explode_files
from wakeline.schema import (
    FEATURES,
    FLAGS,
    HISTORY_COLUMNS,
    HISTORY_TYPES,
    MEASURES,
    TRACK_COLUMNS,
)

NORMALIZED_COLUMNS = (
    "icao24",
    "callsign",
    "origin_country",
    "squawk",
    "time_position",
    "last_contact",
    *MEASURES,
    "position_source",
    "snapshot_time",
    *FLAGS,
    "event_time_utc",
)

_QUOTED_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)"?+'
_FIELD_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*+)"


def parse_header_names() -> Column:
    """Parse column names from the first line of ``content``; an empty line gives an empty array."""
    line = regexp_replace(substring_index("content", "\n", 1), r"\r\z", "")
    return when(line == "", array()).otherwise(_split_fields(line))


def check_headers(exports: DataFrame) -> DataFrame:
    """Check each file's header for the columns required for training."""
    header = col("header")
    missing_columns = array_except(texts(TRACK_COLUMNS), header)
    return exports.withColumn("header", parse_header_names()).select(
        "export_id",
        array_size(header).alias("column_count"),
        (header == texts(HISTORY_COLUMNS)).alias("order_ok"),
        missing_columns.alias("missing_required"),
        array_intersect(texts(FEATURES), header).alias("features"),
        (array_size(missing_columns) == 0).alias("trainable"),
    )


def parse_text_records(exports: DataFrame) -> DataFrame:
    """Parse each data line into a row with the history columns as strings.

    Missing and empty fields are null. Only the first row of each file has ``header`` set. A file
    with no data lines yields one header-only row, with null ``line_no`` and history columns.
    """
    field_exprs = [
        f"nullif(get(fields, places[{i}] - 1), '') as {name}"
        for i, name in enumerate(HISTORY_COLUMNS)
    ]
    positions = transform(
        texts(HISTORY_COLUMNS), lambda name: array_position("header", name).cast("int")
    )

    def explode_with_positions(files: DataFrame) -> DataFrame:
        exploded = _explode_data_lines(
            _with_header(files).withColumn("places", positions)
        )
        return exploded.withColumn("header", expr("if(index > 0, null, header)"))

    lines = explode_files(exports, explode_with_positions, "export_id", "index")
    parsed_lines = lines.withColumn("fields", _split_fields(col("line")))
    return parsed_lines.selectExpr(
        "export_id", "header", "index + 1 as line_no", *field_exprs
    )


def parse_typed_records(exports: DataFrame) -> DataFrame:
    """Cast the data rows from ``parse_text_records`` to the types used for training."""
    casts = [
        from_text(col(name), HISTORY_TYPES[name]).alias(name)
        for name in NORMALIZED_COLUMNS
    ]
    return (
        parse_text_records(exports)
        .filter("line_no is not null")
        .select("export_id", "line_no", *casts)
    )


def field_counts(exports: DataFrame, excluded_columns: Sequence[str]) -> DataFrame:
    """Count ``lines`` per file, header column (``column_name``) and value (``text``).

    Every column not in ``excluded_columns`` has at least one row; empty fields are null. Each file
    also has a row with a null ``column_name`` that holds its total number of data lines.
    """

    def locate_column(name: Column) -> Column:
        return struct(
            name.alias("column_name"), array_position("header", name).alias("at")
        )

    def explode_with_columns(files: DataFrame) -> DataFrame:
        names = array_except("header", texts(excluded_columns))
        columns = transform(
            array_append(names, lit(None).cast("string")), locate_column
        )
        return _explode_data_lines(
            _with_header(files).withColumn("columns", columns).drop("header")
        )

    lines = explode_files(exports, explode_with_columns, "export_id", "index")
    parsed_lines = lines.withColumn("fields", _split_fields(col("line")))
    return (
        parsed_lines.select("export_id", "fields", inline("columns"))
        .groupBy(
            "export_id",
            "column_name",
            expr("nullif(get(fields, int(at - 1)), '') as text"),
        )
        .agg(count("fields").alias("lines"))
    )


def read_csv_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files into the archive layout: one row per file, with its path as ``export_id``."""
    files = spark.read.text(list(paths), wholetext=True)
    return files.selectExpr("_metadata.file_path as export_id", "value as content")


def _with_header(exports: DataFrame) -> DataFrame:
    """Add ``header`` through ``explode`` so it is parsed once per file, not once per column."""
    header = explode(array(parse_header_names())).alias("header")
    return exports.select("export_id", "content", header)


def _explode_data_lines(files: DataFrame) -> DataFrame:
    return files.select(
        "*", posexplode_outer(_split_data_lines()).alias("index", "line")
    ).drop("content")


def _split_data_lines() -> Column:
    lines = split(replace("content", lit("\r\n"), lit("\n")), "\n")
    return F.filter(lines, lambda line, i: (i > 0) & (line != ""))


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields, with a fast path for the common case of no quotes."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)

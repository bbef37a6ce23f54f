"""Parse raw snapshots: JSON documents with a poll timestamp and one positional array per state.

Input DataFrames have one row per file, with ``file_name`` and ``payload`` columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    expr,
    forall,
    from_json,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from wakeline.functions.coerce import epoch_to_timestamp, flag, from_text, whole_number
from wakeline.functions.json_values import json_array, json_type, json_string
from wakeline.functions.text import trimmed
from wakeline.operators.balance import explode_files
from wakeline.schema import HISTORY_COLUMNS, STATE_TYPES
from wakeline.sources.json_documents import parse_documents

DOCUMENT_FIELDS = "time: variant, states: array<variant>"
_SNAPSHOT_NAME_PATTERN = r"(?d)\Astates_(.+)\.json\z"
# Patterns for JSON values that are guaranteed to match a column's type without overflowing it.
_FAST_PATH_FIELD_PATTERNS = {
    "string": r'"[^"\\]*+"',
    "bigint": r"\d{1,18}+",
    "int": r"\d{1,9}+",
    "double": r"-?+[\d.]{1,40}+",
    "boolean": "true|false",
    "array<int>": r"\[(?:\d{1,9}+(?:,\d{1,9}+)*+)?+\]",
}
_FAST_PATH_STATE_PATTERN = r"\A\[{}\]\z".format(
    ",".join(
        f"(?:{_FAST_PATH_FIELD_PATTERNS[data_type]}|null)"
        for data_type in STATE_TYPES.values()
    )
)
_FIELD_EXTRACT_PATTERN = r'[\[,]("[^"]*+"|\[[^\]]*+\]|[^,\]]++)'


def snapshot_id(file_name: Column | str = "file_name") -> Column:
    """The ``<id>`` of ``states_<id>.json``; null for any other name."""
    return nullif(regexp_extract(file_name, _SNAPSHOT_NAME_PATTERN, 1), lit(""))


def snapshot_file_name(identifier: str) -> str:
    """Build the file name for a snapshot ID. This is the inverse of ``snapshot_id``."""
    return f"states_{identifier}.json"


def has_snapshot_name() -> Column:
    """Return a predicate that checks ``file_name`` against the snapshot naming pattern."""
    return col("file_name").rlike(_SNAPSHOT_NAME_PATTERN)


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status and its counts of total and malformed entries.

    The status is ``bad_name``, ``unreadable``, ``empty`` or ``ok``.
    """
    field_counts = transform(
        "payload.states", lambda entry: array_size(json_array(entry))
    )
    is_valid = has_snapshot_name() & col("payload").isNotNull()
    field_counts_df = parse_documents(files, "payload", DOCUMENT_FIELDS).select(
        "file_name",
        snapshot_id().alias("snapshot_id"),
        when(is_valid, coalesce(field_counts, array())).alias("widths"),
    )
    expected_count = len(STATE_TYPES)
    return field_counts_df.selectExpr(
        "file_name",
        "snapshot_id",
        """case when snapshot_id is null then 'bad_name' when widths is null then 'unreadable'
                when array_size(widths) = 0 then 'empty' else 'ok' end as status""",
        "bigint(array_size(widths)) as entries",
        f"bigint(array_size(filter(widths, width -> width < {expected_count}))) as short_entries",
        f"bigint(array_size(filter(widths, width -> width > {expected_count}))) as long_entries",
        "bigint(array_size(filter(widths, width -> width is null))) as bad_entries",
    )


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's snapshot time, state count, and first and last ``icao24``."""

    def get_icao24_at(position: int) -> Column:
        return json_string(try_element_at("payload.states", lit(position)), "$[0]")

    return parse_documents(files, "payload", DOCUMENT_FIELDS).select(
        "file_name",
        whole_number(col("payload.time").cast("string")).alias("snapshot_time"),
        zeroifnull(array_size("payload.states")).cast("long").alias("records"),
        get_icao24_at(1).alias("first_icao24"),
        get_icao24_at(-1).alias("last_icao24"),
    )


def flatten_files(files: DataFrame) -> DataFrame:
    """Return one typed row per state, with the history columns and its in-file index ``pos``."""
    return select_states(parse_files(files))


def select_states(parsed_df: DataFrame) -> DataFrame:
    """Filter the output of ``parse_files`` to state rows."""
    return parsed_df.filter("pos is not null")


def select_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``reason`` for unreadable files in the output of ``parse_files``."""
    return parsed_df.filter("pos is null").select(
        col("source_snapshot").alias("file_name"),
        lit("not one complete JSON object with a list of states").alias("reason"),
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse validly named files into states. An unreadable file yields one row with null ``pos``."""
    entries_df = explode_files(
        files.filter(has_snapshot_name()), _explode_entries, "source_snapshot", "pos"
    )
    # Fast path: one regex validates a whole state. Non-matching states are coerced field by field.
    fallback_fields = when(
        ~col("entry.json").rlike(_FAST_PATH_STATE_PATTERN),
        json_array(col("entry.value")),
    )
    # Extracting all fields as strings at once is several times faster than casting each variant.
    field_strings = when(
        isnull("odd_slots"),
        regexp_extract_all("entry.json", lit(_FIELD_EXTRACT_PATTERN)),
    ).otherwise(from_json("entry.json", "array<string>"))
    raw_fields_df = entries_df.withColumn("odd_slots", fallback_fields).withColumn(
        "texts", field_strings
    )
    typed_columns = {
        name: _parse_field(index, data_type)
        for index, (name, data_type) in enumerate(STATE_TYPES.items())
    }
    derived_columns = {
        "callsign": trimmed("callsign"),
        "snapshot_time_utc": epoch_to_timestamp(col("snapshot_time")),
        "event_time_utc": epoch_to_timestamp(col("last_contact")),
    }
    return (
        raw_fields_df.withColumns(typed_columns)
        .withColumns(derived_columns)
        .select(*HISTORY_COLUMNS, "pos")
    )


def _explode_entries(files: DataFrame) -> DataFrame:
    documents_df = parse_documents(files, "payload", DOCUMENT_FIELDS).select(
        col("file_name").alias("source_snapshot"),
        whole_number(col("payload.time").cast("string")).alias("snapshot_time"),
        isnull("payload").alias("is_unreadable"),
        "payload.states",
    )
    states_with_json = transform(
        "states",
        lambda entry: struct(entry.alias("value"), to_json(entry).alias("json")),
    )
    entries_df = documents_df.select(
        "*", posexplode_outer(states_with_json).alias("pos", "entry")
    )
    filtered_df = entries_df.filter("startswith(entry.json, '[') or is_unreadable")
    return filtered_df.drop("states", "is_unreadable")


def _parse_field(index: int, data_type: str) -> Column:
    variant = expr(f"get(odd_slots, {index})")
    text = expr(f"get(texts, {index})")
    fast_path = when(isnull("odd_slots"), _parse_field_fast(text, data_type))
    return fast_path.otherwise(_coerce_variant_field(variant, text, data_type))


def _parse_field_fast(json_text: Column, data_type: str) -> Column:
    """Parse JSON that is null or matches its type's pattern in ``_FAST_PATH_FIELD_PATTERNS``."""
    if data_type == "string":
        value = btrim(json_text, lit('"'))
    elif data_type == "array<int>":
        value = from_json(json_text, data_type)
    else:
        value = json_text.try_cast(data_type)
    return when(json_text != "null", value)


def _coerce_variant_field(slot: Column, text: Column, data_type: str) -> Column:
    """Coerce a field to ``data_type``, given its variant (``slot``) and string (``text``) forms."""
    if data_type == "string":
        return when(json_type(slot) == "STRING", text)
    if data_type == "boolean":
        is_string_or_boolean = json_type(slot).isin("STRING", "BOOLEAN")
        return when(is_string_or_boolean, flag(text)).otherwise(
            slot.try_cast(data_type)
        )
    if data_type == "array<int>":
        numbers = slot.try_cast(data_type)
        return when(
            text.rlike(r"\A\[[-\d,]*\]\z") & forall(numbers, isnotnull), numbers
        )
    return from_text(text, data_type)

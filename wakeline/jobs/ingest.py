"""Land the feed as raw snapshot files, and fall back to those files when a fetch fails."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from wakeline.functions.coerce import hours_between
from wakeline.functions.geo import inside
from wakeline.operators.balance import Lookup
from wakeline.operators.ordering import asof_join_running_max
from wakeline.schema import STATE_COLUMNS
from wakeline.settings import HOME_AREA, BoundingBox, Settings
from wakeline.sources.landing import LandingFolder
from wakeline.sources.named_files import write_chunked_files
from wakeline.sources.snapshots import describe_files, has_snapshot_name
from wakeline.sources.workspace import materialize

MAX_CACHE_AGE_HOURS = Settings.max_raw_age_hours
_HEAD, _STATE, _TAIL = range(3)


class FreshnessResult(NamedTuple):
    """Freshness of the latest landed snapshot: ``cached``, ``too_old`` or ``no_cache``."""

    decision: str
    cached_file: str | None
    age_hours: float | None

    @property
    def proceed(self) -> bool:
        return self.decision == "cached"


def land_area(
    feed_df: DataFrame, raw_dir: str, bbox: BoundingBox = HOME_AREA
) -> DataFrame:
    """Write one JSON file per snapshot with its states inside ``bbox``, and return file summaries.

    Documents are never assembled in memory: the header, states and footer are sorted and
    serialized across the cluster. Existing files are left unchanged and summarized from their
    content; ``feed_differs`` flags files whose summary differs from the feed's.
    """
    renamed_df = feed_df.withColumnRenamed("source_snapshot", "file_name")
    state_id_in_bbox = when(inside(bbox), col("state_id"))
    documents = Lookup(
        renamed_df.groupBy("file_name").agg(
            F.max("snapshot_time").alias("snapshot_time"),
            count(state_id_in_bbox).alias("records"),
            F.min(state_id_in_bbox).alias("first_id"),
            F.max(state_id_in_bbox).alias("last_id"),
        )
    )
    states_df = documents.join_to(
        renamed_df.filter(inside(bbox)).drop("snapshot_time"), ["file_name"]
    )
    landing = LandingFolder(feed_df.sparkSession, raw_dir)
    existing_df = materialize(landing.listing()).join(
        documents.rows, "file_name", "left_semi"
    )
    write_chunked_files(_build_json_fragments(documents.rows, states_df), raw_dir)
    first_last_df = (
        states_df.filter("state_id in (first_id, last_id)")
        .groupBy("file_name")
        .agg(
            min_by("icao24", "state_id").alias("first_icao24"),
            max_by("icao24", "state_id").alias("last_icao24"),
        )
    )
    feed_stats_df = documents.rows.drop("first_id", "last_id").join(
        first_last_df, "file_name", "left"
    )
    stats = struct(*feed_stats_df.columns[1:])
    file_stats_df = describe_files(landing.read(existing_df)).select(
        "file_name", stats.alias("on_file")
    )
    return (
        feed_stats_df.join(file_stats_df, "file_name", "left")
        .withColumn("landed", coalesce("on_file", stats))
        .select("file_name", "landed.*", (col("landed") != stats).alias("feed_differs"))
    )


def _build_json_fragments(documents_df: DataFrame, states_df: DataFrame) -> DataFrame:
    envelope_df = documents_df.selectExpr(
        "*", f"explode(array({_HEAD}, {_TAIL})) as section"
    )
    body_df = states_df.selectExpr(
        "file_name", f"{_STATE} as section", "state_id", "first_id", *STATE_COLUMNS
    )
    fields_sql = ", ".join(f"cast({name} as variant)" for name in STATE_COLUMNS)
    text_sql = rf"""
        case section
            when {_HEAD} then
                format_string('{{"time": %d, "states": %s', snapshot_time, if(records > 0, '[', ''))
            when {_TAIL} then if(records > 0, '\n]}}\n', 'null}}\n')
            else if(state_id = first_id, '\n', ',\n') || to_json(array({fields_sql}))
        end"""
    sort_keys = ["file_name", "section", "state_id"]
    fragments_df = body_df.unionByName(
        envelope_df, allowMissingColumns=True
    ).repartitionByRange(*sort_keys)
    return fragments_df.sortWithinPartitions(*sort_keys).selectExpr(
        "file_name", f"{text_sql} as text"
    )


def decide_fallbacks(
    runs_df: DataFrame, files_df: DataFrame, max_age_hours: float = MAX_CACHE_AGE_HOURS
) -> DataFrame:
    """Decide if each run can proceed, using its own fetch or the latest file landed before it."""
    failed_df = runs_df.filter("fetch_ok is not true").select("run_id", "started_at")
    asof_df = asof_join_running_max(
        failed_df,
        "started_at",
        _get_cached_snapshots(files_df),
        "modified_at",
        "cached",
    )
    fallbacks_df = asof_df.select(
        "run_id", *_freshness_columns(col("started_at"), max_age_hours)
    )
    fetched_df = runs_df.filter("fetch_ok").select(
        "run_id", lit("fetched").alias("decision")
    )
    decisions_df = fallbacks_df.unionByName(fetched_df, allowMissingColumns=True)
    return decisions_df.withColumn("proceed", col("decision").isin("fetched", "cached"))


def check_freshness(
    files_df: DataFrame, now: datetime, max_age_hours: float
) -> FreshnessResult:
    """Apply the freshness rule of ``decide_fallbacks`` to a single run with no fetched data."""
    latest_df = (
        _get_cached_snapshots(files_df)
        .filter(col("modified_at") <= now)
        .agg(F.max("cached").alias("cached"))
    )
    return FreshnessResult(
        *latest_df.select(*_freshness_columns(lit(now), max_age_hours)).first()
    )


def _get_cached_snapshots(files_df: DataFrame) -> DataFrame:
    cached = struct("file_name", "modified_at").alias("cached")
    return files_df.filter(has_snapshot_name()).select("modified_at", cached)


def _freshness_columns(now: Column, max_age_hours: float) -> list[Column]:
    age = hours_between("cached.modified_at", now)
    decision = when(age <= max_age_hours, "cached").when(age > max_age_hours, "too_old")
    return [
        decision.otherwise("no_cache").alias("decision"),
        col("cached.file_name").alias("cached_file"),
        age.alias("age_hours"),
    ]

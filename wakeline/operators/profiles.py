"""Validate user alert threshold profiles and score states against each profile."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    sort_array,
    struct,
)

from wakeline.functions.attention import (
    DEFAULT_THRESHOLDS,
    alert_counts,
    traffic_priority,
)
from wakeline.operators.alerts import get_top_alerts, score_states
from wakeline.operators.ordering import number_rows
from wakeline.schema import MEASURES
from wakeline.settings import ALERT_RANGES
from wakeline.sources.workspace import materialize

# Maximum number of profiles evaluated per scan of the states; more profiles need more scans.
PROFILES_PER_SCAN = 1000
_AIRBORNE = "on_ground is not true"


def resolve_profiles(profiles: DataFrame) -> DataFrame:
    """Fill null thresholds with defaults and add ``is_valid``, true if all are in range."""
    filled = {
        name: coalesce(name, lit(value)) for name, value in DEFAULT_THRESHOLDS.items()
    }
    in_range = [col(name).between(*bounds) for name, bounds in ALERT_RANGES.items()]
    return profiles.withColumns(filled).withColumn("is_valid", reduce(and_, in_range))


def score_alerts_by_profile(
    states: DataFrame, profiles: DataFrame, profiles_per_scan: int = PROFILES_PER_SCAN
) -> DataFrame:
    """Return one scored row for each (state, resolved profile) pair that raises an alert.

    Profiles are exploded inside the task that reads the states, so the cross product feeds
    directly into the downstream aggregation and is never shuffled.
    """
    airborne = states.filter(_AIRBORNE)
    exploded_batches = []
    for batch in _blocks(profiles, profiles_per_scan):
        profile_array = batch.agg(
            collect_list(struct("profile_id", *ALERT_RANGES))
        ).scalar()
        with_profiles = airborne.withColumn("profiles", profile_array)
        exploded_batches.append(
            with_profiles.select(*states.columns, inline("profiles"))
        )
    thresholds = {name: col(name) for name in ALERT_RANGES}
    scored = score_states(reduce(DataFrame.unionByName, exploded_batches), thresholds)
    return scored.filter("attention_score >= attention_threshold")


def build_profile_briefings(snapshot: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each profile's alert counts, queue and priority for a snapshot (null if invalid)."""
    resolved = resolve_profiles(profiles)
    valid_profiles = resolved.filter("is_valid")
    alerts = score_alerts_by_profile(snapshot, valid_profiles)
    ordered_ids = sort_array(collect_list(struct("queue_pos", "state_id")))["state_id"]
    queues = get_top_alerts(alerts, "profile_id").groupBy("profile_id")
    briefings = (
        valid_profiles.select("profile_id", "is_valid")
        .join(alerts.groupBy("profile_id").agg(*alert_counts()), "profile_id", "left")
        .join(queues.agg(ordered_ids.alias("attention_queue")), "profile_id", "left")
        .fillna(0, ["attention_count", "critical_count"])
        .withColumn("attention_queue", coalesce("attention_queue", array()))
        .withColumn("priority", traffic_priority())
    )
    invalid_profiles = resolved.filter("not is_valid").select("profile_id", "is_valid")
    return briefings.unionByName(invalid_profiles, allowMissingColumns=True)


def count_alerts_by_profile(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the alerts each valid profile would have raised over the history."""
    valid_profiles = resolve_profiles(profiles).filter("is_valid")
    airborne = materialize(
        history.filter(_AIRBORNE).select("icao24", "on_ground", *MEASURES)
    )
    profile_counts = (
        score_alerts_by_profile(airborne, valid_profiles)
        .groupBy("profile_id")
        .agg(*alert_counts(), count_distinct("icao24").alias("alerted_aircraft"))
    )
    return (
        valid_profiles.select("profile_id")
        .join(profile_counts, "profile_id", "left")
        .fillna(0)
        .withColumn("airborne_states", airborne.agg(count("*")).scalar())
        .selectExpr(
            "profile_id",
            "airborne_states",
            "attention_count - critical_count as watch_states",
            "critical_count as critical_states",
            "alerted_aircraft",
            "try_divide(attention_count, airborne_states) as alert_rate",
        )
    )


def _blocks(profiles: DataFrame, size: int) -> list[DataFrame]:
    """Split the profiles into batches of at most ``size`` rows."""
    if profiles.count() <= size:
        return [profiles]
    numbered, total = number_rows(profiles, ["profile_id"], "place")
    return [
        numbered.filter(col("place").between(n + 1, n + size))
        for n in range(0, total, size)
    ]

"""DuckDB reference queries for the output of ``streams`` once all input is processed."""

from wakeline.plans.audits_sql import SHADOW_COMPARE
from wakeline.plans.quality_sql import build_column_checks_sql
from wakeline.plans.sequences_sql import TRAINING_SEQUENCES
from wakeline.plans.shared_sql import (
    NORMALIZED_ICAO24,
    HISTORY,
    STATE_COLUMNS_SQL,
    with_attention_scores,
)

STREAM_HISTORY = f"select state_id, {STATE_COLUMNS_SQL}, source_snapshot from {HISTORY}"

STREAM_LATEST_STATE = f"""
    select id as icao24, state_id, last_contact, callsign, latitude, longitude, baro_altitude,
        velocity, on_ground, count(*) over (partition by id) as reports
    from (select *, {NORMALIZED_ICAO24} as id from state_vectors)
    where id != '' and last_contact is not null
    qualify row_number() over (partition by id order by last_contact desc, state_id desc) = 1"""

STREAM_ALERTS = f"""
    select state_id, icao24, last_contact, source_snapshot, status, attention_score,
        matched_settings, recommended_action
    from {with_attention_scores("state_vectors")}
    where is_alert"""

STREAM_SEQUENCES = TRAINING_SEQUENCES

STREAM_TRAFFIC_WINDOWS = f"""
    select floor(last_contact / 300)::bigint * 300 as interval_start, count(*) as states,
        count(distinct icao24) as aircraft, count(*) filter (is_alert) as attention_count,
        count(*) filter (status = 'critical') as critical_count,
        case when critical_count > 0 then 'critical' when attention_count > 0 then 'elevated'
             else 'nominal' end as priority
    from {with_attention_scores("state_vectors")}
    where last_contact is not null
    group by interval_start"""

STREAM_TRACK_SEGMENTS = """
    with marked as (
        select *, last_contact - lag(last_contact) over (partition by icao24 order by last_contact)
            > 1800 as opens
        from state_vectors
        where icao24 is not null and last_contact is not null),
    numbered as (
        select *, count(*) filter (opens) over (partition by icao24 order by last_contact) segment
        from marked)
    select icao24, min(last_contact) as segment_start, max(last_contact) as segment_end,
        count(*) as reports, count(*) filter (on_ground) as ground_reports
    from numbered
    group by icao24, segment"""

STREAM_VALIDATION = build_column_checks_sql("state_vectors", "source_snapshot,")

STREAM_SHADOW_COMPARE = f"""
    select source_snapshot, model_version, count(*) filter (status = 'aligned') as aligned,
        count(*) filter (status = 'review') as review,
        count(*) filter (status = 'unavailable') as unavailable, avg(distance_m) as mean_distance_m
    from ({SHADOW_COMPARE})
    join (select distinct prediction_id, source_snapshot from stored_predictions)
        using (prediction_id)
    where state_id in (select state_id from state_vectors)
    group by all"""

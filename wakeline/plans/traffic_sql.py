"""DuckDB reference queries for ``traffic``."""

from wakeline.plans.operations_sql import MODEL_READINESS, MONITOR_REPORT
from wakeline.plans.shared_sql import (
    NORMALIZED_ICAO24,
    DISPLAY_NAME,
    HISTORY,
    LATEST_SNAPSHOT,
    with_attention_scores,
    with_forecast,
)

SNAPSHOT_SUMMARY = """
    select source_snapshot, max(snapshot_time) as snapshot_time, count(*) as row_count,
        count(distinct icao24) as aircraft, count(distinct origin_country) as countries,
        source_snapshot = max(source_snapshot) over () as is_newest
    from state_vectors
    group by source_snapshot"""

AREA_TRAFFIC = """
    select area_id,
        list_filter([if(lamin is null, 'lamin', null), if(lomin is null, 'lomin', null),
                     if(lamax is null, 'lamax', null), if(lomax is null, 'lomax', null)],
                    lambda name: name is not null) as missing_bounds,
        if(missing_bounds = [], count(state_id), null) as states,
        if(missing_bounds = [], count(distinct icao24), null) as aircraft,
        if(missing_bounds = [], count(distinct source_snapshot), null) as snapshots
    from watch_areas left join state_vectors
        on latitude between lamin and lamax and longitude between lomin and lomax
    group by area_id, lamin, lomin, lamax, lomax"""

ACTIVE_AIRCRAFT = f"""
    select source_snapshot, id as icao24,
        (row_number() over (partition by source_snapshot order by min(state_id)))::int active_pos,
        min(state_id) as first_state_id, count(*) as reports
    from (select *, {NORMALIZED_ICAO24} as id from state_vectors)
    where id != ''
    group by source_snapshot, id
    qualify active_pos <= 250"""

AIRCRAFT_HISTORY_LOOKUP = f"""
    select id as icao24,
        count(state_id) over (partition by id order by last_contact, state_id) as track_pos,
        state_id, last_contact, latitude, longitude, baro_altitude, on_ground
    from (select distinct {NORMALIZED_ICAO24} as id from prediction_requests where id != '')
    left join (select *, {NORMALIZED_ICAO24} as id from {HISTORY} where last_contact is not null)
        using (id)"""

KINEMATIC_FORECAST = f"""
    select state_id, forecast_latitude, forecast_longitude, forecast_altitude_m
    from {with_forecast("state_vectors")}"""

ATTENTION_SCORES = f"""
    select state_id, status, attention_score, matched_settings, recommended_action
    from {with_attention_scores("state_vectors")}"""

ATTENTION_QUEUE = f"""
    select source_snapshot,
        (row_number() over (snapshot order by attention_score desc, state_id))::int as queue_pos,
        state_id, icao24, status, attention_score,
        count(*) over snapshot as attention_count,
        count(*) filter (status = 'critical') over snapshot as critical_count
    from {with_attention_scores("state_vectors")}
    where is_alert
    window snapshot as (partition by source_snapshot)
    qualify queue_pos <= 10"""

_LAST_STATES = """(
    select * from state_vectors
    qualify row_number() over (partition by source_snapshot order by state_id desc) <= 150)"""

WATCH_LIST = f"""
    select source_snapshot, (row_number() over (snapshot order by state_id))::int as list_pos,
        state_id, {DISPLAY_NAME} as display_name, status, count(*) over snapshot as watch_count
    from {with_attention_scores(_LAST_STATES)}
    where is_alert
    window snapshot as (partition by source_snapshot)
    qualify list_pos <= 12"""

RADAR_POSITIONS = """
    select state_id, source_snapshot,
        40 + 820 * (longitude - min(longitude) over snapshot)
            / greatest(max(longitude) over snapshot - min(longitude) over snapshot, 0.001) as x,
        480 - 440 * (latitude - min(latitude) over snapshot)
            / greatest(max(latitude) over snapshot - min(latitude) over snapshot, 0.001) as y
    from state_vectors
    where latitude is not null and longitude is not null
    window snapshot as (partition by source_snapshot)"""

# The next three queries omit the free-text column.
FLIGHT_RECORD_FACTS = f"""
    select state_id, icao24, {DISPLAY_NAME} as callsign, origin_country, latitude, longitude,
        baro_altitude, velocity, on_ground, status, attention_score, matched_settings,
        recommended_action,
        if(forecast_latitude is null, null, struct_pack(
            latitude := forecast_latitude, longitude := forecast_longitude,
            altitude_m := forecast_altitude_m)) as forecast
    from {with_attention_scores(LATEST_SNAPSHOT)}"""

RECENT_FLIGHT_FACTS = f"{FLIGHT_RECORD_FACTS} order by state_id desc limit 150"

BRIEFING_FACTS = f"""
    with latest as (select run_id from job_runs order by started_at desc, run_id desc limit 1),
    counted as (
        select max(source_snapshot) as source_snapshot, count(*) as aircraft_count,
            count(*) filter (is_alert) as attention_count,
            count(*) filter (status = 'critical') as critical_count,
            coalesce(list(state_id order by attention_score desc, state_id) filter (is_alert), [])
                [:10] as attention_queue,
            coalesce(list(state_id order by attention_score desc, state_id), [])[:80] as traffic,
            (select m.status from ({MONITOR_REPORT}) m natural join latest) as monitoring_status,
            (select label from ({MODEL_READINESS}) natural join latest) as readiness
        from {with_attention_scores(LATEST_SNAPSHOT)})
    select *,
        case when aircraft_count = 0 then 'missing-data' when critical_count > 0 then 'critical'
             when attention_count > 0 then 'elevated'
             when monitoring_status = 'warn' then 'stale-data' else 'nominal' end as priority
    from counted"""

_VALID_PROFILES = """(
    select * replace (greatest(critical_threshold, attention_threshold) as critical_threshold)
    from (select profile_id, coalesce(low_altitude_m, 300) as low_altitude_m,
              coalesce(descent_rate_ms, -6) as descent_rate_ms,
              coalesce(unstable_vertical_rate_ms, 12) as unstable_vertical_rate_ms,
              coalesce(high_velocity_ms, 170) as high_velocity_ms,
              coalesce(attention_threshold, 45) as attention_threshold,
              coalesce(critical_threshold, 75) as critical_threshold
          from alert_profiles)
    where low_altitude_m between 50 and 3000 and descent_rate_ms between -50 and -0.1
        and unstable_vertical_rate_ms between 1 and 60 and high_velocity_ms between 20 and 400
        and attention_threshold between 1 and 100 and critical_threshold between 1 and 100)"""

PROFILE_BRIEFINGS = f"""
    with briefed as (
        select profile_id, count(state_id) as attention_count,
            count(*) filter (status = 'critical') as critical_count,
            coalesce(list(state_id order by attention_score desc, state_id) filter (is_alert), [])
                [:10] as attention_queue,
            case when critical_count > 0 then 'critical' when attention_count > 0 then 'elevated'
                 else 'nominal' end as priority
        from {_VALID_PROFILES}
        left join (select * from {with_attention_scores(LATEST_SNAPSHOT, _VALID_PROFILES)} where is_alert)
            using (profile_id)
        group by profile_id)
    select profile_id, priority is not null as is_valid, briefed.* exclude (profile_id)
    from alert_profiles left join briefed using (profile_id)"""

PROFILE_ALERT_RATES = f"""
    select profile_id, count(*) filter (status != 'ground') as airborne_states,
        count(*) filter (status = 'watch') as watch_states,
        count(*) filter (status = 'critical') as critical_states,
        count(distinct icao24) filter (is_alert) as alerted_aircraft,
        (watch_states + critical_states) / nullif(airborne_states, 0) as alert_rate
    from {_VALID_PROFILES} left join {with_attention_scores(HISTORY, _VALID_PROFILES)} using (profile_id)
    group by profile_id"""

_LATEST_STATES = f"""(
    select *, {NORMALIZED_ICAO24} as id from state_vectors where id != '' and last_contact is not null
    qualify row_number() over (partition by id order by last_contact desc, state_id desc) = 1)"""


def _to_display_string(expr: str) -> str:
    return f"coalesce(({expr})::varchar, 'None')"


# DuckDB formats numbers from 0.0001 up to 1e16 without an exponent, which covers real telemetry.
RISK_NARRATIVES = f"""
    select id as icao24, state_id,
        'Aircraft ' || id || ' from ' || {_to_display_string("origin_country")}
        || ' is at latitude ' || {_to_display_string("latitude")}
        || ' and longitude ' || {_to_display_string("longitude")}
        || '. Altitude is ' || {_to_display_string("coalesce(nullif(baro_altitude, 0), geo_altitude)")}
        || ' meters, velocity is ' || {_to_display_string("velocity")}
        || ' meters per second, vertical rate is ' || {_to_display_string("vertical_rate")}
        || '. The operational heuristic status is ' || status || ' because '
        || if(matched_settings = [], 'no rule matched', array_to_string(matched_settings, ', '))
        || '.' as narrative
    from {with_attention_scores(_LATEST_STATES)}"""

"""Shared fragments for the DuckDB queries, written for clarity and correctness rather than scale."""

from wakeline.schema import CATEGORIES, FEATURES, MEASURES, STATE_COLUMNS

STATE_COLUMNS_SQL = ", ".join(STATE_COLUMNS)
FEATURE_VECTOR = "[" + ", ".join(f"{name}::double" for name in FEATURES) + "]"


def trim_whitespace(expr: str) -> str:
    """Build a SQL expression that strips leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


NORMALIZED_ICAO24 = f"lower({trim_whitespace('icao24')})"
DISPLAY_NAME = f"coalesce(nullif({trim_whitespace('callsign')}, ''), icao24)"


def distance_m(start_prefix: str, end_prefix: str) -> str:
    """Build SQL for the haversine distance in metres between positions given by column prefix."""
    haversine = f"""abs(
        sin(radians({end_prefix}latitude - {start_prefix}latitude) / 2) ^ 2
        + cos(radians({start_prefix}latitude)) * cos(radians({end_prefix}latitude))
          * sin(radians({end_prefix}longitude - {start_prefix}longitude) / 2) ^ 2)"""
    return f"2 * 6371000 * atan2(sqrt({haversine}), sqrt(abs(1 - {haversine})))"


def with_forecast(states: str) -> str:
    """Build a subquery that adds dead-reckoning forecast columns to ``states``."""
    return f"""(
        select * exclude (step),
            latitude + step * cos(radians(true_track)) as forecast_latitude,
            longitude + step * sin(radians(true_track)) / greatest(0.05, cos(radians(latitude)))
                as forecast_longitude,
            case when step is not null then
                coalesce(nullif(baro_altitude, 0), geo_altitude) + 90 * coalesce(vertical_rate, 0)
            end as forecast_altitude_m
        from (select *, if(latitude + longitude + true_track is null, null, velocity * 90 / 111320)
                  as step
              from {states}))"""


_DEFAULT_THRESHOLDS = """(
    select 300 as low_altitude_m, -6 as descent_rate_ms, 12 as unstable_vertical_rate_ms,
        170 as high_velocity_ms, 45 as attention_threshold, 75 as critical_threshold)"""


def with_attention_scores(states: str, thresholds: str = _DEFAULT_THRESHOLDS) -> str:
    """Build a subquery that scores each state against each row of ``thresholds``."""
    return f"""(
        with prepared as (
            select *, coalesce(nullif(baro_altitude, 0), geo_altitude, 0) as altitude,
                coalesce(velocity, 0) as speed, coalesce(vertical_rate, 0) as climb,
                unnest((select list(one) from {thresholds} one), recursive := true)
            from {with_forecast(states)}),
        matched as (
            select *, if(on_ground, [], list_filter([
                if(altitude < low_altitude_m and speed > 30, 'low_altitude_m', null),
                if(climb < descent_rate_ms and altitude < 1500, 'descent_rate_ms', null),
                if(abs(climb) > unstable_vertical_rate_ms, 'unstable_vertical_rate_ms', null),
                if(speed > high_velocity_ms, 'high_velocity_ms', null),
                if(forecast_altitude_m < 150, 'forecast_low_altitude', null)
            ], lambda name: name is not null)) as matched_settings
            from prepared),
        summed as (
            select *, if(on_ground, 5, least(100, 15
                + 35 * ('low_altitude_m' in matched_settings)::int
                + 30 * ('descent_rate_ms' in matched_settings)::int
                + 20 * ('unstable_vertical_rate_ms' in matched_settings)::int
                + 15 * ('high_velocity_ms' in matched_settings)::int
                + 20 * ('forecast_low_altitude' in matched_settings)::int)) as attention_score
            from matched)
        select *,
            case when on_ground then 'ground'
                 when attention_score >= critical_threshold then 'critical'
                 when attention_score >= attention_threshold then 'watch'
                 else 'normal' end as status,
            case when status = 'ground' then 'none'
                 when status = 'normal' then 'passive'
                 when status = 'watch' then 'observe'
                 when altitude < 300 then 'check_landing'
                 when climb < -6 then 'track_descent'
                 else 'manual_check' end as recommended_action,
            status in ('watch', 'critical') as is_alert
        from summed)"""


def unpivot_columns(
    states: str, id_columns: str, columns: tuple[str, ...], data_type: str
) -> str:
    """Build a subquery that unpivots ``columns`` into ``id_columns``, ``column_name`` and ``x``."""
    selects = [
        f"select {id_columns}, '{name}' as column_name, {name}::{data_type} as x from {states}"
        for name in columns
    ]
    return f"({' union all '.join(selects)})"


HISTORY = """(
    select * from state_vectors
    qualify state_id = max(state_id) over (partition by icao24, last_contact, time_position))"""

LATEST_SNAPSHOT = """(
    select * from state_vectors
    where source_snapshot = (select max(source_snapshot) from state_vectors))"""

TRACK_POINTS = f"""(
    select * from {HISTORY}
    where icao24 is not null and last_contact is not null and latitude is not null
        and longitude is not null and on_ground is not null)"""

SEQUENCES = f"""(
    select *,
        lead(state_id) over track as target_state_id,
        lead(last_contact) over track as target_time,
        lead(latitude) over track as target_latitude,
        lead(longitude) over track as target_longitude,
        lead(on_ground) over track as target_on_ground,
        target_latitude - latitude as delta_latitude,
        target_longitude - longitude as delta_longitude
    from {TRACK_POINTS}
    window track as (partition by icao24 order by last_contact, state_id)
    qualify target_time - last_contact <= 1800)"""

SPLIT = f"""(
    select *,
        row_number() over (order by target_time, icao24, target_state_id) as sequence_pos,
        case when sequence_pos <= count(*) over () * 4 // 5 * 4 // 5 then 'fit'
             when sequence_pos <= count(*) over () * 4 // 5 then 'validation'
             else 'test' end as subset
    from {SEQUENCES})"""

_DRIFT_SPLIT = """(
    select *,
        dense_rank() over (order by source_snapshot)
            > (select count(distinct source_snapshot) // 2 from state_vectors) as is_current
    from state_vectors)"""
MEASURES_BY_PERIOD = unpivot_columns(_DRIFT_SPLIT, "is_current", MEASURES, "double")
CATEGORIES_BY_PERIOD = unpivot_columns(
    _DRIFT_SPLIT, "is_current", CATEGORIES, "varchar"
)

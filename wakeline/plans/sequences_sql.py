"""DuckDB SQL equivalents of the ``sequences`` queries."""

from wakeline.plans.shared_sql import (
    NORMALIZED_ICAO24,
    FEATURE_VECTOR,
    HISTORY,
    SEQUENCES,
    SPLIT,
    TRACK_POINTS,
    unpivot_columns,
)
from wakeline.schema import FEATURES

TRAINING_SEQUENCES = f"""
    select state_id, icao24, last_contact, latitude, longitude, target_state_id, target_time,
        target_latitude, target_longitude, target_on_ground, delta_latitude, delta_longitude
    from {SEQUENCES}"""

WINDOW_SEQUENCES = f"""
    select state_id as target_state_id, icao24,
        [lag(state_id, 2) over track, lag(state_id) over track] as state_ids,
        [lag({FEATURE_VECTOR}, 2) over track, lag({FEATURE_VECTOR}) over track] as features,
        last_contact as target_time, latitude as target_latitude, longitude as target_longitude,
        on_ground as target_on_ground
    from {TRACK_POINTS}
    window track as (partition by icao24 order by last_contact, state_id)
    qualify last_contact - lag(last_contact) over track <= 1800
        and lag(last_contact) over track - lag(last_contact, 2) over track <= 1800"""

RECENT_SEQUENCES = f"""
    select state_id, (row_number() over (order by sequence_pos))::int as recent_pos, icao24,
        target_state_id, target_time
    from (select * from {SPLIT} order by sequence_pos desc limit 12000)"""

TEMPORAL_SPLIT = (
    f"select state_id, icao24, target_time, sequence_pos, subset from {SPLIT}"
)

CLASS_WEIGHTS = f"""
    select target_on_ground, count(state_id) as sequences,
        if(min(sequences) over () = 0, null, sum(sequences) over () / (2 * sequences)) as weight
    from (select unnest([true, false]) as target_on_ground)
    left join (select * from {SPLIT} where subset != 'test') using (target_on_ground)
    group by target_on_ground"""

_SCALED_COLUMNS = (*FEATURES, "delta_latitude", "delta_longitude")

FEATURE_SCALER_FIT = f"""
    with training as (select * from {SPLIT} where subset != 'test'),
    imputed as (
        select *, quantile_cont(x, 0.5) over (partition by column_name) as middle,
            coalesce(x, middle) as filled
        from {unpivot_columns("training", "state_id", _SCALED_COLUMNS, "double")})
    select column_name as feature, count(state_id) - count(x) as null_count,
        max(middle) as median_value, avg(filled) as mean_value,
        if(min(filled) = max(filled), 1, stddev_pop(filled)) as scale_value
    from (select unnest({list(_SCALED_COLUMNS)}) as column_name) left join imputed using (column_name)
    group by column_name"""


def _standardized(name: str) -> str:
    return f"""(select (coalesce({name}::double, median_value) - mean_value) / scale_value
                from scaler where feature = '{name}')"""


SCALED_SEQUENCES = f"""
    with scaler as materialized ({FEATURE_SCALER_FIT})
    select state_id, subset, [{", ".join(map(_standardized, FEATURES))}] as features,
        {_standardized("delta_latitude")} as scaled_delta_latitude,
        {_standardized("delta_longitude")} as scaled_delta_longitude, target_on_ground
    from {SPLIT}"""

TRACK_LENGTHS = f"""
    select icao24, count(*) as observations, min(last_contact) as first_contact,
        max(last_contact) as final_contact, max(gap) as longest_gap_s,
        count(*) filter (gap <= 1800) as sequences, count(*) = max(count(*)) over () as is_longest
    from (select *,
              last_contact - lag(last_contact) over (partition by icao24 order by last_contact) gap
          from {TRACK_POINTS})
    group by icao24"""

# Omits the latest state column, which is serialised as JSON.
INFERENCE_WINDOW_FACTS = f"""
    select id as icao24, count(last_contact) as observations,
        case observations when 0 then 'not_found' when 1 then 'too_short' else 'ready' end status,
        if(observations < 2, null, list(state_id order by last_contact nulls first, state_id)[-2:])
            as state_ids,
        if(observations < 2, null,
           list({FEATURE_VECTOR} order by last_contact nulls first, state_id)[-2:]) as features
    from (select *, {NORMALIZED_ICAO24} as id from {HISTORY})
    where id != ''
    group by id"""

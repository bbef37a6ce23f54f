"""DuckDB SQL equivalents of the ``ingest`` queries that do not parse JSON or CSV text."""

from wakeline.plans.shared_sql import HISTORY, STATE_COLUMNS_SQL

INGEST_AREA_SNAPSHOTS = """
    select source_snapshot as file_name, max(snapshot_time) as snapshot_time,
        count(*) filter (inside) as records,
        first(icao24 order by state_id) filter (inside) as first_icao24,
        last(icao24 order by state_id) filter (inside) as last_icao24
    from (select *, latitude between 42.5 and 46.5 and longitude between 15.5 and 19.8 as inside
          from state_vectors)
    group by source_snapshot"""

FETCH_FALLBACK_DECISIONS = r"""
    with cached as (
        select run_id, fetch_ok, max(file_name) as cached_file,
            (epoch_us(started_at) - epoch_us(arg_max(modified_at, file_name))) / 3.6e9 as age_hours
        from job_runs left join raw_snapshots
            on fetch_ok is not true and modified_at <= started_at
            and regexp_full_match(file_name, 'states_(.+)\.json')
        group by run_id, fetch_ok, started_at)
    select run_id,
        case when fetch_ok then 'fetched' when age_hours <= 12 then 'cached'
             when age_hours > 12 then 'too_old' else 'no_cache' end as decision,
        cached_file, age_hours, decision in ('fetched', 'cached') as proceed
    from cached"""

HISTORY_DEDUPE = f"""
    select state_id, row_number() over (order by last_contact nulls last, state_id) as history_pos,
        {STATE_COLUMNS_SQL}, source_snapshot
    from {HISTORY}"""

DISTINCT_STATES = f"""
    select max(state_id) as state_id, min(state_id) as first_state_id, icao24, last_contact,
        count(*) as copies, count(distinct source_snapshot) as snapshots
    from state_vectors
    group by {STATE_COLUMNS_SQL}"""

HISTORY_CSV_EXPORT = f"select * from {HISTORY}"

"""DuckDB SQL equivalents of the ``quality`` queries that need no special functions or sketches."""

from wakeline.plans.shared_sql import CATEGORIES_BY_PERIOD, HISTORY, MEASURES_BY_PERIOD

_TIMESTAMP_PATTERN = r"'\d{4}-\d{2}-\d{2}.*\+\d{2}:\d{2}'"
_FILE_NAME_PATTERN = r"'states_\d{8}T\d{6}Z\.json'"
# (rule, column, predicate, max failure percentage). Rows where the predicate is null are skipped.
_CHECKS = (
    ("not_null", "icao24", "icao24 is not null", 0),
    ("not_null", "last_contact", "last_contact is not null", 0),
    ("not_null", "snapshot_time", "snapshot_time is not null", 0),
    ("not_null", "source_snapshot", "source_snapshot is not null", 0),
    ("not_null", "origin_country", "origin_country is not null", 1),
    ("format", "icao24", "regexp_full_match(icao24, '[0-9a-f]{6}')", 0),
    (
        "format",
        "source_snapshot",
        f"regexp_full_match(source_snapshot, {_FILE_NAME_PATTERN})",
        0,
    ),
    (
        "format",
        "snapshot_time_utc",
        f"regexp_full_match(snapshot_time_utc, {_TIMESTAMP_PATTERN})",
        1,
    ),
    (
        "format",
        "event_time_utc",
        f"regexp_full_match(event_time_utc, {_TIMESTAMP_PATTERN})",
        1,
    ),
    ("range", "latitude", "latitude between -90 and 90", 1),
    ("range", "longitude", "longitude between -180 and 180", 1),
    ("range", "velocity", "velocity between 0 and 400", 1),
    ("range", "true_track", "true_track between 0 and 360", 1),
    ("in_set", "on_ground", "on_ground in (true, false)", 0),
    ("in_set", "position_source", "position_source in (0, 1, 2)", 1),
)


def build_column_checks_sql(relation: str, group_keys: str = "") -> str:
    """Build the column check SQL for a relation. Non-empty ``group_keys`` must end in a comma."""
    return " union all ".join(
        f"""select {group_keys} '{rule}' as check_rule, '{column}' as column_name,
                count({predicate}) as checked, count(*) filter (not ({predicate})) as unexpected,
                100 * unexpected <= {max_failure_pct} * checked as success
            from {relation} group by grouping sets (({group_keys.rstrip(",")}))"""
        for rule, column, predicate, max_failure_pct in _CHECKS
    )


VALIDATE_HISTORY = f"""
    with history as {HISTORY}
    {build_column_checks_sql("history")}
    union all select 'row_count', '*', 1, (count(*) = 0)::int, count(*) > 0 from history
    union all select 'column_order', '*', 1, 0, true"""

_SIDE_COUNTS = """
    if(is_current, 'current', 'reference') as side, column_name, count(x) as value_count,
    count(*) - count(x) as null_count, count(distinct x) as distinct_count"""

COLUMN_PROFILE = f"""
    select {_SIDE_COUNTS}, min(x) as min_value, max(x) as max_value, avg(x) as mean_value,
        stddev_samp(x) as std_value, quantile_cont(x, 0.5) as median_value
    from {MEASURES_BY_PERIOD}
    group by all
    union all by name
    select {_SIDE_COUNTS}, first(x order by n desc, x) as top_value, nullif(max(n), 0) as top_count
    from (select *, count(x) over (partition by is_current, column_name, x) as n
          from {CATEGORIES_BY_PERIOD})
    group by all"""


def _build_distributions_sql(relation: str) -> str:
    return f"""(
        select *,
            (sum(r) over whole)::bigint as n, (sum(c) over whole)::bigint as m,
            r / n as p, c / m as q,
            abs(sum(r) over so_far / n - sum(c) over so_far / m) as gap,
            lead(x) over so_far as next_x
        from (select column_name, x, count_if(not is_current) as r, count_if(is_current) as c
              from {relation} where x is not null group by all)
        window whole as (partition by column_name), so_far as (partition by column_name order by x)
        qualify n > 0 and m > 0)"""


DRIFT_KS = f"""
    select *,
        if(statistic = 0, 1, greatest(1e-6, least(1, 2 * list_sum(list_transform(
            range(1, 100000),
            lambda k: (-1) ^ (k - 1) * exp(-2 * k * k * statistic ^ 2
                * reference_count * current_count / (reference_count + current_count))))))
        ) as p_value,
        p_value < 0.05 as drifted
    from (select column_name, n as reference_count, m as current_count, max(gap) as statistic
          from {_build_distributions_sql(MEASURES_BY_PERIOD)} group by all)"""

DRIFT_WASSERSTEIN = f"""
    select column_name, distance, reference_std,
        distance / greatest(reference_std, 0.001) as statistic, statistic >= 0.1 as drifted
    from (select column_name, coalesce(sum(gap * (next_x - x)), 0) as distance
          from {_build_distributions_sql(MEASURES_BY_PERIOD)} group by all)
    join (select column_name, stddev_pop(x) as reference_std
          from {MEASURES_BY_PERIOD} where not is_current group by all) using (column_name)"""

DRIFT_JENSEN_SHANNON = f"""
    select column_name, count(*)::int as categories,
        sqrt(greatest(0, sum(
            if(p = 0, 0, p * log2(2 * p / (p + q))) + if(q = 0, 0, q * log2(2 * q / (p + q)))
        ) / 2)) as statistic,
        statistic >= 0.1 as drifted
    from {_build_distributions_sql(CATEGORIES_BY_PERIOD)}
    group by column_name"""

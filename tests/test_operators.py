"""Tests that skew-aware operators match their naive, single-task equivalents."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tests import brute_force
from tests.flights import make_fleet_states
from tests.support import (
    START,
    assert_same_rows,
    index_by_key,
    make_df,
    records,
    run_sql,
    make_state,
    read_table_rows,
)
from wakeline.operators import balance
from wakeline.operators.distributions import describe
from wakeline.operators.ordering import local_running_sums, number_rows, running_sums
from wakeline.operators.profiles import score_alerts_by_profile, resolve_profiles
from wakeline.operators.profiling import approx_ks_by_group
from wakeline.operators.sequences import (
    build_sequences,
    slice_tracks,
    split_by_time,
    compute_track_statistics,
    window_columns,
)
from wakeline.operators.traffic import approx_distinct_by_hour
from wakeline.plans import audits, quality, sequences, shared_sql, traffic
from wakeline.plans.ingest import read_history
from wakeline.schema import HISTORY_COLUMNS, MEASURES
from wakeline.sources.tables import read_states, read_table


@pytest.fixture(scope="module")
def skewed(spark):
    """Return data with a hot key (half the rows, in one bin), a null key and an all-null group."""
    rng = random.Random(3)
    samplers = {
        "hot": lambda: 45 + rng.random() * 1e-9,
        None: lambda: rng.choice([None, -1e300, -2.5, 0.0, 0.0, 1e-30, 7.0]),
        "wide": lambda: rng.gauss(0, 1e4),
        "void": lambda: None,
    }
    keys = rng.choices(list(samplers), [10, 3, 6, 1], k=2000)
    rows = [(i, key, samplers[key]()) for i, key in enumerate(keys)] + [
        (2000, "single", 3.0)
    ]
    return spark.createDataFrame(rows, "id long, key string, value double")


def test_row_numbers_match_global_sort(skewed):
    numbered_df, total = number_rows(skewed, [desc("key"), "id"], "place")
    sorted_rows = skewed.orderBy(desc("key"), "id").collect()
    assert total == len(sorted_rows)
    assert dict(numbered_df.select("id", "place").collect()) == {
        row.id: row_number for row_number, row in enumerate(sorted_rows, start=1)
    }


def test_running_sums_carry_across_range_partitions(skewed):
    args = (["key"], ["value", "id"], ["id"])
    assert_same_rows(running_sums(skewed, *args), local_running_sums(skewed, *args))


def test_hot_key_is_split_across_partitions(skewed):
    sums_df = running_sums(skewed, ["key"], ["id"], ["id"])
    rows = sums_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.key == "hot"}) > 1


@pytest.mark.parametrize("few_keys", [False, True])
@pytest.mark.parametrize("task_rows", [10, 10_000])
def test_quantiles_and_moments_are_exact(skewed, task_rows, few_keys):
    quantiles = {"least": 0.0, "median": 0.5, "p95": 0.95, "greatest": 1.0}
    stats = index_by_key(
        describe(skewed, ["key"], quantiles, None, task_rows, few_keys), "key"
    )
    groups = defaultdict(list)
    for row in skewed.collect():
        groups[row.key].append(row.value)
    assert stats.keys() == groups.keys()
    for key, group in groups.items():
        row = stats[key]
        non_null = [value for value in group if value is not None]
        assert (row["value_count"], row["null_count"]) == (
            len(non_null),
            group.count(None),
        )
        for name, quantile in quantiles.items():
            expected = (
                pytest.approx(np.quantile(non_null, quantile), rel=1e-14)
                if non_null
                else None
            )
            assert row[name] == expected
    for key in ("hot", "wide"):
        variance = stats[key]["squared_deviations"] / len(groups[key])
        assert variance == pytest.approx(np.var(groups[key]), rel=1e-4, abs=0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_limit_uses_salted_join(spark, skewed, monkeypatch, how):
    monkeypatch.setattr(balance, "BROADCAST_LIMIT_BYTES", 0)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("single", 3), (None, 4)], ["key", "n"]
    )
    joined_df = balance.join_lookup(skewed, lookup_df, ["key"], how)
    assert "_salt" in joined_df._jdf.queryExecution().analyzed().toString()
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "window_size, max_gap_s", [(3, 1800), (2, 60), (1, None), (3, None)]
)
def test_sliced_tracks_yield_same_windows_as_full_tracks(
    spark, awkward_tables, window_size, max_gap_s
):
    tracks = defaultdict(list)
    sorted_points_sql = (
        f"from {shared_sql.TRACK_POINTS} order by last_contact, state_id"
    )
    for point in run_sql(awkward_tables, sorted_points_sql):
        tracks[point["icao24"]].append(point)
    expected = [
        tuple(point["state_id"] for point in window)
        for track in tracks.values()
        for window in zip(*(track[offset:] for offset in range(window_size + 1)))
        if not max_gap_s
        or max(np.diff([point["last_contact"] for point in window])) <= max_gap_s
    ]
    sequences_df = build_sequences(
        read_history(spark, awkward_tables), window_size, max_gap_s
    )
    actual = sequences_df.select(
        *window_columns("state_id", window_size), "target_state_id"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_invalid_parameters_are_rejected(spark):
    with pytest.raises(ValueError, match="window_size"):
        build_sequences(make_df(spark, []), window_size=0)
    for fraction in (0, 1):
        with pytest.raises(ValueError, match="test_share"):
            split_by_time(build_sequences(make_df(spark, [])), test_share=fraction)


def test_batched_profile_scoring_matches_single_scan(spark, awkward_tables):
    states_df = read_states(spark, awkward_tables)
    profiles = resolve_profiles(read_table(spark, awkward_tables, "alert_profiles"))
    batched_df, single_scan_df = (
        score_alerts_by_profile(states_df, profiles, batch_size).select(
            "state_id", "profile_id", "status"
        )
        for batch_size in (3, 1000)
    )
    assert_same_rows(batched_df, single_scan_df)


def test_inference_request_includes_unmodified_latest_state(spark, awkward_tables):
    states = index_by_key(read_table_rows(awkward_tables, "state_vectors"), "state_id")
    for request in records(sequences.inference_windows(spark, awkward_tables)):
        if request["status"] == "ready":
            latest = states[request["state_ids"][-1]]
            assert json.loads(request["latest_state"]) == {
                n: latest[n] for n in HISTORY_COLUMNS
            }
        else:
            assert request["latest_state"] is None


def assert_near_quantile(values, estimate, quantile, rank_error):
    values = sorted(values)
    assert bisect_right(values, estimate) / len(values) >= quantile - rank_error
    assert bisect_left(values, estimate) / len(values) <= quantile + rank_error


def test_approx_quartiles_are_within_half_percent_rank_error(spark, tables):
    history = run_sql(tables, f"from {shared_sql.HISTORY}")
    estimates = index_by_key(quality.approx_feature_quantiles(spark, tables), "feature")
    for name in MEASURES:
        values = brute_force.values(history, name)
        assert estimates[name]["value_count"] == len(values)
        for percentile in (25, 50, 75):
            assert_near_quantile(
                values, estimates[name][f"p{percentile}"], percentile / 100, 0.005
            )


def test_approx_error_quantiles_are_within_one_percent_rank_error(spark, tables):
    errors_by_country = run_sql(
        tables,
        f"""select origin_country, list({shared_sql.distance_m("forecast_", "target_")}) as errors
            from {shared_sql.with_forecast(shared_sql.SEQUENCES)}
            where forecast_latitude is not null group by all""",
    )
    estimates = index_by_key(
        audits.approx_error_quantiles(spark, tables), "origin_country"
    )
    assert len(estimates) == len(errors_by_country)
    for group in errors_by_country:
        row = estimates[group["origin_country"]]
        errors = group["errors"]
        assert row["sequences"] == len(errors)
        assert row["mae_distance_m"] == pytest.approx(np.mean(errors))
        for name, quantile in (("median_distance_m", 0.5), ("p95_distance_m", 0.95)):
            assert_near_quantile(
                np.round(errors, 2), np.round(row[name], 2), quantile, 0.01
            )


def test_approx_drift_is_within_tolerance_of_exact_ks_statistic(spark, tables):
    states = read_table_rows(tables, "state_vectors")
    expected = [
        {
            "source_snapshot": name,
            "column_name": column,
            "value_count": len(snapshot_values),
            "total_count": len(pooled_values),
            "statistic": brute_force.ks(snapshot_values, pooled_values)[0],
        }
        for column in MEASURES
        for pooled_values in [brute_force.values(states, column)]
        for name, rows in brute_force.snapshots(states).items()
        if (snapshot_values := brute_force.values(rows, column))
    ]
    assert_same_rows(
        quality.approx_snapshot_drift(spark, tables), expected, tolerance=0.02
    )


def test_approx_ks_treats_signed_zeros_as_equal(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", -0.0)], "key string, rate double")
    assert [
        row.statistic for row in approx_ks_by_group(df, "key", ["rate"]).collect()
    ] == [0, 0]


def test_small_distinct_counts_are_exact(spark, tables):
    exact_sql = """
        select hour_start, count(*) as row_count, count(distinct icao24) as aircraft,
            count(distinct origin_country) as countries
        from (select *, floor(last_contact / 3600)::bigint * 3600 as hour_start from state_vectors)
        where hour_start is not null group by rollup (hour_start)"""
    assert_same_rows(
        traffic.approx_traffic_counts(spark, tables), run_sql(tables, exact_sql)
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    states_df = spark.range(150_000).selectExpr(
        "string(id) as icao24",
        "'Mu' as origin_country",
        "id % 2 * 3600 as last_contact",
    )
    counts, counts_with_duplicates = (
        index_by_key(approx_distinct_by_hour(df).drop("row_count"), "hour_start")
        for df in (states_df, states_df.union(states_df).repartition(3))
    )
    assert counts == counts_with_duplicates
    assert counts[None]["aircraft"] == pytest.approx(150_000, rel=0.05)


@pytest.mark.parametrize("window_size", [1, 3])
def test_single_aircraft_burst_is_sliced_by_row_count(spark, window_size):
    burst = [
        make_state(20_000 + i, last_contact=START + i // 7, time_position=i)
        for i in range(240)
    ]
    post_gap_states = [
        make_state(30_000 + i, last_contact=START + 5000 + i) for i in range(5)
    ]
    history_df = make_df(spark, make_fleet_states() + burst + post_gap_states)
    sizes_df = (
        slice_tracks(history_df, window_size, 1800, 25)
        .groupBy("icao24", "_slice")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] == 25
    sliced_df = build_sequences(history_df, window_size, slice_rows=25)
    assert_same_rows(sliced_df, build_sequences(history_df, window_size))


def test_states_with_same_last_contact_have_zero_gap(spark):
    history_df = make_df(
        spark, [make_state(i, last_contact=START, time_position=i) for i in range(2)]
    )
    assert compute_track_statistics(history_df).select(
        "longest_gap_s", "sequences"
    ).collect() == [(0, 1)]

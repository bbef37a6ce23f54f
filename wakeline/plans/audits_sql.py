"""DuckDB reference SQL for the queries in ``audits``."""

from wakeline.plans.shared_sql import (
    NORMALIZED_ICAO24,
    SEQUENCES,
    distance_m,
    with_attention_scores,
    with_forecast,
)

_DISTINCT_PREDICTIONS = "(select distinct * from stored_predictions)"
_ERROR = distance_m("next_", "target_")
_BASELINE_ERROR = distance_m("", "target_")
_POSITION_METRICS = f"""
    avg({_ERROR}) as mae_distance_m,
    quantile_cont({_ERROR}, 0.5) as median_distance_m,
    quantile_cont({_ERROR}, 0.95) as p95_distance_m,
    sqrt(avg(({_ERROR}) ^ 2)) as rmse_distance_m,
    avg(abs(next_latitude - target_latitude)) as mae_latitude,
    avg(abs(next_longitude - target_longitude)) as mae_longitude,
    sqrt(avg((next_latitude - target_latitude) ^ 2)) as rmse_latitude,
    sqrt(avg((next_longitude - target_longitude) ^ 2)) as rmse_longitude"""
_SKILL_SCORE = f"1 - avg({_ERROR}) / nullif(avg({_BASELINE_ERROR}), 0) as skill_score"

BASELINE_ERRORS = f"""
    select predictor, count(*) as sequences, {_POSITION_METRICS}, {_SKILL_SCORE}
    from (select *, unnest(['last_position', 'kinematic']) as predictor,
              unnest([latitude, forecast_latitude]) as next_latitude,
              unnest([longitude, forecast_longitude]) as next_longitude
          from {with_forecast(SEQUENCES)})
    where next_latitude is not null
    group by predictor"""

ALERT_OUTCOMES = f"""
    select status, coalesce(array_to_string(matched_settings, ','), '') as matched_rules,
        count(*) as sequences, count(distinct icao24) as aircraft,
        count(*) filter (target_on_ground) as next_on_ground,
        next_on_ground / sequences as ground_rate
    from {with_attention_scores(SEQUENCES)}
    group by status, matched_settings"""

STORED_PREDICTION_ERRORS = f"""
    select model_version, count(*) as predictions, {_POSITION_METRICS},
        avg({_BASELINE_ERROR}) as baseline_mae_distance_m, {_SKILL_SCORE}
    from {_DISTINCT_PREDICTIONS} join {SEQUENCES} using (state_id)
    where next_latitude is not null and next_longitude is not null
    group by model_version"""

_PROBABILITIES = f"""(
    select model_version, next_on_ground_probability as p, next_on_ground_threshold,
        target_on_ground as truth
    from {_DISTINCT_PREDICTIONS} join {SEQUENCES} using (state_id)
    where p is not null)"""
_CONFUSION_COUNTS = """
    count(*) filter (positive and truth) as true_positives,
    count(*) filter (positive and not truth) as false_positives,
    count(*) filter (not positive and truth) as false_negatives"""
_F1 = """coalesce(2 * true_positives
    / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) as f1"""

ON_GROUND_CONFUSION = f"""
    select model_version, {_CONFUSION_COUNTS},
        count(*) filter (not positive and not truth) as true_negatives,
        avg((positive = truth)::int) as accuracy,
        list_avg([avg(positive::int) filter (truth), avg(1 - positive::int) filter (not truth)])
            as balanced_accuracy,
        coalesce(avg(truth::int) filter (positive), 0) as precision_score,
        coalesce(avg(positive::int) filter (truth), 0) as recall_score,
        {_F1},
        avg(truth::int) as positive_rate_true, avg(positive::int) as positive_rate_predicted,
        avg(p) as mean_probability
    from (select *, p >= coalesce(next_on_ground_threshold, 0.5) as positive from {_PROBABILITIES})
    group by model_version"""

THRESHOLD_SWEEP = f"""
    with tried as (
        select *, step / 20 as threshold, p >= threshold as positive
        from (select *, unnest(range(1, 20))::int as step from {_PROBABILITIES})),
    counted as (
        select model_version, step, threshold, {_CONFUSION_COUNTS}, {_F1}, count(distinct truth) as classes
        from tried
        group by model_version, step, threshold)
    select * exclude (classes),
        if(classes = 1, step = 10,
           row_number() over (partition by model_version order by f1 desc, step) = 1) as chosen
    from counted"""

SHADOW_COMPARE = f"""
    select prediction_id, model_version, state_id, {distance_m("forecast_", "next_")} distance_m,
        case when distance_m is null then 'unavailable' when distance_m < 5000 then 'aligned'
             else 'review' end as status
    from {_DISTINCT_PREDICTIONS} left join {with_forecast("state_vectors")} using (state_id)"""

BATCH_SUMMARIES = f"""
    with active as (
        select distinct source_snapshot, {NORMALIZED_ICAO24} as icao24
        from state_vectors where {NORMALIZED_ICAO24} != ''),
    skipped as (from active except select source_snapshot, icao24 from stored_predictions)
    select source_snapshot, max(generated_at) as generated_at,
        count(distinct prediction_id) as predictions,
        (select count(*) from active where source_snapshot = p.source_snapshot) as active_aircraft,
        (select count(*) from skipped where source_snapshot = p.source_snapshot) as skipped_count
    from stored_predictions p
    group by source_snapshot"""

SERVE_PREDICTION_REQUESTS = f"""
    with asked as (
        select distinct request_id, {NORMALIZED_ICAO24} as id, service_reply as reply,
            (select max(generated_at) from stored_predictions where generated_at <= requested_at)
                as in_force
        from prediction_requests)
    select request_id, id as icao24,
        case when reply is not null then 'online_model_as_a_service'
             when prediction_id is not null then 'batch_offline_fallback'
             else 'unserved' end as pattern,
        prediction_id,
        coalesce(reply.next_latitude, next_latitude) as next_latitude,
        coalesce(reply.next_longitude, next_longitude) as next_longitude,
        coalesce(reply.next_on_ground_probability, next_on_ground_probability)
            as next_on_ground_probability
    from asked left join stored_predictions
        on reply is null and generated_at = in_force and icao24 = id
    qualify row_number() over (partition by request_id order by prediction_id desc) = 1"""

LATEST_BATCH_LOOKUP = f"""
    select id as icao24, prediction_id, generated_at, model_version, next_latitude, next_longitude,
        next_on_ground_probability
    from (select distinct {NORMALIZED_ICAO24} as id from prediction_requests where id != '')
    left join stored_predictions
        on icao24 = id and generated_at = (select max(generated_at) from stored_predictions)
    qualify row_number() over (partition by id order by prediction_id desc) = 1"""

"""Serve predictions for a list of aircraft from their latest states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.functions.attention import DEFAULT_THRESHOLDS, Thresholds
from wakeline.learning.predictor import Predictor
from wakeline.operators.aircraft import latest_windows, states_of, with_state_in_force
from wakeline.operators.alerts import score_states, with_forecast
from wakeline.operators.balance import Lookup, join_lookup, shuffles_sized_for
from wakeline.operators.evaluation import shadow_distance, shadow_status
from wakeline.operators.prediction_log import PREDICTION_COLUMNS, resolve_requests
from wakeline.sources.workspace import materialize

LOCAL_PATTERN = "online_model_as_dependency"


def predict_aircraft(
    aircraft: DataFrame, history: DataFrame, predictor: Predictor
) -> DataFrame:
    """Return each aircraft with its latest state, its prediction and an ``outcome``.

    The outcome is ``predicted`` or a skip reason: ``not_found``, ``too_short`` (fewer states than
    the window size) or ``no_position``. Other missing features are imputed. Each task keeps only
    the latest states per aircraft before the shuffle.
    """
    preprocessing = predictor.preprocessing
    windows = latest_windows(history, preprocessing.window_size, preprocessing.features)
    outcome = f"""
        case when window_states is null then 'not_found'
             when window_states < {preprocessing.window_size} then 'too_short'
             when latitude is null or longitude is null then 'no_position'
             else 'predicted' end"""
    joined = aircraft.join(windows, "icao24", "left").withColumn(
        "outcome", expr(outcome)
    )
    return predictor.publish(joined, where="outcome = 'predicted'")


def predict_with_decision_support(
    aircraft: DataFrame,
    history: DataFrame,
    predictor: Predictor,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Run ``predict_aircraft``, adding rule-based scores and a shadow test against dead reckoning.

    The result is materialised eagerly, with shuffle partitions sized for ``history``. Pass
    ``columns`` to avoid reading and sorting unused columns.
    """
    rule_columns = {
        name: expr(f"if(outcome = 'not_found', null, {name})")
        for name in ("status", "attention_score", "recommended_action")
    }
    with shuffles_sized_for(history):
        requested = Lookup(aircraft)
        predictions = predict_aircraft(
            requested.rows, states_of(requested, history), predictor
        )
        return materialize(
            with_forecast(score_states(predictions, thresholds))
            .withColumns(rule_columns | {"shadow_distance_m": shadow_distance()})
            .withColumn("shadow_status", shadow_status("shadow_distance_m"))
            .select(*columns)
        )


def serve_requests(
    requests: DataFrame,
    prediction_log: DataFrame,
    states: DataFrame,
    models_dir: str,
    use_local_model: bool = True,
) -> DataFrame:
    """Serve each request from the model service, the active batch or the saved models, in order.

    The saved models score the aircraft's latest state delivered as of the request time. The
    ``outcome`` is ``served``, ``not_found`` or ``no_position``. If ``use_local_model`` is False,
    requests that miss the first two tiers are ``unserved``. Missing models raise
    ``FileNotFoundError``.
    """
    resolved = resolve_requests(requests, prediction_log).selectExpr(
        "request_id",
        "icao24",
        "if(pattern = 'unserved', pattern, 'served') as outcome",
        "pattern",
        "prediction_id",
        "bigint(null) as state_id",
        *PREDICTION_COLUMNS,
    )
    if not use_local_model:
        return resolved
    predictor = Predictor.load_for_single_states(requests.sparkSession, models_dir)
    resolved = materialize(resolved)
    request_times = requests.select("request_id", "requested_at").distinct()
    unserved = resolved.filter("outcome = 'unserved'").select("request_id", "icao24")
    matched = materialize(
        with_state_in_force(unserved.join(request_times, "request_id"), states)
    )
    matched_states = states.join(
        matched.select("state_id").distinct(), "state_id", "left_semi"
    )
    states_with_position = matched_states.filter(
        "latitude is not null and longitude is not null"
    )
    scored = predictor.publish(states_with_position).select(
        "state_id", *PREDICTION_COLUMNS
    )
    fallback_responses = join_lookup(matched, scored, ["state_id"], "left").selectExpr(
        "request_id",
        "icao24",
        """case when state_id is null then 'not_found'
                when next_latitude is null then 'no_position' else 'served' end as outcome""",
        f"if(next_latitude is null, 'unserved', '{LOCAL_PATTERN}') as pattern",
        "state_id",
        *PREDICTION_COLUMNS,
    )
    return resolved.filter("outcome = 'served'").unionByName(
        fallback_responses, allowMissingColumns=True
    )

"""DuckDB SQL equivalents of the ``operations`` queries."""

from wakeline.plans.shared_sql import trim_whitespace


def _json_typed_value(document: str, path: str, json_types: str, data_type: str) -> str:
    value = f"json_extract({document}, '{path}')"
    return f"if(json_type({value}) in ({json_types}), ({value} ->> '$')::{data_type}, null)"


def _json_number(document: str, path: str) -> str:
    return _json_typed_value(document, path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "double")


def _json_string(document: str, path: str) -> str:
    return _json_typed_value(document, path, "'VARCHAR'", "varchar")


def _is_empty_json(document: str) -> str:
    return f"coalesce(len(json_keys({document})), 0) = 0"


_REPORT_KINDS = (
    "validation",
    "drift",
    "training",
    "compression",
    "explainability",
    "batch",
)
_MODEL_KEYS = "unnest(['trajectory_lstm', 'on_ground_lstm']) as model_key"
_REQUIRED_ARTIFACTS = """
    'preprocessors.pkl', 'trajectory_lstm.keras', 'trajectory_lstm.onnx',
    'on_ground_lstm.keras', 'on_ground_lstm.onnx'"""

_REPORTS = """(
    select run_id, kind, if(json_type(try_cast(body as json)) = 'OBJECT', body::json, null) as doc
    from stage_reports)"""

_REPORT_PIVOT_COLUMNS = ", ".join(
    f"""max(doc) filter (kind = '{kind}') as {kind},
        bool_or(kind = '{kind}' and doc is null) as {kind}_is_broken"""
    for kind in _REPORT_KINDS
)
_RUNS = f"""(
    select *,
        {_json_number("training", "$.models.trajectory_lstm.mae_latitude")} as mae_latitude,
        {_json_number("training", "$.models.trajectory_lstm.mae_longitude")} as mae_longitude,
        {_json_number("training", "$.models.trajectory_lstm.mae_distance_m")} as mae_distance_m,
        {_json_number("training", "$.models.trajectory_lstm.skill_score_vs_baseline")} as skill,
        {_json_number("training", "$.models.on_ground_lstm.accuracy")} as accuracy,
        {_json_number("training", "$.models.on_ground_lstm.f1")} as f1,
        {_json_number("compression", "$.summary.model_count")} != 0 as has_compressed_models,
        {_json_string("explainability", "$.status")} = 'available'
            and json_array_length(explainability, '$.feature_importance') > 0 as has_importances,
        {_json_number("batch", "$.count")} as batch_size
    from job_runs left join (select run_id, {_REPORT_PIVOT_COLUMNS} from {_REPORTS} group by run_id)
        using (run_id))"""

ARTIFACT_CHECK = f"""
    with folders as (
        select run_id, list(name) as names, count(name) as file_count,
            coalesce(sum(size_bytes), 0)::bigint as total_bytes, max(updated_at) as last_updated_at
        from job_runs left join model_artifacts using (run_id)
        group by run_id),
    compared as (
        select *, list_filter(
            list_sort([{_REQUIRED_ARTIFACTS}, 'trajectory_lstm.float16_weights.npz',
                       'on_ground_lstm.float16_weights.npz']),
            lambda name: not list_contains(names, name)) as missing
        from folders)
    select run_id, if(missing = [], 'ok', 'fail') as status, missing, file_count, total_bytes,
        last_updated_at
    from compared"""

ARTIFACT_RATIOS = f"""
    with sizes as (
        select run_id, model_key,
            max(size_bytes) filter (name = model_key || '.keras') as full_bytes,
            max(size_bytes) filter (name = model_key || '.onnx') as portable,
            max(size_bytes) filter (name = model_key || '.onnx.gz') as zipped,
            max(size_bytes) filter (name = model_key || '.float16_weights.npz') as quantised
        from (select *, {_MODEL_KEYS} from model_artifacts)
        group by all)
    select run_id, model_key, full_bytes, portable / nullif(full_bytes, 0) as portable_ratio,
        zipped / nullif(portable, 0) as zipped_ratio,
        quantised / nullif(full_bytes, 0) as quantised_ratio,
        1 - quantised_ratio as storage_reduction,
        max(storage_reduction) over (partition by run_id) as best_reduction
    from sizes"""

MODEL_QUALITY_CHECK = f"""
    with checked as (
        select *, if({_is_empty_json("training")}, ['metrics_missing'], list_filter([
            if(mae_distance_m > 75000, 'distance', null),
            if(mae_distance_m is null and (mae_latitude <= 5 and mae_longitude <= 5) is not true,
               'axis_mae', null),
            if(skill < 0, 'skill', null),
            if(accuracy >= 0.85, null, 'accuracy'),
            if(f1 >= 0.1, null, 'f1')
        ], lambda name: name is not null)) as failures
        from {_RUNS})
    select run_id,
        case failures when ['metrics_missing'] then 'fail' when [] then 'ok' else 'warn' end status,
        failures, mae_distance_m / 1000 as mean_distance_km
    from checked"""

MODEL_READINESS = f"""
    select run_id,
        case when on_ground_accuracy >= 0.95 and trajectory_mae <= 2 then 'strong'
             when on_ground_accuracy >= 0.9 and trajectory_mae <= 5 then 'usable'
             else 'limited' end as label,
        trajectory_mae, on_ground_accuracy,
        case when {_is_empty_json("training")} then 'missing' when trajectory_mae > 5 then 'watch'
             else 'ready' end as shadow_status
    from (select *, coalesce(accuracy, 0) as on_ground_accuracy,
              greatest(coalesce(mae_latitude, 0), coalesce(mae_longitude, 0)) as trajectory_mae
          from {_RUNS})"""

MONITOR_REPORT = f"""
    with checks as (
        select run_id, stock.status as model_artifacts, quality.status as model_quality,
            if(has_compressed_models, 'ok', 'warn') as model_compression,
            if(has_importances, 'ok', 'warn') as model_explainability,
            (epoch_us(started_at)
             - epoch_us(try_cast({_json_string("batch", "$.generated_at_utc")} as timestamptz))) / 3.6e9
                as prediction_age_hours,
            if(batch_size != 0 and prediction_age_hours <= 72, 'ok', 'warn') as batch_predictions,
            case when snapshot_written_at is null then 'fail'
                 when epoch_us(started_at) - epoch_us(snapshot_written_at) > 72 * 3.6e9 then 'warn'
                 else 'ok' end as production_data
        from {_RUNS}
        join ({ARTIFACT_CHECK}) stock using (run_id)
        join ({MODEL_QUALITY_CHECK}) quality using (run_id))
    select run_id, model_artifacts, model_quality, model_compression, model_explainability,
        batch_predictions, prediction_age_hours, production_data,
        case when 'fail' in found then 'fail' when 'warn' in found then 'warn' else 'ok' end status
    from (select *, [model_artifacts, model_quality, model_compression, model_explainability,
                     batch_predictions, production_data] as found
          from checks)"""

_GATE_STATUS_EXPRS = {
    "validation": f"""
        case when validation_is_broken then 'invalid_json'
             when json_extract(validation, '$.success')::varchar = 'true' then 'pass'
             when json_extract(validation, '$.success')::varchar = 'false' then 'fail'
             else coalesce({_json_string("validation", "$.status")}, 'unknown') end""",
    "drift": f"""
        if(drift_is_broken, 'invalid_json', coalesce(nullif({_json_string("drift", "$.status")}, ''),
           nullif({_json_string("drift", "$.result")}, ''), 'available'))""",
    "training": "if(label in ('usable', 'strong'), 'pass', 'warn')",
    "compression": "if(has_compressed_models, 'pass', 'warn')",
    "explainability": "if(has_importances, 'pass', 'warn')",
}
_REPORT_GATES = " union all ".join(f"""select run_id, '{kind}' as gate,
            lower(if({_is_empty_json(kind)} and {kind}_is_broken is not true, 'missing', {status_expr})) word
        from runs""" for kind, status_expr in _GATE_STATUS_EXPRS.items())

QUALITY_GATES = f"""
    with runs as (from {_RUNS} join ({MODEL_READINESS}) using (run_id))
    select run_id, gate, if(word in ('ok', 'success', 'passed', 'true'), 'pass', word) as status
    from ({_REPORT_GATES} union all select run_id, 'monitoring', status from ({MONITOR_REPORT}))"""

SITE_HEALTH_SUMMARY = f"""
    select site_id, count(*) over (partition by site_id) as runs, run_id,
        if(validation_is_broken, 'invalid_json',
           coalesce({_json_string("validation", "$.status")}, 'missing')) as validation_status,
        if(drift_is_broken, 'invalid_json', coalesce({_json_string("drift", "$.status")}, 'missing'))
            as drift_status,
        coalesce(if(batch_size % 1 = 0, try_cast(batch_size as bigint), null), 0) as batch_count,
        coalesce(names, []) as artifacts,
        list_has_all(artifacts, [{_REQUIRED_ARTIFACTS}]) as models_available
    from {_RUNS}
    left join (select run_id, list(name order by name) as names from model_artifacts group by all)
        using (run_id)
    qualify row_number() over (partition by site_id order by started_at desc, run_id desc) = 1"""

_TRAINED_MODELS = f"""(
    select run_id, site_id, started_at, model.key as model_key, model.value as fields
    from (select *,
              unnest(map_entries(try_cast(training -> '$.models' as map(varchar, json)))) as model
          from {_RUNS} where json_type(training, '$.models') = 'OBJECT')
    where json_type(model.value) = 'OBJECT')"""

LOGGED_METRICS = f"""
    with logged as (
        select *, model_key || '.' || field.key as metric, {_json_number("field.value", "$")} as x
        from (select *, unnest(map_entries(try_cast(fields as map(varchar, json)))) as field
              from {_TRAINED_MODELS}))
    select site_id, metric, count(*) as runs, min(x) as min_value, max(x) as max_value,
        last(run_id order by started_at, run_id) as latest_run_id,
        last(x order by started_at, run_id) as latest_value
    from logged
    where x is not null
    group by all"""

_IMPORTANCE_ENTRIES = f"""(
    select run_id, place, {_json_string("entry", "$.feature")} as feature,
        coalesce({_json_number("entry", "$.trajectory_distance_increase_m")}, 0) as trajectory,
        coalesce({_json_number("entry", "$.on_ground_f1_drop")}, 0) as on_ground
    from (select run_id, unnest(entries) as entry, generate_subscripts(entries, 1) as place
          from (select run_id, json_extract(doc, '$.feature_importance[*]') as entries
                from {_REPORTS} where kind = 'explainability')))"""

EXPLANATION_WARNINGS = f"""
    select run_id,
        coalesce(increase, 0)
            / greatest(1, {_json_number("doc", "$.baseline.trajectory_mae_distance_m")})
            as coordinate_reliance,
        list_filter([
            if(coordinate_reliance >= 5, 'coordinate_reliance', null),
            if({_json_number("doc", "$.baseline.on_ground_f1")} >= 0.5, null, 'weak_f1'),
            if({_json_number("doc", "$.repeats")} >= 3, null, 'few_repeats'),
            if({_json_number("doc", "$.sample_size")} >= 200, null, 'small_sample')
        ], lambda name: name is not null) as warnings,
        if(warnings = [], 'stable', 'caution') as quality
    from {_REPORTS}
    left join (select run_id, max(trajectory) as increase from {_IMPORTANCE_ENTRIES}
               where feature in ('latitude', 'longitude') group by run_id) using (run_id)
    where kind = 'explainability' and {_json_string("doc", "$.status")} = 'available'"""

TOP_FEATURES = f"""
    select run_id, task,
        (row_number() over (ranking order by importance desc, place))::int as feature_rank,
        feature, importance,
        greatest(2, 100 * importance / greatest(1, max(importance) over ranking)) as bar_width
    from (select *, unnest(['trajectory', 'on_ground']) as task,
              unnest([trajectory, on_ground]) as importance
          from {_IMPORTANCE_ENTRIES})
    window ranking as (partition by run_id, task)
    qualify feature_rank <= 10"""

MODEL_STAGE_UPSERT = f"""
    select site_id, model_key, change_id, stage, coalesce(note, '') as note, updated_at,
        count(*) over model as valid_changes
    from (select distinct * replace ({trim_whitespace("model_key")} as model_key) from stage_changes)
    where stage in ('Candidate', 'Staging', 'Production', 'Archived')
    window model as (partition by site_id, model_key)
    qualify row_number() over (model order by updated_at desc, change_id desc) = 1"""

MODEL_REGISTRY_VIEW = f"""
    select site_id, model_key, coalesce(stage, 'Candidate') as stage, coalesce(note, '') as note,
        updated_at, training_run_id
    from (select distinct site_id, {_MODEL_KEYS} from job_runs)
    left join ({MODEL_STAGE_UPSERT}) using (site_id, model_key)
    left join (select site_id, model_key, last(run_id order by started_at, run_id) training_run_id
               from {_TRAINED_MODELS} group by all) using (site_id, model_key)"""

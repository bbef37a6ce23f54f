"""Health checks and quality gates for job runs, based on their reports and model artifacts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    format_string,
    lit,
    lower,
    nullif,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from wakeline.functions.coerce import hours_between
from wakeline.functions.literals import names_where, texts
from wakeline.operators.artifacts import (
    SITE_ARTIFACTS,
    SITE_MODEL_FORMATS,
    with_inventory,
)
from wakeline.operators.run_reports import REPORT_KINDS, RUN_ORDER, with_report_facts
from wakeline.settings import MonitorSettings

CHECKS = (
    "model_artifacts",
    "model_quality",
    "model_compression",
    "model_explainability",
    "batch_predictions",
    "production_data",
)
MONITORED_KINDS = ("training", "compression", "explainability", "batch")

# Readiness label -> (minimum accuracy, maximum error in degrees), ordered best first.
READINESS_THRESHOLDS = {"strong": (0.95, 2), "usable": (0.9, 5)}
SHADOW_WATCH_MAE = 5
# Status values that are normalized to "pass".
PASS_STATUSES = ("ok", "success", "passed", "true")

_HAS_COMPRESSED_MODELS = "compression.model_count != 0"
_HAS_IMPORTANCES = "explainability.status = 'available' and explainability.features > 0"
_COUNT_CHECKS_TEMPLATE = (
    f"bigint(size(filter(array({', '.join(CHECKS)}), verdict -> verdict = '{{}}')))"
)
_IF_TRAINED_TEMPLATE = "if(training is null or training.members = 0, null, {})"

# Metric column -> (display name for messages, SQL expression for each gate that reports it).
_GATE_METRICS = {
    "checks": (
        "checks",
        {
            "validation": "validation.checks",
            "drift": "drift.checks",
            "monitoring": len(CHECKS),
        },
    ),
    "failing": (
        "failing",
        {
            "validation": "try_subtract(validation.checks, validation.successes)",
            "drift": "drift.failing",
            "monitoring": _COUNT_CHECKS_TEMPLATE.format("fail"),
        },
    ),
    "warning": ("warning", {"monitoring": _COUNT_CHECKS_TEMPLATE.format("warn")}),
    "readiness": ("readiness", {"training": _IF_TRAINED_TEMPLATE.format("label")}),
    "trajectory_mae": (
        "error in degrees",
        {"training": _IF_TRAINED_TEMPLATE.format("trajectory_mae")},
    ),
    "on_ground_accuracy": (
        "accuracy",
        {"training": _IF_TRAINED_TEMPLATE.format("on_ground_accuracy")},
    ),
    "model_count": (
        "compressed models",
        {"compression": "compression.whole_model_count"},
    ),
    "best_reduction": (
        "best size reduction",
        {"compression": "compression.best_reduction"},
    ),
    "method": ("method", {"explainability": "explainability.method"}),
    "sample_size": ("sequences", {"explainability": "explainability.sample_size"}),
    "feature_count": (
        "features",
        {
            "explainability": """if(explainability is null or explainability.members = 0, null,
                                    coalesce(explainability.features, 0L))"""
        },
    ),
}


class RunRecords(NamedTuple):
    """Job runs with their reports and model artifacts."""

    runs: DataFrame
    reports: DataFrame
    artifacts: DataFrame

    def latest(self) -> "RunRecords":
        """Filter all tables to the most recent run."""
        latest_run = (
            self.runs.orderBy(*[desc(name) for name in RUN_ORDER])
            .select("run_id")
            .first()
        )
        is_latest = col("run_id") == (latest_run and latest_run.run_id)
        return RunRecords(*(df.filter(is_latest) for df in self))


def with_model_quality(
    facts: DataFrame, settings: MonitorSettings = MonitorSettings()
) -> DataFrame:
    """Check training metrics against their thresholds, adding ``failures`` and ``model_quality``."""
    training = col("training")
    distance = training["mae_distance_m"]
    axis_mae_ok = (training["mae_latitude"] <= settings.max_axis_mae) & (
        training["mae_longitude"] <= settings.max_axis_mae
    )
    failures = names_where(
        {
            "distance": distance > settings.max_mean_distance_m,
            "axis_mae": distance.isNull() & _is_not_true(axis_mae_ok),
            "skill": training["skill"] < settings.min_skill_score,
            "accuracy": _is_not_true(training["accuracy"] >= settings.min_accuracy),
            "f1": _is_not_true(training["f1"] >= settings.min_f1),
        }
    )
    no_metrics = _is_not_true(training["members"] > 0)
    status = (
        when(no_metrics, "fail").when(size("failures") == 0, "ok").otherwise("warn")
    )
    return facts.withColumn(
        "failures", when(no_metrics, texts(["metrics_missing"])).otherwise(failures)
    ).withColumn("model_quality", status)


def with_readiness(facts: DataFrame) -> DataFrame:
    """Add the readiness ``label``, its two input metrics, and ``shadow_status``."""
    when_clauses = " ".join(
        f"when on_ground_accuracy >= {min_accuracy}D and trajectory_mae <= {max_error} then '{label}'"
        for label, (min_accuracy, max_error) in READINESS_THRESHOLDS.items()
    )
    return facts.selectExpr(
        "*",
        """greatest(coalesce(training.mae_latitude, 0), coalesce(training.mae_longitude, 0))
           as trajectory_mae""",
        "coalesce(training.accuracy, 0) as on_ground_accuracy",
    ).selectExpr(
        "*",
        f"case {when_clauses} else 'limited' end as label",
        f"""case when coalesce(training.members, 0) = 0 then 'missing'
                 when trajectory_mae > {SHADOW_WATCH_MAE} then 'watch'
                 else 'ready' end as shadow_status""",
    )


def monitor_runs(
    records: RunRecords,
    settings: MonitorSettings = MonitorSettings(),
    expected_files: Sequence[str] = SITE_ARTIFACTS,
    report_kinds: Sequence[str] = MONITORED_KINDS,
    with_figures: bool = False,
) -> DataFrame:
    """Return each run with its report fields, ``CHECKS`` results and worst result as ``status``."""
    facts = with_report_facts(records.runs, records.reports, report_kinds, with_figures)
    facts_with_inventory = with_inventory(facts, records.artifacts, expected_files)
    age_exprs = {
        "prediction_age_hours": hours_between("batch.generated_at", "started_at"),
        "data_age_hours": hours_between("snapshot_written_at", "started_at"),
    }
    within_max_age = f"<= {float(settings.max_age_hours)}D"
    checks = ", ".join(CHECKS)
    return (
        with_model_quality(facts_with_inventory, settings)
        .withColumns(age_exprs)
        .selectExpr(
            "*",
            f"if({_HAS_COMPRESSED_MODELS}, 'ok', 'warn') as model_compression",
            f"if({_HAS_IMPORTANCES}, 'ok', 'warn') as model_explainability",
            f"""if(batch.count != 0 and prediction_age_hours {within_max_age}, 'ok', 'warn')
                as batch_predictions""",
            f"""case when data_age_hours is null then 'fail'
                     when data_age_hours {within_max_age} then 'ok' else 'warn' end as production_data""",
        )
        .selectExpr(
            "*",
            f"""case when 'fail' in ({checks}) then 'fail'
                     when 'warn' in ({checks}) then 'warn' else 'ok' end as status""",
        )
    )


def check_details() -> Column:
    """Return an array of structs with each check's name, status and human-readable message."""
    messages = {
        "model_artifacts": """if(size(missing) = 0, 'The model folder is complete.',
            'The model folder lacks ' || array_join(missing, ', ') || '.')""",
        "model_quality": """if(size(failures) = 0, 'The training metrics meet all limits.',
            'The training metrics fall short: ' || array_join(failures, ', ') || '.')""",
        "model_compression": """format_string('Compressed forms are reported for %.0f models.',
            coalesce(compression.model_count, 0))""",
        "model_explainability": """format_string('The importance report is %s, with %d features.',
            coalesce(explainability.status, 'missing'), coalesce(explainability.features, 0))""",
        "batch_predictions": """format_string('The last batch has %.0f predictions and is %s.',
            coalesce(batch.count, 0),
            coalesce(round(prediction_age_hours, 1) || ' hours old', 'of unknown age'))""",
        "production_data": """coalesce(
            'The newest snapshot is ' || round(data_age_hours, 1) || ' hours old.',
            'There is no processed snapshot.')""",
    }
    entries = [
        f"struct('{c}' as name, {c} as status, {messages[c]} as message)"
        for c in CHECKS
    ]
    return F.expr(f"array({', '.join(entries)})")


def normalize_gates(
    records: RunRecords,
    settings: MonitorSettings = MonitorSettings(),
    expected_files: Sequence[str] = SITE_ARTIFACTS,
) -> DataFrame:
    """Return the six gate statuses of each run, normalizing success values to ``pass``."""
    monitored_runs = monitor_runs(records, settings, expected_files, REPORT_KINDS)
    return _explode_gates(with_readiness(monitored_runs)).select(
        "run_id", "gate", "status"
    )


def explain_gates(
    records: RunRecords,
    settings: MonitorSettings = MonitorSettings(),
    expected_files: Sequence[str] = SITE_ARTIFACTS,
) -> DataFrame:
    """Return the ``normalize_gates`` output with each gate's metrics and a summary ``message``."""
    monitored_runs = monitor_runs(
        records, settings, expected_files, REPORT_KINDS, with_figures=True
    )
    metrics = {}
    for name, (_, exprs_by_gate) in _GATE_METRICS.items():
        when_clauses = " ".join(
            f"when '{gate}' then {expr}" for gate, expr in exprs_by_gate.items()
        )
        metrics[name] = F.expr(f"case gate {when_clauses} end")
    formatted_metrics = [
        concat(lit(f"{label} "), name) for name, (label, _) in _GATE_METRICS.items()
    ]
    fallback_details = F.expr(
        """case status when 'missing' then 'its report is absent or empty'
                       when 'invalid_json' then 'its report cannot be read'
                       else 'its report gives no figures' end"""
    )
    details = coalesce(
        nullif(concat_ws(", ", *formatted_metrics), lit("")), fallback_details
    )
    message = format_string("The %s gate says '%s': %s.", "gate", "status", details)
    gates_df = _explode_gates(with_readiness(monitored_runs)).withColumns(metrics)
    return gates_df.select(
        "run_id", "gate", "status", *metrics, message.alias("message")
    )


def _explode_gates(monitored_runs: DataFrame) -> DataFrame:
    """Unpivot each monitored run into one row per ``gate``, with that gate's ``status``."""
    status_exprs = {
        "validation": _guard_invalid_json(
            "validation",
            """case validation.success when true then 'pass' when false then 'fail'
                    else coalesce(validation.status, 'unknown') end""",
        ),
        "drift": _guard_invalid_json(
            "drift",
            "coalesce(nullif(drift.status, ''), nullif(drift.result, ''), 'available')",
        ),
        "training": "if(label != 'limited', 'pass', 'warn')",
        "compression": f"if({_HAS_COMPRESSED_MODELS}, 'pass', 'warn')",
        "explainability": f"if({_HAS_IMPORTANCES}, 'pass', 'warn')",
    }
    gates = [
        f"'{kind}', if({kind} is null or {kind}.members = 0, 'missing', {status_expr})"
        for kind, status_expr in status_exprs.items()
    ] + ["'monitoring', status"]
    status = lower("verdict")
    return (
        monitored_runs.selectExpr(
            "*", f"stack({len(gates)}, {', '.join(gates)}) as (gate, verdict)"
        )
        .withColumn(
            "status", when(status.isin(*PASS_STATUSES), "pass").otherwise(status)
        )
        .drop("verdict")
    )


def summarize_sites(records: RunRecords) -> DataFrame:
    """Summarize the health of each site as of its latest run."""
    latest_runs = records.runs.groupBy("site_id").agg(
        count("*").alias("runs"), F.max(struct(*RUN_ORDER))["run_id"].alias("run_id")
    )
    reports = records.reports.join(latest_runs, "run_id", "left_semi")
    artifacts_by_run = (
        records.artifacts.join(latest_runs, "run_id", "left_semi")
        .groupBy("run_id")
        .agg(sort_array(collect_list("name")).alias("names"))
    )
    artifacts = coalesce("names", array())
    required_artifacts = texts(
        name
        for name in SITE_ARTIFACTS
        if not name.endswith(SITE_MODEL_FORMATS["quantised"])
    )
    statuses = [
        F.expr(_guard_invalid_json(kind, f"coalesce({kind}.status, 'missing')")).alias(
            name
        )
        for kind, name in (
            ("validation", "validation_status"),
            ("drift", "drift_status"),
        )
    ]
    return (
        with_report_facts(latest_runs, reports, ["validation", "drift", "batch"])
        .join(artifacts_by_run, "run_id", "left")
        .select(
            "site_id",
            "runs",
            "run_id",
            *statuses,
            zeroifnull("batch.whole_count").alias("batch_count"),
            artifacts.alias("artifacts"),
            (size(array_except(required_artifacts, artifacts)) == 0).alias(
                "models_available"
            ),
        )
    )


def _guard_invalid_json(kind: str, status_expr: str) -> str:
    return f"if({kind} is not null and {kind}.members is null, 'invalid_json', {status_expr})"


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)

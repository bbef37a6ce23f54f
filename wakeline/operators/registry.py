"""Derive the lifecycle stage of each site's models from the log of requested changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from wakeline.functions.literals import texts
from wakeline.functions.text import trimmed
from wakeline.schema import MODEL_KEYS

# Model lifecycle stages; the first is the initial stage.
STAGES = ("Candidate", "Staging", "Production", "Archived")
_MODEL_KEY_COLUMNS = ["site_id", "model_key"]


def get_accepted_changes(changes: DataFrame) -> DataFrame:
    """Return changes with a valid stage, trimming model keys and defaulting null notes to empty."""
    normalized = {"model_key": trimmed("model_key"), "note": coalesce("note", lit(""))}
    return changes.filter(_rejection_reason().isNull()).withColumns(normalized)


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return changes with a missing or unknown stage as submitted, plus a ``reason`` column."""
    return changes.withColumn("reason", _rejection_reason()).filter(
        "reason is not null"
    )


def get_current_stages(accepted_changes: DataFrame) -> DataFrame:
    """Deduplicate changes and return the latest change and change count per site and model."""
    return combine_stages(
        accepted_changes.distinct().withColumn("valid_changes", lit(1))
    )


def combine_stages(stages: DataFrame) -> DataFrame:
    """Merge stages computed from disjoint sets of changes into one row per site and model."""
    latest = F.max(struct("updated_at", "change_id", "stage", "note"))
    return stages.groupBy(*_MODEL_KEY_COLUMNS).agg(
        *[
            latest[name].alias(name)
            for name in ("change_id", "stage", "note", "updated_at")
        ],
        F.sum("valid_changes").alias("valid_changes"),
    )


def _rejection_reason() -> Column:
    stage = col("stage")
    return when(stage.isNull(), "no stage is given").when(
        ~stage.isin(*STAGES), f"the stage is not one of {', '.join(STAGES)}"
    )

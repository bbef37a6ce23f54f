"""Check model directory listings for missing artifacts and compute compression ratios."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    struct,
    when,
)

from wakeline.functions.literals import texts
from wakeline.schema import MODEL_KEYS

# File suffix for each model format stored at a site.
SITE_MODEL_FORMATS = {
    "full": ".keras",
    "portable": ".onnx",
    "zipped": ".onnx.gz",
    "quantised": ".float16_weights.npz",
}
# Files required in a site's model directory.
SITE_ARTIFACTS = (
    "preprocessors.pkl",
    *(
        key + SITE_MODEL_FORMATS[fmt]
        for key in MODEL_KEYS
        for fmt in ("full", "portable", "quantised")
    ),
)


def with_inventory(
    runs: DataFrame,
    artifacts: DataFrame,
    expected_files: Sequence[str] = SITE_ARTIFACTS,
) -> DataFrame:
    """Add each run's ``missing`` files, artifact check status and directory totals."""
    name = col("name")
    inventory = artifacts.groupBy("run_id").agg(
        collect_set(when(name.isin(*expected_files), name)).alias("found"),
        count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("updated_at").alias("last_updated_at"),
    )
    missing = array_except(texts(sorted(expected_files)), coalesce("found", array()))
    return (
        runs.join(inventory, "run_id", "left")
        .fillna(0, ["file_count", "total_bytes"])
        .withColumn("missing", missing)
        .withColumn(
            "model_artifacts", expr("if(array_size(missing) = 0, 'ok', 'fail')")
        )
        .drop("found")
    )


def compute_size_ratios(
    artifacts: DataFrame, formats: dict[str, str] = SITE_MODEL_FORMATS
) -> DataFrame:
    """Compute each derived format's size relative to its source format, per run and model."""

    def build_size_struct(model_key: str) -> Column:
        return struct(
            lit(model_key).alias("model_key"),
            *[
                F.max(when(col("name") == model_key + suffix, col("size_bytes"))).alias(
                    fmt
                )
                for fmt, suffix in formats.items()
            ],
        )

    best_reduction = (
        "array_max(transform(models, m -> 1 - try_divide(m.quantised, m.full)))"
    )
    return (
        artifacts.groupBy("run_id")
        .agg(array(*map(build_size_struct, MODEL_KEYS)).alias("models"))
        .selectExpr("run_id", f"{best_reduction} as best_reduction", "inline(models)")
        .selectExpr(
            "run_id",
            "model_key",
            "`full` as full_bytes",
            "try_divide(portable, `full`) as portable_ratio",
            "try_divide(zipped, portable) as zipped_ratio",
            "try_divide(quantised, `full`) as quantised_ratio",
            "1 - try_divide(quantised, `full`) as storage_reduction",
            "best_reduction",
        )
    )

"""Tests that the threshold sweep pre-aggregates rows before evaluating thresholds."""

import re

from wakeline.operators.evaluation import sweep_thresholds


def test_sweep_preaggregates_with_single_count_and_thresholds_are_inclusive(
    spark, capsys
):
    df = spark.range(42).selectExpr(
        "nullif(id, 41) / 40D as probability", "id >= 20 as target_on_ground"
    )
    metrics_df = sweep_thresholds(df, [])
    metrics_df.explain()
    assert (
        re.findall(r"functions=\[(.*)\]", capsys.readouterr().out)[-1]
        == "partial_count(1)"
    )
    for row in metrics_df.collect():
        assert row.true_positives == 41 - max(20, 2 * row.step)
        assert row.false_positives == max(0, 20 - 2 * row.step)
        assert row.false_negatives == 22 - row.true_positives
        assert row.chosen == (row.step == 10)

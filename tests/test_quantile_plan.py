"""Tests that exact quantiles filter rows using expressions that support codegen."""

import re

from wakeline.operators.distributions import describe


def test_second_pass_filters_without_interpreted_functions(spark, capsys):
    df = spark.range(303).selectExpr("nullif(id % 3, 2) as key", "double(id) as value")
    stats_df = describe(df, ["key"], {"median": 0.5}, few_keys=True)
    stats_df.explain("formatted")
    conditions = re.findall("Condition : .*SIGNUM.*", capsys.readouterr().out)
    assert conditions and not any(
        "lambdafunction" in condition for condition in conditions
    )
    assert dict(stats_df.select("key", "median").collect()) == {
        0: 150,
        1: 151,
        None: 152,
    }

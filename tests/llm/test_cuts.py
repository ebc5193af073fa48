"""Test that ranges approximate their target weight regardless of row weights and partitioning."""

import numpy as np
from pyspark.sql.functions import expr

from adtally.llm.cuts import sample_range_boundaries


def collect_range_cuts(df, weight_expr, target_weight):
    return [
        row.id
        for row in sample_range_boundaries(
            df, ["id"], expr(weight_expr), target_weight
        ).collect()
    ]


def test_ranges_are_weight_balanced_and_independent_of_partitioning(spark):
    df = spark.range(100_000)
    weight_expr = "if(id < 1000, 100, 1)"
    boundaries = collect_range_cuts(df, weight_expr, 20_000)
    cumulative_weights = np.cumsum([0] + [100] * 1000 + [1] * 99_000)
    range_weights = np.diff(cumulative_weights[[0, *boundaries, 100_000]])
    assert range_weights[:-1].min() > 12_000 and range_weights.max() < 28_000
    assert collect_range_cuts(df.repartition(7), weight_expr, 20_000) == boundaries


def test_heavy_row_yields_one_boundary_and_zero_or_null_weight_yields_none(spark):
    assert collect_range_cuts(
        spark.range(5), "CASE id WHEN 1 THEN 1000 WHEN 2 THEN 0 END", 10
    ) == [1]
    assert collect_range_cuts(spark.range(0), "1", 10) == []

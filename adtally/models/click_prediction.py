"""Predict the click probability of a view.

The model multiplies a base rate by one factor per effect. Each factor is the ratio of observed
clicks to those expected from the effects fitted so far, shrunk towards 1 by a prior (a
gamma-Poisson estimate). Values with few views therefore have little effect, and unseen values
have none. Factors are stored in DataFrames, so per-user factors scale to billions of users.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, least, lit, log2

from adtally.functions.measures import sum_columns
from adtally.operators.journeys import label_views
from adtally.operators.sizing import estimate_table_bytes
from adtally.workspace import materialize

# Effects in fitting order, each mapped to its prior weight in clicks.
EFFECT_PRIORS = {
    ("placement_id",): 5.0,
    ("banner_id",): 10.0,
    ("page_id", "banner_id"): 10.0,
    ("user_id",): 5.0,
}

# An aggregate by one of these fields would be nearly as large as the training data.
_HIGH_CARDINALITY_FIELDS = {"page_id", "user_id"}
# Broadcast up to this many bytes of a large factor table, provided that at least this fraction of
# the views then avoids a shuffle.
_COMMON_BYTES = 16 * 2**20
_MIN_BROADCAST_COVERAGE = 1 / 3


@dataclass(frozen=True)
class ClickModel:
    """A base rate and ``factor`` lookup tables, each keyed by its remaining columns.

    ``common`` holds a broadcastable copy of the most viewed rows of each large table. It is only
    a join optimisation and does not affect scores.
    """

    base_rate: float
    factors: tuple[DataFrame, ...] = ()
    common: tuple[DataFrame | None, ...] = ()

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        effect_priors: Mapping[tuple[str, ...], float] = EFFECT_PRIORS,
    ) -> "ClickModel":
        """Fit the model on views labelled with a boolean ``clicked`` column.

        Effects that involve neither user nor page are fitted on an aggregate to avoid a rescan.
        """
        example_counts = examples.withColumns(
            {"views": lit(1), "clicks": col("clicked").cast("int")}
        )
        ad_fields = sorted(
            {field for fields in effect_priors for field in fields}
            - _HIGH_CARDINALITY_FIELDS
        )
        ad_counts = materialize(
            example_counts.groupBy(*ad_fields).agg(*sum_columns("views", "clicks"))
        )
        model = cls(ad_counts.agg(F.sum("clicks") / F.sum("views")).first()[0] or 0.0)
        expected_clicks = F.sum(col("views") * col("probability"))
        for fields, prior in effect_priors.items():
            scored = model.score(
                ad_counts
                if _HIGH_CARDINALITY_FIELDS.isdisjoint(fields)
                else example_counts
            )
            ratio = (F.sum("clicks") + prior) / (expected_clicks + prior)
            factor_table = scored.groupBy(*fields).agg(
                ratio.alias("factor"), *sum_columns("views")
            )
            factor_table = materialize(factor_table)
            factors = (*model.factors, factor_table.drop("views"))
            broadcast_factors = (
                None
                if _HIGH_CARDINALITY_FIELDS.isdisjoint(fields)
                else _select_broadcast_factors(factor_table, fields)
            )
            model = cls(model.base_rate, factors, (*model.common, broadcast_factors))
        return model

    def score(self, views: DataFrame) -> DataFrame:
        """Add the ``probability`` of a click to each view."""
        scored = views.withColumn("probability", lit(self.base_rate))
        adjusted = col("probability") * coalesce("factor", lit(1.0))
        for factor_table, broadcast_factors in zip_longest(self.factors, self.common):
            scored = _join_factor(scored, factor_table, broadcast_factors).withColumn(
                "probability", adjusted
            )
            scored = scored.drop("factor")
        probability = least("probability", lit(1.0)).alias("probability")
        return scored.select(*views.columns, probability)


def predict_clicks(events: DataFrame, train_until: int) -> DataFrame:
    """Train on the views before ``train_until`` (epoch seconds) and score the remaining views."""
    examples = materialize(label_views(events))
    is_training = col("view_ts") < train_until
    return ClickModel.fit(examples.filter(is_training)).score(
        examples.filter(~is_training)
    )


def _select_broadcast_factors(
    factor_table: DataFrame, fields: tuple[str, ...]
) -> DataFrame | None:
    """Select the most viewed rows of a large factor table for a broadcast join.

    Return ``None`` if the whole table fits the size limit or the rows cover too few views.
    """
    view_bucket = floor(log2("views"))
    bucket_stats = factor_table.groupBy(view_bucket.alias("grade")).agg(
        estimate_table_bytes(*fields).alias("n_bytes"), *sum_columns("views")
    )
    buckets = sorted(bucket_stats.collect(), reverse=True)
    n_selected = sum(
        n <= _COMMON_BYTES for n in accumulate(row.n_bytes for row in buckets)
    )
    views = [row.views for row in buckets]
    if n_selected == len(buckets) or sum(
        views[:n_selected]
    ) < _MIN_BROADCAST_COVERAGE * sum(views):
        return None
    return materialize(
        factor_table.filter(view_bucket >= buckets[n_selected - 1].grade).drop("views")
    )


def _join_factor(
    views: DataFrame, factor_table: DataFrame, broadcast_factors: DataFrame | None
) -> DataFrame:
    """Left-join ``factor_table``, shuffling only views with no match in ``broadcast_factors``."""
    join_keys = [name for name in factor_table.columns if name != "factor"]
    if broadcast_factors is None:
        return views.join(factor_table, join_keys, "left")
    shuffle_joined = views.join(
        broadcast(broadcast_factors), join_keys, "left_anti"
    ).join(factor_table, join_keys, "left")
    return views.join(broadcast(broadcast_factors), join_keys).unionByName(
        shuffle_joined
    )

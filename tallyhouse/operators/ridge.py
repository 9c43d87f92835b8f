"""Ridge regression on any number of binary features, with coefficients kept in a DataFrame."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize

# Stop when the squared gradient norm has shrunk by this factor, or at the iteration limit.
TOLERANCE = 1e-4
MAX_ITERATIONS = 30

# Constant feature added to every example. Its coefficient is not regularized.
_INTERCEPT = ""


@dataclass(frozen=True)
class AdditiveModel:
    """Linear model with an `intercept` and one coefficient (`effect`) per feature in `effects`."""

    intercept: float
    effects: DataFrame

    def predict(self, df: DataFrame, features_col: str) -> DataFrame:
        """Add a `prediction` column, ignoring unseen features.

        Identical feature arrays get exactly the same prediction.
        """
        df = materialize(df)
        exploded = (
            df.select(features_col)
            .distinct()
            .withColumn("feature", explode(features_col))
        )
        matched = skew_join(exploded, self.effects, ["feature"])
        totals = materialize(
            matched.groupBy(features_col).agg(F.sum("effect").alias("prediction"))
        )
        prediction = self.intercept + coalesce("prediction", lit(0.0))
        return skew_join(df, totals, [features_col], "left").withColumn(
            "prediction", prediction
        )


def fit_ridge(
    examples: DataFrame, features: Column, label: Column, l2_penalty: float
) -> AdditiveModel:
    """Fit a ridge regression by Jacobi-preconditioned conjugate gradient, one pass per iteration.

    `features` is an array of distinct, non-empty strings. Each coefficient is shrunk as if
    `l2_penalty` extra examples had shown it to be 0. With no examples, the intercept is 0.
    """
    example_id = monotonically_increasing_id().alias("example")
    indexed = materialize(
        examples.select(example_id, features.alias("all"), label.alias("y"))
    )
    mean = indexed.agg(avg("y")).first()[0] or 0.0
    exploded = indexed.withColumn("feature", explode(array_append("all", _INTERCEPT)))

    is_intercept = col("feature") == _INTERCEPT
    penalty = when(is_intercept, 0).otherwise(l2_penalty)
    scale = col("n_examples") + penalty
    gradient = col("gradient")
    direction = col("direction")
    change = col("change")
    aggregates = [
        count("*").alias("n_examples"),
        F.sum(col("y") - mean).alias("gradient"),
    ]
    state = materialize(exploded.groupBy("feature").agg(*aggregates))
    state = state.withColumns({"effect": lit(0.0), "direction": gradient / scale})
    sq_norm = initial_sq_norm = state.agg(F.sum(gradient**2 / scale)).first()[0] or 0.0

    for _ in range(MAX_ITERATIONS):
        if sq_norm <= TOLERANCE * initial_sq_norm:
            break
        state = state.drop("change").join(_gram_product(exploded, state), "feature")
        state = materialize(state.withColumn("change", change + penalty * direction))
        curvature, cross_term, change_sq_norm = state.agg(
            F.sum(direction * change),
            F.sum(gradient * change / scale),
            F.sum(change**2 / scale),
        ).first()
        step = sq_norm / curvature
        new_sq_norm = sq_norm - 2 * step * cross_term + step**2 * change_sq_norm
        state = state.withColumns(
            {
                "effect": col("effect") + step * direction,
                "gradient": gradient - step * change,
            }
        ).withColumn("direction", gradient / scale + new_sq_norm / sq_norm * direction)
        sq_norm = new_sq_norm

    intercept_offset = state.filter(is_intercept).agg(F.sum("effect")).first()[0] or 0.0
    effects = state.filter(~is_intercept).select("feature", "effect", "n_examples")
    return AdditiveModel(mean + intercept_offset, effects)


def _gram_product(example_features: DataFrame, state: DataFrame) -> DataFrame:
    """Multiply the Gram matrix (X^T X) by the `direction` vector, returning one row per feature."""
    directions = state.select("feature", "direction")
    return (
        skew_join(
            example_features.select("example", "feature"), directions, ["feature"]
        )
        .withColumn("moved", F.sum("direction").over(Window.partitionBy("example")))
        .groupBy("feature")
        .agg(F.sum("moved").alias("change"))
    )

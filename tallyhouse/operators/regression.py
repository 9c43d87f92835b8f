"""Logistic regression for very large tables with a few low-cardinality features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, exp, lit

from tallyhouse.sources.scratch import materialize

# L2 regularization strength. Divided by the example count, so it only matters for small datasets.
PRIOR_STRENGTH = 30


def fit_probability(
    examples: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability of `label` as a column expression.

    Features are low-cardinality numeric or boolean columns; nulls are treated as 0. Examples are
    pre-aggregated by feature values, so the input is scanned once and never cached, and the number
    of rows per training iteration does not grow with the input size.

    If the label or all features are constant, return the base rate. With no examples, return 0.
    """
    exprs = {name: coalesce(x.cast("double"), lit(0.0)) for name, x in features.items()}
    grouped = materialize(
        examples.groupBy(*(expr.alias(name) for name, expr in exprs.items())).agg(
            count("*").alias("n_examples"), count_if(label).alias("n_true")
        )
    )
    n_examples, n_true, *has_variance = grouped.agg(
        F.sum("n_examples"),
        F.sum("n_true"),
        *(F.min(name) < F.max(name) for name in exprs),
    ).first()
    feature_cols = [
        name for name, varies in zip(exprs, has_variance, strict=True) if varies
    ]
    if not feature_cols or n_true in (0, n_examples):
        return lit(n_true / n_examples if n_examples else 0.0)

    training = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        grouped.withColumn("label", col("n_true") / col("n_examples"))
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="n_examples",
        regParam=PRIOR_STRENGTH / n_examples,
        tol=0.01,
    ).fit(training)
    weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (exprs[name] * weight for name, weight in weights), lit(model.intercept)
    )
    return 1 / (1 + exp(-log_odds))

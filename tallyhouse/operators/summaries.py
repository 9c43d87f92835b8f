"""Post-processing for aggregates: rankings, grand totals and default rows for missing groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, desc_nulls_last, explode, lit


def top_k(df: DataFrame, measure: str, tiebreaker: str, k: int) -> DataFrame:
    """Return the top k rows by `measure` (nulls last), breaking ties by ascending `tiebreaker`."""
    return df.orderBy(desc_nulls_last(measure), asc_nulls_first(tiebreaker)).limit(k)


def bottom_k(df: DataFrame, measure: str, tiebreaker: str, k: int) -> DataFrame:
    """Return the bottom k rows by `measure` (nulls first), then by ascending `tiebreaker`."""
    return df.orderBy(asc_nulls_first(measure), asc_nulls_first(tiebreaker)).limit(k)


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all rows as a scalar subquery usable in any expression.

    This avoids both a join and a single-partition window, and Spark reuses any shuffles that the
    subquery shares with the main query.
    """
    return df.agg(aggregate).scalar()


def with_required_rows(
    summary: DataFrame,
    keys: Sequence[str],
    labels: Sequence[object],
    counts: Sequence[str] = (),
) -> DataFrame:
    """Add a default row for each label missing from the first key column, e.g. on empty input.

    `summary` must be unique on `keys`, with the other key columns null in rows matching `labels`.
    Added rows have 0 in the `counts` columns and null elsewhere.
    """
    required = summary.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(keys[0]),
        *(lit(0).alias(name) for name in counts),
    )
    measures = [F.max(name).alias(name) for name in summary.columns if name not in keys]
    unioned = summary.unionByName(required, allowMissingColumns=True)
    return unioned.groupBy(*keys).agg(*measures).select(*summary.columns)

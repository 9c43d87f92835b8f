"""Skew-resistant lag that avoids sorting an entity's entire history in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, spark_partition_id, struct

from tallyhouse.sources.scratch import materialize


def with_previous_row(
    df: DataFrame, entity_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the `order_by` values in the entity's prior row, or null if none.

    `order_by` must be unique within an entity. Rows are range-partitioned into roughly equal sizes,
    so a long history spans many tasks even if all its rows share a timestamp. Each partition is
    sorted independently, with the entity's last row carried over from the preceding partition.
    """
    # Materialize because range boundaries are sampled and must match in both branches below.
    partitioned = materialize(
        df.repartitionByRange(entity_col, *order_by).withColumn(
            "stretch", spark_partition_id()
        )
    )
    with_position = partitioned.withColumn("position", struct(*order_by))
    next_partition = lead("stretch").over(
        Window.partitionBy(entity_col).orderBy("stretch")
    )
    boundary_rows = (
        with_position.groupBy(entity_col, "stretch")
        .agg(F.max("position").alias("position"))
        .withColumns({"stretch": next_partition, "is_handed_on": lit(True)})
        .filter(col("stretch").isNotNull())
    )
    window = Window.partitionBy(entity_col, "stretch").orderBy("position")
    return (
        with_position.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("previous", lag("position").over(window))
        .filter(col("is_handed_on").isNull())
        .select(*df.columns, "previous")
    )

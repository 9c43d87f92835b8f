"""Operators for lists stored as delimited strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, trim

from tallyhouse.functions.text import split_literal


def explode_delimited(
    df: DataFrame, column: str, separator: str, output_col: str
) -> DataFrame:
    """Explode a delimited string into one row per item, with the trimmed item in `output_col`.

    Empty and duplicate items are kept. Null yields no rows; an empty string yields one empty item.
    """
    exploded = df.withColumn(output_col, explode(split_literal(col(column), separator)))
    return exploded.withColumn(output_col, trim(output_col))

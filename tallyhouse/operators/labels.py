"""Standardize the spelling of free-text labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, trim

from tallyhouse.functions.text import normalize_label, null_if_spaces
from tallyhouse.operators.cleaning import rewrite
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize


def build_spelling_map(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each spelling in each column to its most frequent variant.

    Variants differ only in case, accents or surrounding spaces. Ties are broken lexicographically,
    and blank values are excluded. Rows are aggregated first, so only distinct spellings are
    normalized and compared.
    """
    spelling_counts = (
        df.unpivot([], list(columns), "field_name", "spelling")
        .filter(trim("spelling") != "")
        .groupBy("field_name", "spelling")
        .agg(count("*").alias("n_rows"))
    )
    return choose_standard_spellings(spelling_counts).select(
        "field_name", "spelling", "standard_spelling", "n_rows", "n_variants"
    )


def choose_standard_spellings(spelling_counts: DataFrame) -> DataFrame:
    """Add `standard_spelling` and `n_variants` to rows of `field_name`, `spelling` and `n_rows`.

    `standard_spelling` is null for blank values.
    """
    spelling = null_if_spaces(col("spelling"))
    window = Window.partitionBy("field_name", "folded")
    most_frequent = F.min(struct(-col("n_rows"), spelling.alias("spelling"))).over(
        window
    )
    return spelling_counts.withColumn("folded", normalize_label(spelling)).select(
        *spelling_counts.columns,
        most_frequent["spelling"].alias("standard_spelling"),
        count("*").over(window).alias("n_variants"),
    )


def apply_standard_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each label in `columns` with its standard spelling, leaving blanks unchanged."""
    spelling_map = build_spelling_map(df, columns)
    corrections = materialize(
        spelling_map.filter(col("spelling") != col("standard_spelling"))
    )
    standardized = df
    for name in columns:
        lookup = corrections.filter(col("field_name") == name).select(
            col("spelling").alias(name), "standard_spelling"
        )
        standardized = (
            skew_join(standardized, lookup, [name], "left", keys_from=df)
            .withColumn(name, coalesce("standard_spelling", name))
            .select(*df.columns)
        )
    return standardized


def standardize_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply standard spellings and convert empty or space-only labels to null."""
    return rewrite(apply_standard_spellings(df, columns), columns, null_if_spaces)

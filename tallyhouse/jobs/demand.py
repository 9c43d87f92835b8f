"""Demand by location, title and skill, aggregated across each label's spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from tallyhouse.jobs.reports import explode_skills
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.labels import choose_standard_spellings
from tallyhouse.sources.scratch import materialize


def aggregate_label_variants(jobs: DataFrame) -> DataFrame:
    """Return mentions, applicants and standard `label` per location, title or skill spelling."""
    mentions = jobs.unpivot(
        "applicants", ["job_location", "job_title"], "field_name", "spelling"
    )
    skills = explode_skills(jobs).select("applicants", lit("skill"), "skill")
    variant_counts = (
        mentions.union(skills)
        .groupBy("field_name", "spelling")
        .agg(count("*").alias("n_rows"), F.sum("applicants").alias("applicants"))
    )
    column_renames = {"n_rows": "demand_count", "standard_spelling": "label"}
    return choose_standard_spellings(variant_counts).withColumnsRenamed(column_renames)


def rank_labels(variants: DataFrame) -> DataFrame:
    """Sum mentions and applicants per label, and rank labels by demand within each field.

    Ties share a rank and null labels are unranked. Ranks are derived from a histogram of demand
    counts to avoid sorting all of a field's labels in a single task.
    """
    labels = variants.groupBy("field_name", "label").agg(
        F.sum("demand_count").alias("demand_count"),
        F.sum("applicants").alias("applicants"),
    )
    join_keys = ["field_name", "demand_count"]
    demand_window = Window.partitionBy("field_name").orderBy(desc("demand_count"))
    rank = F.sum("n_labels").over(demand_window) - col("n_labels") + 1
    histogram = labels.groupBy(*join_keys).agg(count("label").alias("n_labels"))
    ranked = skew_join(
        labels, materialize(histogram.select(*join_keys, rank.alias("rank"))), join_keys
    )
    demand_rank = when(col("label").isNotNull(), col("rank"))
    return ranked.select(*labels.columns, demand_rank.alias("demand_rank"))

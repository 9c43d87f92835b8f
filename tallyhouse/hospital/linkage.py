"""Record linkage: identify patient records that refer to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trim

from tallyhouse.functions.text import ascii_lower, without_digits
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize

_MATCH_KEY = ["birth_date", "first_name", "matched_on", "detail"]


def link_patients(patients: DataFrame) -> DataFrame:
    """Return each record's `person_id` (the minimum linked record id) and `n_records`.

    Two records are linked if they match on birth date and first name, plus either last name (to
    allow for a move) or address (to allow for a name change). Each connected component is a person.

    To avoid pairwise comparisons, records are grouped by match key. Each group is a graph node
    identified by its minimum record id, and a record in two groups forms an edge between them.
    """
    match_keys = _build_match_keys(materialize(_normalize_records(patients)))
    match_groups = (
        match_keys.groupBy(*_MATCH_KEY)
        .agg(F.min("patient_id").alias("group_id"), count("*").alias("n_members"))
        .filter(col("n_members") > 1)
    )
    edges = materialize(
        skew_join(match_keys, match_groups, _MATCH_KEY)
        .groupBy("patient_id")
        .agg(F.min("group_id").alias("node"), F.max("group_id").alias("other_node"))
    )
    components = connected_components(edges.select("node", "other_node"))
    linked_records = materialize(
        skew_join(edges, components, ["node"], "left").select(
            "patient_id", coalesce("component", "node").alias("person_id")
        )
    )
    record_counts = linked_records.groupBy("person_id").agg(
        count("*").alias("n_records")
    )
    return (
        patients.select(col("id").alias("patient_id"))
        .join(
            skew_join(linked_records, record_counts, ["person_id"]),
            "patient_id",
            "left",
        )
        .select(
            "patient_id",
            coalesce("person_id", "patient_id").alias("person_id"),
            coalesce("n_records", lit(1)).alias("n_records"),
        )
    )


def resolve_patient_ids(df: DataFrame, person_mapping: DataFrame) -> DataFrame:
    """Replace each `patient_id` with its `person_id` from `link_patients`.

    This lets any patient-level query run per person, combining visits before and after a new
    registration into one history. Only mappings that change the id are included in the join.
    """
    changed_ids = materialize(
        person_mapping.filter(col("patient_id") != col("person_id")).select(
            "patient_id", "person_id"
        )
    )
    joined = skew_join(df, changed_ids, ["patient_id"], "left")
    resolved = joined.withColumn("patient_id", coalesce("person_id", "patient_id"))
    return resolved.select(*df.columns)


def _normalize_text(text: Column) -> Column:
    return ascii_lower(trim(text))


def _normalize_records(patients: DataFrame) -> DataFrame:
    """Select the match fields, trimming and ASCII-lowercasing text and stripping name digits."""
    return patients.select(
        col("id").alias("patient_id"),
        "birth_date",
        _normalize_text(without_digits(col("first_name"))).alias("first_name"),
        _normalize_text(without_digits(col("last_name"))).alias("last_name"),
        _normalize_text(col("address")).alias("address"),
    )


def _build_match_keys(records: DataFrame) -> DataFrame:
    """Build up to two match keys per record: one on last name and one on address."""
    match_keys = records.unpivot(
        ["patient_id", "birth_date", "first_name"],
        ["last_name", "address"],
        "matched_on",
        "detail",
    )
    return match_keys.filter(
        (col("birth_date") != "") & (col("first_name") != "") & (col("detail") != "")
    )

"""Inpatient stay metrics. Each function takes the identified visits.

A stay is a visit of the given class (ignoring case and surrounding spaces) with non-null timestamps
and `start_ts <= stop_ts`. Stays are deduplicated and aggregated to daily counts before any window
function, so the number of calendar days bounds the window size for each hospital or patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    lead,
    lit,
    trim,
    when,
)

from tallyhouse.functions.dates import epoch_day
from tallyhouse.functions.measures import count_sum, percent
from tallyhouse.functions.text import equals_ignoring_case
from tallyhouse.hospital.cleaning import HOSPITAL_KEY, deduplicate_visits
from tallyhouse.hospital.readmissions import READMISSION_DAYS
from tallyhouse.operators.spreading import explode_range

INPATIENT = "inpatient"


def compute_daily_census(visits: DataFrame, visit_class: str = INPATIENT) -> DataFrame:
    """Count admissions, discharges and stays still open at midnight per hospital and day.

    Open stays give the number of occupied beds. Days where all three counts are 0 are omitted.
    To avoid exploding each stay into days, the census is a running sum of admissions minus
    discharges, and the gaps between changes are forward-filled in parallel.
    """
    hospital_window = Window.partitionBy("organization_id").orderBy("day")
    n_present = col("n_present")
    days_later = col("days_later")
    days_to_next = datediff(lead("day").over(hospital_window), "day")
    changes = (
        _count_daily_admissions_and_discharges(visits, visit_class, *HOSPITAL_KEY)
        .withColumn(
            "n_present",
            F.sum(col("n_admitted") - col("n_discharged")).over(hospital_window),
        )
        .withColumn("n_quiet_days", when(n_present > 0, days_to_next - 1).otherwise(0))
    )

    def zero_on_filled_days(count_col: str) -> Column:
        return when(days_later == 0, col(count_col)).otherwise(0).alias(count_col)

    return explode_range(changes, lit(0), col("n_quiet_days"), "days_later").select(
        *HOSPITAL_KEY,
        date_add("day", days_later.cast("int")).alias("census_day"),
        zero_on_filled_days("n_admitted"),
        zero_on_filled_days("n_discharged"),
        n_present,
    )


def count_post_discharge_readmissions(
    visits: DataFrame, visit_class: str = INPATIENT, days: int = READMISSION_DAYS
) -> DataFrame:
    """Count discharges followed by a readmission within `days`, per hospital.

    This is how readmissions are usually reported. Unlike in `readmissions`, only stays count, the
    interval starts at discharge, and the readmission is attributed to the discharging hospital.
    An admission on the day of discharge is treated as a transfer.
    """
    later_days_window = (
        Window.partitionBy("patient_id")
        .orderBy(epoch_day(col("day")).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    next_admission = F.min(when(col("n_admitted") > 0, col("day"))).over(
        later_days_window
    )
    n_readmitted = when(datediff("next_admission", "day") <= days, col("n_discharged"))
    return (
        _count_daily_admissions_and_discharges(
            visits, visit_class, "patient_id", *HOSPITAL_KEY
        )
        .withColumn("next_admission", next_admission)
        .filter(col("n_discharged") > 0)
        .groupBy(*HOSPITAL_KEY)
        .agg(
            F.sum("n_discharged").alias("n_discharges"),
            count_sum(n_readmitted).alias("n_returns"),
        )
        .withColumn("return_pct", percent(col("n_returns"), col("n_discharges")))
    )


def _count_daily_admissions_and_discharges(
    visits: DataFrame, visit_class: str, *group_cols: str
) -> DataFrame:
    """Return `n_admitted` and `n_discharged`, grouped by `group_cols` and `day`."""
    class_visits = visits.filter(
        equals_ignoring_case(trim("encounter_class"), visit_class)
    )
    return (
        deduplicate_visits(class_visits, *group_cols, "start_ts", "stop_ts")
        .filter(col("start_ts") <= col("stop_ts"))
        .unpivot(list(group_cols), ["start_ts", "stop_ts"], "end", "time")
        .groupBy(*group_cols, col("time").cast("date").alias("day"))
        .agg(
            count_if(col("end") == "start_ts").alias("n_admitted"),
            count_if(col("end") == "stop_ts").alias("n_discharged"),
        )
    )

"""Test approximate aggregations against exact results and evaluate models on held-out data."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    format_string,
    lit,
    month,
    sequence,
    when,
    year,
)

from tallyhouse.hospital import queries as hospital
from tallyhouse.hospital import sql as hospital_sql
from tallyhouse.hospital.risk import predict_readmission_risk
from tallyhouse.jobs import prediction
from tallyhouse.jobs import queries as jobs
from tallyhouse.jobs import sql as jobs_sql
from tallyhouse.jobs.cleaning import clean_jobs
from tallyhouse.operators.clustering import assign_clusters
from tallyhouse.operators.regression import fit_probability
from tallyhouse.sales import customers
from tallyhouse.sales import queries as sales
from tallyhouse.sales import sql as sales_sql
from tallyhouse.sales.forecast import demand_forecast
from tallyhouse.sources.schemas import JOB_POSTINGS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_multiset,
    create_df,
    run_sql,
    collect_tuples,
)

OUTCOMES_SQL = f"""
    SELECT encounter_id, patient_id, start_ts, coalesce(lead(gap_days)
        OVER (PARTITION BY patient_id ORDER BY start_ts, encounter_id) <= 30, false) AS readmitted
    FROM ({hospital_sql.VISIT_HISTORIES})"""


def query_scalar(data_dir, query):
    return run_sql(data_dir, query)[1][0][0]


def test_approx_customer_counts_are_within_tolerance(spark, data_dir):
    exact = {
        row[:4]: row[4:] for row in run_sql(data_dir, sales_sql.EXACT_CUSTOMERS)[1]
    }
    actual = {
        row[:4]: row[4:]
        for row in collect_tuples(sales.approx_customers(spark, data_dir))
    }
    assert actual == {
        key: pytest.approx(counts, rel=0.05) for key, counts in exact.items()
    }


def test_large_approx_customer_counts_are_invariant_to_duplicates_and_partitioning(
    spark,
):
    lines = spark.range(200_000).select(
        col("id").alias("order_id"),
        expr("TIMESTAMP_NTZ '2019-01-01 00:00:00'").alias("order_ts"),
        format_string("%d A St, City %d", "id", col("id") % 2).alias(
            "purchase_address"
        ),
    )
    baseline_df = customers.approx_customers(lines).drop("n_lines")
    duplicated_df = customers.approx_customers(lines.union(lines).repartition(5)).drop(
        "n_lines"
    )
    assert collect_multiset(baseline_df) == collect_multiset(duplicated_df)
    for row in baseline_df.collect():
        expected = pytest.approx(200_000 if row.all_cities else 100_000, rel=0.05)
        assert row.approx_orders == expected and row.approx_buyers == expected


def test_approx_percentile_rank_error_is_within_tolerance(spark, data_dir):
    query = f"""
        SELECT encounter_class, total_claim_cost, date_sub('hour', start_ts, stop_ts)
        FROM (SELECT DISTINCT * FROM ({hospital_sql.CLEAN_VISITS}))"""
    values = defaultdict(list)
    for visit_class, *measures in run_sql(data_dir, query)[1]:
        for metric, value in zip(["claim_cost", "stay_hours"], measures):
            if value is not None:
                values[visit_class, metric].append(float(value))
    actual = collect_tuples(hospital.approx_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(x) for key, x in values.items()
    }
    for visit_class, metric, n_values, *estimates in actual:
        ranked = list(enumerate(sorted(values[visit_class, metric]), start=1))
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            errors = [
                abs(rank - quantile * n_values)
                for rank, value in ranked
                if value == estimate
            ]
            assert min(errors) <= 0.002 * n_values + 1


def test_every_buyer_has_a_segment(spark, data_dir):
    segments = sales.customer_segments(spark, data_dir)
    assert_matches_sql(segments.drop("segment"), data_dir, sales_sql.BUYER_TOTALS)
    assert {row.segment for row in segments.collect()} <= set(range(5))


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    buyers = sales.customer_segments(spark, sample_dir).toPandas()
    points = np.log1p(
        buyers[["n_orders", "revenue"]].astype(float).clip(lower=0).to_numpy()
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(buyers.segment) == set(range(5))
    centroids = np.array(
        [points[buyers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        sq_distances[np.arange(len(points)), buyers.segment].sum()
        <= 0.3 * (points**2).sum()
    )
    assert (sq_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95


def test_outlier_does_not_collapse_other_clusters(spark):
    values = [(float(n),) for n in range(1000)] + [(1e7,)]
    clustered = assign_clusters(
        create_df(spark, values, "x double"), [col("x")], 5, "cluster"
    )
    assert {row.cluster for row in clustered.collect()} == set(range(5))


def test_identical_points_form_one_cluster(spark):
    clustered = assign_clusters(
        create_df(spark, [(0.1,)] * 9, "x double"), [col("x")], 5, "cluster"
    )
    assert collect_tuples(clustered) == [(0.1, 0)] * 9


def test_forecast_covers_every_december_day(spark, data_dir):
    query = f"""
        WITH lines AS (
            SELECT product, CAST(order_ts AS DATE) AS order_day, quantity
            FROM ({sales_sql.CLEAN_LINES})
            WHERE year(order_ts) = 2019 AND product IS NOT NULL AND quantity IS NOT NULL),
        days AS (
            SELECT product, make_date(2019, 12, unnest(range(1, 32))) AS order_day
            FROM (SELECT DISTINCT product FROM lines WHERE month(order_day) < 12))
        SELECT product, order_day, coalesce(sum(quantity), 0) AS actual_units
        FROM days LEFT JOIN lines USING (product, order_day) GROUP BY ALL"""
    forecast = sales.demand_forecast(spark, data_dir)
    assert_matches_sql(forecast.drop("forecast_units"), data_dir, query)
    assert all(0 <= row.forecast_units < math.inf for row in forecast.collect())


def test_forecast_beats_mean_baseline(spark, sample_dir):
    query = f"""
        SELECT product, sum(quantity) / 334 FROM ({sales_sql.CLEAN_LINES})
        WHERE year(order_ts) = 2019 AND month(order_ts) < 12 GROUP BY product"""
    forecast = sales.demand_forecast(spark, sample_dir).toPandas()
    baseline = forecast["product"].map(dict(run_sql(sample_dir, query)[1]))
    abs_error = (forecast.actual_units - forecast.forecast_units).abs().sum()
    assert abs_error <= 0.95 * (forecast.actual_units - baseline).abs().sum()


def test_forecast_fits_trend_and_weekly_seasonality_ignoring_outliers_and_holdout(
    spark,
):
    def expected_units(day):
        return (100 + day.timetuple().tm_yday) * (2 if day.weekday() == 5 else 1)

    training_days = [datetime(2019, 1, 1) + timedelta(n) for n in range(334)]
    lines = [("TV", expected_units(day), day) for day in training_days]
    lines += [("TV", 10**6, datetime(2019, 6, 5)), ("TV", 10**6, datetime(2019, 12, 5))]
    df = create_df(spark, lines, "product string, quantity int, order_ts timestamp_ntz")
    forecast = collect_tuples(demand_forecast(df).drop("actual_units"))
    assert all(
        units == pytest.approx(expected_units(day), rel=0.1)
        for _, day, units in forecast
    )
    without_december = demand_forecast(df.where(month("order_ts") < 12)).drop(
        "actual_units"
    )
    assert_same_rows(collect_tuples(without_december), forecast)


def test_risk_model_scores_every_holdout_visit(spark, data_dir):
    scored = hospital.readmission_risk(spark, data_dir)
    query = f"SELECT * EXCLUDE (start_ts) FROM ({OUTCOMES_SQL}) WHERE year(start_ts) >= 2022"
    assert_matches_sql(scored.drop("risk"), data_dir, query)
    assert all(0 <= row.risk <= 1 for row in scored.collect())


def test_risk_model_beats_base_rate_without_temporal_leakage(spark, sample_dir):
    query = f"SELECT avg(readmitted::INT) FROM ({OUTCOMES_SQL}) WHERE start_ts < '2021-12-01'"
    base_rate = query_scalar(sample_dir, query)
    visits = hospital.clean_visits(spark, sample_dir).drop("death_date")
    scored = predict_readmission_risk(visits).toPandas().set_index("encounter_id")
    brier_score = ((scored.risk - scored.readmitted) ** 2).mean()
    assert brier_score <= 0.95 * ((base_rate - scored.readmitted) ** 2).mean()

    scored_pre_2023 = predict_readmission_risk(
        visits.where(year("start_ts") < 2023)
    ).toPandas()
    assert np.allclose(
        scored_pre_2023.risk, scored.risk[scored_pre_2023.encounter_id], atol=1e-9
    )


def test_risk_falls_back_to_base_rate_for_single_class_training_data(spark, sample_dir):
    visits = hospital.clean_visits(spark, sample_dir).withColumn(
        "patient_id", lit("shared")
    )
    assert {row.risk for row in predict_readmission_risk(visits).collect()} == {1.0}
    untrained = predict_readmission_risk(visits, train_before=date(1900, 1, 1))
    assert {row.risk for row in untrained.collect()} == {0.0}


def test_fit_probability_recovers_known_probabilities(spark):
    exposed = col("id") % 2 == 0
    label = col("id") % 200 < when(exposed, 160).otherwise(20)
    features = {"exposed": exposed, "constant": lit(3), "unknown": lit(None)}
    probability = fit_probability(spark.range(100_000), features, label)
    actual = [
        row.chance
        for row in spark.range(2).select(probability.alias("chance")).collect()
    ]
    assert actual == pytest.approx([0.8, 0.1], abs=0.005)


def test_every_holdout_posting_has_a_prediction(spark, data_dir):
    predicted = jobs.applicant_prediction(spark, data_dir)
    query = f"{jobs_sql.CLEAN_POSTINGS} WHERE date_posted >= '2024-10-01'"
    assert_matches_sql(predicted.drop("predicted_applicants"), data_dir, query)
    assert all(0 <= row.predicted_applicants < math.inf for row in predicted.collect())


def test_predictions_beat_mean_baseline_without_target_leakage(spark, sample_dir):
    training_query = f"{jobs_sql.CLEAN_POSTINGS} WHERE date_posted < '2024-10-01'"
    baseline = query_scalar(
        sample_dir, f"SELECT avg(applicants) FROM ({training_query})"
    )
    postings = jobs.clean_postings(spark, sample_dir)
    predicted = prediction.predict_applicants(postings)
    labeled = predicted.dropna(subset=["applicants"]).toPandas()
    mae = (labeled.applicants - labeled.predicted_applicants).abs().mean()
    assert mae <= 0.9 * (labeled.applicants - baseline).abs().mean()

    masked_target = when(
        col("date_posted") < prediction.PREDICT_FROM, col("applicants")
    )
    masked_df = prediction.predict_applicants(
        postings.withColumn("applicants", masked_target)
    )
    assert_same_rows(
        collect_tuples(masked_df.drop("applicants")),
        collect_tuples(predicted.drop("applicants")),
    )


@pytest.mark.parametrize(
    ("counts", "expected"), [([], 0), (["7"], 7), (["-3", "0"], 0)]
)
def test_predictions_with_empty_or_minimal_training_data(spark, counts, expected):
    rows = [{"applicants": count, "date_posted": "2024-01-01"} for count in counts]
    rows.append({"company": "Unseen", "date_posted": "2024-11-01"})
    predicted = prediction.predict_applicants(
        clean_jobs(create_df(spark, rows, JOB_POSTINGS.schema))
    )
    assert [row.predicted_applicants for row in predicted.collect()] == [
        pytest.approx(expected)
    ]


def test_applicant_factors_recover_known_effects(spark):
    rng, rows = random.Random(8), []
    for _ in range(2000):
        skills = rng.sample(["Doubles", "Halves", "Neutral"], rng.randrange(4))
        count = (
            100
            * 2 ** (("Doubles" in skills) - ("Halves" in skills))
            * rng.uniform(0.8, 1.2)
        )
        rows.append(
            {
                "required_skills": ", ".join(skills) or None,
                "applicants": str(int(count)),
            }
        )
    actual = prediction.compute_applicant_factors(
        clean_jobs(create_df(spark, rows, JOB_POSTINGS.schema))
    )
    expected = {"skill=doubles": 2, "skill=neutral": 1, "skill=halves": 0.5}
    assert dict(collect_tuples(actual.drop("n_postings"))) == pytest.approx(
        expected, rel=0.05
    )


def test_applicant_factors_include_rarest_feature_at_high_cardinality(spark):
    def make_postings(n_rows, company_expr, applicants, date_posted):
        base_df = clean_jobs(
            create_df(spark, [{"date_posted": date_posted}], JOB_POSTINGS.schema)
        )
        numbered = base_df.withColumn("n", explode(sequence(lit(1), lit(n_rows))))
        return numbered.withColumns(
            {"company": expr(company_expr), "applicants": lit(applicants)}
        )

    postings = (
        make_postings(5000 * 16, "concat('Firm ', n % 5000)", 99, "2024-01-01")
        .union(make_postings(15, "'Rare'", 799, "2024-01-01"))
        .union(make_postings(1, "'RARE'", None, "2024-11-01"))
    )
    factors = collect_tuples(prediction.compute_applicant_factors(postings))
    # With 15 postings and a prior weight of 5, the log effect shrinks to 15 / (15 + 5) = 75%.
    assert len(factors) == 5001 and factors[0] == (
        "company=rare",
        pytest.approx(8**0.75, 0.01),
        15,
    )
    [predicted] = prediction.predict_applicants(postings).collect()
    assert predicted.predicted_applicants == pytest.approx(100 * 8**0.75, 0.01)


def test_features_are_normalized_and_include_salary_bucket(spark):
    posting = {
        "company": " Café\nskill=x ",
        "remote": " ",
        "salary": "£40k - £55k",
        "required_skills": "SQL,  sql , , R",
    }
    [row] = prediction.with_features(
        create_df(spark, [posting], JOB_POSTINGS.schema)
    ).collect()
    assert row.traits == [
        "company=cafe\nskill=x",
        "salary=£40000+",
        "skill=sql",
        "skill=r",
    ]

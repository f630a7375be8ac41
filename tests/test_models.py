"""Check that models beat simple baselines on out-of-time data, avoid data leakage and handle messy input."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from cartwheel.functions.times import at
from cartwheel.operators.baskets import BLOCK_ITEMS
from cartwheel.plans.models import delivery, jobs, propensity
from cartwheel.plans.models.recommendations import POPULARITY_WEIGHT, SHRINKAGE
from cartwheel.sources.tables import Tables
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql, write_tables

FIRST_ATTEMPTS_SQL = """
    SELECT request_id, (
        SELECT first((e.status = 'SendUnsuccessful')::INT ORDER BY e.created_time, e.event_id) FROM {live_events} e
        WHERE e.request_id = r.request_id AND e.status IN ('SendUnsuccessful', 'Completed')
    )
    FROM {live_requests} r WHERE created_time >= DATE '2022-05-01'
"""
LEAD_TIMES_SQL = "SELECT *, if(delivered >= created_time, epoch(delivered - created_time) / 3600, NULL) AS hours"
LEAD_TIMES_SQL += " FROM {live_requests}"


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.1")


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_roc_auc(labels, scores):
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_failure_model_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    scored_pdf = to_pandas(jobs.delivery_failure_model(spark, sample_dir)).dropna(
        subset="label"
    )
    assert compute_roc_auc(scored_pdf.label, scored_pdf.failure_probability) >= 0.68
    assert scored_pdf.failure_probability.mean() == pytest.approx(
        scored_pdf.label.mean(), abs=0.02
    )


def test_saved_failure_model_scores_messy_data_using_only_booking_features(
    spark, messy_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    scored_df = jobs.delivery_failure_model(spark, messy_dir, model_dir=model_dir)
    assert_rows_equal(
        scored_df.drop("failure_probability"), run_sql(messy_dir, FIRST_ATTEMPTS_SQL)
    )
    assert to_pandas(scored_df).failure_probability.between(0, 1).all()

    post_booking_columns = [
        "status",
        "state",
        "modified_time",
        "shipped_time",
        "delivery_attempts",
        "need_redelivery",
    ]
    bookings_df = (
        Tables(spark, messy_dir)
        .requests.drop(*post_booking_columns)
        .join(scored_df, "request_id", "left_semi")
    )
    rescored_df = delivery.predict_failure(PipelineModel.load(model_dir), bookings_df)
    assert_rows_equal(
        rescored_df.select("request_id", "failure_probability"), scored_df.drop("label")
    )


def test_time_model_beats_median_baseline(spark, sample_dir):
    scored_pdf = to_pandas(jobs.delivery_time_model(spark, sample_dir)).dropna(
        subset="actual_hours"
    )
    training_median_sql = (
        f"SELECT median(hours) FROM ({LEAD_TIMES_SQL}) WHERE delivered < '2022-05-01'"
    )
    [(median,)] = collect_sorted_rows(run_sql(sample_dir, training_median_sql))
    mae = (scored_pdf.actual_hours - scored_pdf.predicted_hours).abs().mean()
    assert mae <= 0.8 * (scored_pdf.actual_hours - median).abs().mean()


def test_time_model_handles_messy_bookings(spark, messy_dir):
    scored_df = jobs.delivery_time_model(spark, messy_dir)
    expected_sql = f"SELECT request_id, hours FROM ({LEAD_TIMES_SQL}) WHERE created_time >= '2022-05-01'"
    assert_rows_equal(
        scored_df.drop("predicted_hours"), run_sql(messy_dir, expected_sql)
    )
    assert to_pandas(scored_df).predicted_hours.between(0, 1e6).all()


def test_propensity_model_meets_auc_threshold_for_next_month_purchases(
    spark, sample_dir
):
    scored_pdf = to_pandas(jobs.purchase_propensity_model(spark, sample_dir))
    assert compute_roc_auc(scored_pdf.label, scored_pdf.score) >= 0.75


def test_propensity_scores_ignore_sessions_after_cutoff(spark, messy_dir):
    scored_df = jobs.purchase_propensity_model(spark, messy_dir)
    expected_sql = """
        SELECT visitor, count(*) FILTER (started < '2017-07-01') AS past,
               (count(*) FILTER (strftime(started, '%Y%m') = '201707' AND transactions >= 1) > 0)::INT
        FROM {flat_sessions} GROUP BY visitor HAVING past > 0
    """
    assert_rows_equal(scored_df.drop("score"), run_sql(messy_dir, expected_sql))
    assert to_pandas(scored_df).score.between(0, 1).all()

    pre_cutoff_df = (
        Tables(spark, messy_dir)
        .sessions()
        .where(col("visit_start_time") < at(jobs.PROPENSITY_CUTOFF))
    )
    rescored_df = propensity.score_purchase_propensity(
        pre_cutoff_df, jobs.PROPENSITY_CUTOFF, None
    )
    assert_rows_equal(rescored_df.drop("label"), scored_df.drop("label"))


def test_models_predict_zero_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        shipment_requests=[{"request_id": 1, "created_time": datetime(2022, 6, 1)}],
        web_sessions=[
            {"full_visitor_id": "1", "visit_start_time": datetime(2017, 6, 15)}
        ],
    )
    assert_rows_equal(jobs.delivery_failure_model(spark, data_dir), [(1, None, 0.0)])
    assert_rows_equal(jobs.delivery_time_model(spark, data_dir), [(1, None, 0.0)])
    assert_rows_equal(
        jobs.purchase_propensity_model(spark, data_dir), [("1", 1, 0, 0.0)]
    )
    assert_rows_equal(jobs.visitor_segments(spark, data_dir), [("1", 1, 0, 0, 0, 0)])
    assert_rows_equal(jobs.product_recommendations(spark, data_dir), [])


def test_models_train_on_two_examples_with_identical_features(spark, tmp_path):
    january = datetime(2022, 1, 1)
    june = datetime(2022, 6, 1)
    outcomes = [(1, "Completed", 2), (2, "SendUnsuccessful", 2), (2, "Completed", 4)]
    visits = [("buyer", 5, None), ("other", 5, None), ("buyer", 6, 1)]
    data_dir = write_tables(
        tmp_path,
        shipment_requests=[
            {"request_id": n, "created_time": t}
            for n, t in ((1, january), (2, january), (3, june))
        ],
        tracking_events=[
            {
                "event_id": n,
                "request_id": request_id,
                "status": status,
                "created_time": january.replace(day=day),
            }
            for n, (request_id, status, day) in enumerate(outcomes)
        ],
        web_sessions=[
            {
                "full_visitor_id": visitor_id,
                "visit_start_time": datetime(2017, month, 9),
                "totals": {"transactions": count},
            }
            for visitor_id, month, count in visits
        ],
    )
    assert jobs.delivery_failure_model(
        spark, data_dir
    ).first().failure_probability == pytest.approx(0.5, abs=0.01)
    assert 24 < jobs.delivery_time_model(spark, data_dir).first().predicted_hours < 72
    assert list(
        to_pandas(jobs.purchase_propensity_model(spark, data_dir)).score
    ) == pytest.approx([0.5, 0.5], abs=0.01)


def check_recommendations(spark, data_dir):
    """Validate the recommendation lists and return visitor hit counts for the model and the best-seller baseline."""
    purchases_sql = "SELECT DISTINCT visitor, product_name, started < '2017-06-01' AS past FROM {purchases}"
    purchases_pdf = run_sql(data_dir, purchases_sql).to_pandas()
    past_purchases = (
        purchases_pdf[purchases_pdf.past].groupby("visitor").product_name.apply(set)
    )
    holdout_purchases = (
        purchases_pdf[~purchases_pdf.past].groupby("visitor").product_name.apply(set)
    )
    buyer_counts = purchases_pdf[purchases_pdf.past].product_name.value_counts()
    best_sellers = sorted(
        buyer_counts.index, key=lambda name: (-buyer_counts[name], name)
    )

    recs_by_visitor = dict(
        list(
            to_pandas(jobs.product_recommendations(spark, data_dir)).groupby(
                "full_visitor_id"
            )
        )
    )
    assert set(recs_by_visitor) == {
        visitor
        for visitor, products in past_purchases.items()
        if len(products) < len(best_sellers)
    }
    hits = baseline_hits = 0
    for visitor, recs_pdf in recs_by_visitor.items():
        recs_pdf = recs_pdf.sort_values("rec_rank")
        candidates = [
            name for name in best_sellers if name not in past_purchases[visitor]
        ]
        assert list(recs_pdf.rec_rank) == list(range(1, min(5, len(candidates)) + 1))
        assert recs_pdf.product_name.is_unique and set(recs_pdf.product_name) <= set(
            candidates
        )
        assert (
            recs_pdf.score.is_monotonic_decreasing and np.isfinite(recs_pdf.score).all()
        )
        hits += bool(holdout_purchases.get(visitor, set()) & set(recs_pdf.product_name))
        baseline_hits += bool(
            holdout_purchases.get(visitor, set()) & set(candidates[:5])
        )
    return hits, baseline_hits


def test_recommendations_beat_best_seller_baseline(spark, sample_dir):
    hits, baseline_hits = check_recommendations(spark, sample_dir)
    assert hits >= 1.2 * baseline_hits > 0


def test_recommendations_with_few_candidate_products(strained_spark, messy_dir):
    check_recommendations(strained_spark, messy_dir)


@pytest.mark.parametrize(("size", "visitors"), [(80, 3), (BLOCK_ITEMS + 12, 2)])
def test_recommendations_count_all_pairs_in_long_purchase_history(
    spark, tmp_path, size, visitors
):
    def make_purchase_session(visitor_id, product_names):
        hit = {
            "product": [
                {"product_name": name, "product_revenue": 1} for name in product_names
            ]
        }
        return {
            "full_visitor_id": visitor_id,
            "visit_start_time": datetime(2017, 1, 1),
            "hits": [hit],
        }

    product_names = [f"product {n:03d}" for n in range(size)]
    sessions = [
        make_purchase_session("new", product_names[:1]),
        *(make_purchase_session(str(n), product_names) for n in range(visitors)),
    ]
    data_dir = write_tables(tmp_path, web_sessions=sessions)
    recs_df = jobs.product_recommendations(
        spark, data_dir, count=size, min_shared_visitors=visitors
    )
    expected_score = visitors / (
        visitors + 1 + SHRINKAGE
    ) + POPULARITY_WEIGHT * visitors / (visitors + 1)
    assert_rows_equal(
        recs_df,
        [
            ("new", rank, name, expected_score)
            for rank, name in enumerate(product_names[1:], 1)
        ],
    )


def test_segments_explain_most_variance(spark, sample_dir):
    visitors_pdf = to_pandas(jobs.visitor_segments(spark, sample_dir))
    features_pdf = np.log1p(
        visitors_pdf[["sessions", "pageviews", "transactions", "revenue"]].clip(lower=0)
        / [1, 1, 1, 1e6]
    )
    within_cluster_sse = (
        (
            (
                features_pdf
                - features_pdf.groupby(visitors_pdf.segment).transform("mean")
            )
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse
        <= 0.15 * ((features_pdf - features_pdf.mean()) ** 2).to_numpy().sum()
    )
    assert (
        features_pdf.groupby(visitors_pdf.segment)
        .mean()
        .sum(axis=1)
        .is_monotonic_increasing
    )
    assert set(visitors_pdf.segment) == set(range(5))


def test_segments_report_totals_per_visitor(spark, messy_dir):
    totals_sql = """
        SELECT visitor, count(*), coalesce(sum(COLUMNS(['pageviews', 'transactions', 'revenue'])), 0)::BIGINT
        FROM {flat_sessions} GROUP BY visitor
    """
    assert_rows_equal(
        jobs.visitor_segments(spark, messy_dir).drop("segment"),
        run_sql(messy_dir, totals_sql),
    )


def test_five_distinct_points_produce_five_segments(spark, tmp_path):
    pageviews = [0] * 200 + [-3, None, 1000, 1001, 1002, 10**9]
    sessions = [
        {"full_visitor_id": str(n), "totals": {"pageviews": count}}
        for n, count in enumerate(pageviews)
    ]
    segments_df = jobs.visitor_segments(
        spark, write_tables(tmp_path, web_sessions=sessions)
    )
    expected = [(-3, 0), (0, 0), (1000, 1), (1001, 2), (1002, 3), (10**9, 4)]
    assert_rows_equal(segments_df.select("pageviews", "segment").distinct(), expected)

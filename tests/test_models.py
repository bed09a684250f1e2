"""Tests that the models outperform simple baselines on held-out data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlens import rules
from ledgerlens.models import imputation, linkage, order_risk, regression
from ledgerlens.plans import inputs, matching, predictions
from ledgerlens.sources.tables import read_table
from tests.rows import (
    append_table_files,
    timestamp_at,
    make_df,
    hit,
    order,
    make_purchase,
    collect_sorted_tuples,
)

HOUR = 3600


@pytest.fixture(scope="module")
def shop(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def orders(shop) -> pd.DataFrame:
    return pd.read_parquet(f"{shop}/ledger_orders.parquet").dropna(
        subset="created_at_utc"
    )


def collect_labelled_rows(scored_df: DataFrame, label_col: str) -> pd.DataFrame:
    return scored_df.dropna(subset=label_col).toPandas()


def roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def target_encode(
    train_values: pd.Series, train_labels: pd.Series, values: pd.Series
) -> pd.Series:
    return values.fillna("").map(train_labels.groupby(train_values.fillna("")).mean())


def test_suppression_risk_auc_beats_browser_baseline(spark, shop, orders):
    scored_pdf = collect_labelled_rows(
        predictions.suppression_risk_model(spark, shop), "has_ga4_match"
    )
    train_pdf = orders[orders.created_at_utc.dt.day % 5 != 0].dropna(
        subset="has_ga4_match"
    )
    is_untracked = ~scored_pdf.has_ga4_match
    baseline_scores = target_encode(
        train_pdf.browser, ~train_pdf.has_ga4_match.astype(bool), scored_pdf.browser
    )
    assert roc_auc(scored_pdf.miss_probability, is_untracked) > roc_auc(
        baseline_scores, is_untracked
    )
    assert scored_pdf.miss_probability.mean() == pytest.approx(
        is_untracked.mean(), abs=0.02
    )


def test_reversal_risk_auc_beats_gateway_baseline(spark, shop, orders):
    scored_pdf = collect_labelled_rows(
        predictions.reversal_risk_model(spark, shop), "financial_status"
    )
    pre_cutoff_pdf = orders[orders.created_at_utc < predictions.TRAINING_CUTOFF]
    train_pdf = pre_cutoff_pdf.dropna(subset="financial_status")
    train_labels, test_labels = (
        pdf.financial_status.isin(rules.REVERSED_STATUSES)
        for pdf in (train_pdf, scored_pdf)
    )
    baseline_auc = roc_auc(
        target_encode(train_pdf.gateway, train_labels, scored_pdf.gateway), test_labels
    )
    assert roc_auc(scored_pdf.reversal_probability, test_labels) > baseline_auc + 0.02


def test_revenue_imputation_beats_median_baseline(spark, shop):
    scored_pdf = collect_labelled_rows(
        predictions.missing_revenue_model(spark, shop), "held_out_value"
    )
    positive_revenue_df = inputs.load_purchases(spark, shop).where("ga4_revenue > 0")
    median = positive_revenue_df.agg(F.median("ga4_revenue")).first()[0]
    mae = (scored_pdf.estimated_revenue - scored_pdf.held_out_value).abs().mean()
    assert mae < 0.6 * (median - scored_pdf.held_out_value).abs().mean()


def test_source_prediction_beats_session_source_baseline(spark, shop):
    predictions_df = predictions.missing_source_model(spark, shop)
    scored_pdf = predictions_df.where("utm_source <> '(not set)'").toPandas()
    model_correct, baseline_correct = (
        (scored_pdf[column] == scored_pdf.utm_source).sum()
        for column in ("predicted_source", "session_source")
    )
    assert len(scored_pdf) > 1000 and model_correct > baseline_correct


@pytest.mark.parametrize(
    "job, low, high",
    [
        (predictions.suppression_risk_model, 0, 1),
        (predictions.reversal_risk_model, 0, 1),
        (predictions.missing_revenue_model, 1, 100),
        (predictions.missing_source_model, "", "\U0010ffff"),
    ],
)
def test_edge_case_rows_are_scored_within_bounds(
    crowded_spark, awkward_dir, job, low, high
):
    scores = [row[-1] for row in job(crowded_spark, awkward_dir).collect()]
    assert scores and all(low <= score <= high for score in scores)


@pytest.mark.parametrize("statuses", [[], ["paid"], ["paid", "voided"]])
def test_unseen_orders_are_scored_with_minimal_training_data(spark, statuses):
    train_df = make_df(
        spark, "ledger_orders", [order("A", status=status) for status in statuses]
    )
    test_df = make_df(
        spark, "ledger_orders", [order("B", None, gateway="new"), order("C", "9" * 16)]
    )
    assert all(
        0 < row[-1] < 1
        for row in order_risk.predict_reversal_risk(train_df, test_df).collect()
    )


def test_imputation_handles_missing_training_data(spark):
    schema = """ga4_revenue bigint, item_count bigint, item_category string, utm_source string,
        session_source string, session_medium string, page_referrer string"""
    all_null_df = make_df(spark, schema, [{}])
    assert (
        imputation.estimate_revenue(all_null_df, all_null_df).first().estimated_revenue
        > 0
    )
    assert (
        imputation.predict_source(all_null_df.limit(0), all_null_df)
        .first()
        .predicted_source
        is None
    )


def test_detects_duplicate_fires_and_server_feed_outage(spark, shop):
    incidents_df = predictions.tracking_incident_detection(spark, shop)
    incidents = collect_sorted_tuples(
        incidents_df, "incident_start", "incident_end", "likely_cause"
    )
    assert [(f"{start:%m-%d}", cause) for start, _, cause in incidents] == [
        ("01-21", "duplicate_fires"),
        ("01-27", "server_feed_outage"),
    ]
    assert (incidents[1][1] - incidents[1][0]).total_seconds() == 5 * HOUR


def test_incident_detection_has_no_false_positives_on_low_volume_data(spark, data_root):
    assert predictions.tracking_incident_detection(
        spark, str(data_root / "sf0.001")
    ).isEmpty()


def test_detects_segment_time_range_and_cause_of_injected_incidents(spark, tmp_path):
    rng = random.Random(9)
    events, ledger_orders, hits = [], [], []
    for minute in range(240 * 60):
        hour = minute // 60
        transaction_id = f"T{minute}"
        seconds = minute * 60
        browser = ("One", "Two", "Three")[minute % 3]
        stream_id = minute % 2
        is_untracked = (30 <= hour < 36 and browser == "Two") or (
            80 <= hour < 85 and stream_id == 1
        )
        if not (is_untracked or 130 <= hour < 133) and rng.random() < 0.95:
            events.append(
                make_purchase(
                    transaction_id,
                    10,
                    seconds,
                    stream_id=stream_id,
                    device={"browser": browser},
                )
            )
        if not 180 <= hour < 182:
            ledger_orders.append(
                order(transaction_id, seconds=seconds, browser=browser)
            )
        if not is_untracked:
            hits.append(hit(minute, transaction_id, seconds=seconds))

    data_dir = append_table_files(
        tmp_path, web_events=events, ledger_orders=ledger_orders, tag_hits=hits
    )
    incidents_df = predictions.tracking_incident_detection(spark, data_dir)
    time_range_cols = ("incident_start", "incident_end")
    assert collect_sorted_tuples(
        incidents_df, *time_range_cols, "browser", "stream_id", "likely_cause"
    ) == [
        (
            timestamp_at(30 * HOUR),
            timestamp_at(36 * HOUR),
            "Two",
            None,
            "browser_blocking",
        ),
        (
            timestamp_at(80 * HOUR),
            timestamp_at(85 * HOUR),
            None,
            1,
            "storefront_tag_outage",
        ),
        (timestamp_at(130 * HOUR), timestamp_at(133 * HOUR), None, None, "export_loss"),
        (
            timestamp_at(180 * HOUR),
            timestamp_at(182 * HOUR),
            None,
            None,
            "orders_missing_from_ledger",
        ),
    ]


def test_linkage_recovers_pairs_with_masked_ids(spark, shop):
    events_df = read_table(spark, shop, "web_events")
    ledger_df = read_table(spark, shop, "ledger_orders")
    null_revenue_purchases = collect_sorted_tuples(
        inputs.load_purchases(spark, shop).where("ga4_revenue IS NULL"),
        "event_timestamp_utc",
        "transaction_id",
    )
    sampled_ids = {
        key
        for key, in collect_sorted_tuples(
            ledger_df.where("order_id LIKE 'WS%7'"), "order_id"
        )
    }
    ground_truth = {
        timestamp: key
        for timestamp, key in null_revenue_purchases
        if key in sampled_ids
    }
    masked_params = F.filter(
        "event_params",
        lambda p: ~p.value.string_value.isin(*ground_truth.values()).eqNullSafe(True),
    )

    links_df = linkage.link_unmatched_records(
        events_df.withColumn("event_params", masked_params), ledger_df
    )
    predicted_pairs = collect_sorted_tuples(links_df, "event_timestamp_utc", "order_id")
    is_correct = [
        ground_truth[timestamp] == key
        for timestamp, key in predicted_pairs
        if timestamp in ground_truth
    ]
    assert np.mean(is_correct) > 0.97 and sum(is_correct) > 0.6 * len(
        set(ground_truth.values())
    )


def test_links_are_one_to_one_and_disjoint_from_rule_based_matches(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    links_pdf = predictions.probabilistic_order_linkage(spark, data_dir).toPandas()
    rule_matches_pdf = matching.match_leftovers_by_time(spark, data_dir).toPandas()
    combined_pdf = pd.concat([links_pdf[rule_matches_pdf.columns], rule_matches_pdf])
    assert (
        len(links_pdf) > 10
        and links_pdf.match_probability.between(linkage.MIN_PROBABILITY, 1).all()
    )
    assert not combined_pdf.duplicated(["order_id", "created_at_utc"]).any()
    assert not combined_pdf.duplicated(["transaction_id", "event_timestamp_utc"]).any()


def test_regression_learns_rare_category_of_high_cardinality_feature(spark):
    rows = [(f"shop {i % 5000}", 10.0) for i in range(50_000)] + [("rare", 110.0)] * 4
    train_df = make_df(spark, "shop string, amount double", rows)
    features = regression.Features({"shop": col("shop")}, lit(0))
    prediction_col = regression.fit_mean(train_df, col("amount"), features)
    test_df = make_df(spark, "shop string", [("rare",), ("shop 1",), ("unseen",)])
    rare_prediction, *other_predictions = (
        row[0] for row in test_df.select(prediction_col).collect()
    )
    assert 80 < rare_prediction < 110 and other_predictions == pytest.approx(
        [10, 10], abs=0.5
    )


@pytest.mark.parametrize("rivals, links", [(1, 1), (2, 0)])
def test_linkage_skips_tied_candidate_orders(spark, shop, rivals, links):
    offset_seconds = 400 * 24 * HOUR
    unmatched_purchase = make_purchase(
        None, None, offset_seconds, params={"value": 98_765.5}
    )
    candidate_orders = [
        order(f"rival-{'ab'[n]}", "98765.50", seconds=offset_seconds + 5)
        for n in range(rivals)
    ]
    links_df = linkage.link_unmatched_records(
        read_table(spark, shop, "web_events").union(
            make_df(spark, "web_events", [unmatched_purchase])
        ),
        read_table(spark, shop, "ledger_orders").union(
            make_df(spark, "ledger_orders", candidate_orders)
        ),
    )
    assert links_df.where(col("order_id").startswith("rival")).count() == links

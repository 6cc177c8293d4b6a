"""Tests that validate the fitted models against brute-force solutions and held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pytest

from lanemark import Warehouse
from lanemark.estimation import queries, segments
from lanemark.estimation.outside_cost import CostModel, build_order_features
from tests.builders import CONTRACT, SPOT, Freight, at, by, create_df
from tests.compare import assert_same_frames, assert_same_rows, run_sql_spec


def test_bid_strengths_fit_observed_pairwise_wins(spark, model):
    bids_by_step = defaultdict(dict)
    for bid in run_sql_spec("spot_bids", model):
        if bid.carrier_key is not None:
            lowest_bids = bids_by_step[bid.step_key]
            lowest_bids[bid.carrier_key] = min(
                bid.bid_amount, lowest_bids.get(bid.carrier_key, math.inf)
            )
    rivals, wins = defaultdict(list), Counter()
    for lowest_bids in bids_by_step.values():
        for carrier, rival in permutations(lowest_bids, 2):
            if lowest_bids[carrier] != lowest_bids[rival]:
                rivals[carrier].append(rival)
                wins[carrier] += lowest_bids[carrier] < lowest_bids[rival]

    ratings = by(queries.carrier_bid_strength(spark, model), "carrier_key")
    assert ratings.keys() == rivals.keys()
    for carrier, contest_count, win_count, strength in ratings.values():
        assert (contest_count, win_count) == (len(rivals[carrier]), wins[carrier])
        expected_wins = sum(
            strength / (strength + ratings[rival].strength) for rival in rivals[carrier]
        )
        assert expected_wins + 2 * strength / (strength + 1) == pytest.approx(
            win_count + 1, abs=1e-8
        )


def test_outside_cost_model_is_accurate_on_held_out_orders(spark, sample, tmp_path):
    predictions = by(
        queries.outside_cost_model(spark, sample, target_dir=str(tmp_path)), "order_key"
    )
    held_out = [order for order in predictions.values() if order.order_role == "TEST"]
    errors = [
        abs(order.predicted_cost / float(order.actual_cost) - 1) for order in held_out
    ]
    assert len(errors) >= 100 and np.median(errors) <= 0.1

    report = Warehouse(spark, str(tmp_path))["outside_cost_error"].read().first()
    assert report.held_out_orders == len(errors)
    assert report.median_relative_error == pytest.approx(np.median(errors), abs=0.002)
    rescored_df = CostModel.load(spark, report.model_folder).predict(
        build_order_features(sample, date(2026, 1, 1))
    )
    reloaded_costs = dict(rescored_df.select("order_key", "predicted_cost").collect())
    assert all(
        reloaded_costs[key] == order.predicted_cost
        for key, order in predictions.items()
    )


def test_held_out_charges_do_not_leak_into_cost_model(spark, model_of):
    freight = Freight()
    freight.outside_order("held out", SPOT, 9000, ship_date=date(2026, 1, 1))
    freight.fleet_order(
        "far off",
        ship_date=date(9999, 1, 1),
        total_distance_km=2**31 - 1,
        source_location_id=None,
    )

    def predict_costs():
        return [
            order.predicted_cost
            for order in queries.outside_cost_model(spark, model_of(freight)).collect()
        ]

    assert predict_costs() == [None, None]
    freight.outside_order("training", CONTRACT, 1200)
    assert predict_costs() == [1200, 1200]


def test_rejection_model_meets_auc_and_calibration_targets_on_held_out_requests(
    spark, sample, tmp_path
):
    scored_df = queries.tender_rejection_model(spark, sample, target_dir=str(tmp_path))
    rows = by(scored_df, "request_key").values()
    positives, negatives = (
        np.array([row[2] for row in rows if row.rejected is label])
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
    assert auc >= 0.78
    assert np.mean([*positives, *negatives]) == pytest.approx(
        len(positives) / len(rows), abs=0.03
    )
    report = Warehouse(spark, str(tmp_path))["tender_rejection_quality"].read().first()
    assert report.area_under_roc == pytest.approx(auc)
    repartitioned = sample.reading(
        tendering_requests=sample.sources["tendering_requests"].repartition(3)
    )
    assert_same_frames(queries.tender_rejection_model(spark, repartitioned), scored_df)


def test_rejection_model_scores_every_held_out_request(spark, model_of):
    freight = Freight()
    rejected = freight.request(
        freight.tender_step(freight.order("O")), sent_at=at("00:00:00", "2026-01-01")
    )
    freight.add("tendering_requests", **rejected)
    for status in ("REJECTED", "REJECTED", "AWARDED"):
        freight.respond(rejected, status)
    orphan = freight.request({}, None, sent_at=at("09:00:00", "2026-02-01"))
    freight.request({}, sent_at=None)
    expected = [(rejected["request_key"], True), (orphan["request_key"], False)]
    untrained_df = queries.tender_rejection_model(spark, model_of(freight))
    assert_same_rows(untrained_df.collect(), [(*row, None) for row in expected])
    freight.respond(freight.request({}), "rejected")
    single_class_df = queries.tender_rejection_model(spark, model_of(freight))
    assert_same_rows(single_class_df.collect(), [(*row, 0.0) for row in expected])


def test_route_segments_are_compact_converged_and_deterministic(spark, sample):
    segments_df = queries.route_segments(spark, sample)
    routes = segments_df.collect()
    points = np.array(
        [(math.log(route.compared_orders), *route[2:5]) for route in routes]
    )
    points, labels = (points - points.mean(axis=0)) / points.std(axis=0), np.array(
        [route.segment for route in routes]
    )
    assert set(labels) == {0, 1, 2, 3}
    distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(4)
        ]
    )
    assert (distances.argmin(axis=0) == labels).all()
    assert distances.min(axis=0).sum() <= 0.6 * (points**2).sum()
    assert_same_frames(
        segments.with_segments(segments_df.drop("segment").repartition(5)), segments_df
    )


def test_routes_with_identical_features_share_one_segment(spark):
    schema = "route_key bigint, compared_orders bigint, spot_share double, loss_share double, fallback_share double"
    profiles_df = create_df(
        spark, schema, [(key, 3, 1 / 3, 0.0, 1.0) for key in range(3)]
    )
    assert [
        route.segment for route in segments.with_segments(profiles_df).collect()
    ] == [0, 0, 0]


def test_forecast_outperforms_last_rate_baseline(spark, data_dir):
    forecasts = (
        queries.route_rate_forecast(spark, data_dir / "sf0.1").dropna().collect()
    )
    forecast_error = sum(
        abs(row.forecast_rate - float(row.actual_rate)) for row in forecasts
    )
    assert len(forecasts) >= 300
    assert forecast_error <= 0.9 * float(
        sum(abs(row.last_rate - row.actual_rate) for row in forecasts)
    )


def test_forecast_is_robust_to_outliers_and_does_not_leak_future_data(spark, model_of):
    freight = Freight()
    route = freight.route()
    for month, amount in {
        "2025-01": 1000,
        "2025-06": 1000,
        "2025-07": 1000,
        "2025-09": -5,
        "2026-03": 10_000,
    }.items():
        freight.outside_order(
            month, SPOT, amount, ship_date=date.fromisoformat(f"{month}-15")
        )
    freight.outside_order("too short a series", CONTRACT, 900)

    def run_forecast():
        return sorted(queries.route_rate_forecast(spark, model_of(freight)).collect())

    baseline = run_forecast()
    freight.outside_order("future", SPOT, 7000, ship_date=date(2026, 5, 1))
    assert [row[:6] for row in baseline] == [
        (route, "SPOT", f"2026-0{month}", 4, 10_000, None) for month in (4, 5, 6)
    ]
    assert all(900 < row.forecast_rate < 1300 for row in baseline)
    assert [row[5:] for row in run_forecast()] == [
        (None, baseline[0][6]),
        (7000, baseline[1][6]),
        (None, baseline[2][6]),
    ]

"""Check ranking, calibration, threshold and drift metrics against hand-computed values on small datasets."""

import math

import pytest

from holdfast.functions.tables import create_local_dataframe
from holdfast.operators.drift import population_stability
from holdfast.plans import reviews
from tests.support import write_tables

# Sorted by descending score, with a tie at 0.7 between a positive ("leave") and a negative ("stay").
LABELLED_SCORES = [
    (0.95, "leave"),
    (0.7, "leave"),
    (0.7, "stay"),
    (0.5, "stay"),
    (0.29, "leave"),
    (0.21, "stay"),
]


@pytest.fixture(scope="module")
def reviews_dir(tmp_path_factory):
    rows = [
        {
            "review_id": review_id,
            "desk": "north",
            "risk_score": score,
            "actual_outcome": outcome,
        }
        for review_id, (score, outcome) in enumerate(LABELLED_SCORES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("reviews"), risk_reviews=[*rows, rows[0]]
    )


def test_ranking_quality(spark, reviews_dir):
    (metrics,) = (
        reviews.ranking_quality(spark, reviews_dir).filter("desk = 'north'").collect()
    )
    assert metrics.roc_auc == pytest.approx((3 + 2.5 + 1) / 9)
    assert metrics.average_precision == pytest.approx((1 / 1 + 2 / 3 + 3 / 5) / 3)


def test_threshold_sweep(spark, reviews_dir):
    metrics = {
        row.threshold_pct: row
        for row in reviews.threshold_sweep(spark, reviews_dir).collect()
    }
    actual_counts = {
        pct: (metrics[pct].true_positives, metrics[pct].false_positives)
        for pct in metrics
    }
    expected_counts = (
        [(3, 3)] * 22
        + [(3, 2)] * 8
        + [(2, 2)] * 21
        + [(2, 1)] * 20
        + [(1, 0)] * 25
        + [(0, 0)] * 5
    )
    assert actual_counts == dict(enumerate(expected_counts))
    midpoint = metrics[50]
    assert (midpoint.false_negatives, midpoint.true_negatives) == (1, 1)
    assert (
        midpoint.precision_score,
        midpoint.recall_score,
        midpoint.f1_score,
    ) == pytest.approx((1 / 2, 2 / 3, 4 / 7))
    assert metrics[100].precision_score == 0


def test_score_calibration(spark, reviews_dir):
    bands_df = (
        reviews.score_calibration(spark, reviews_dir)
        .filter("desk = 'north'")
        .orderBy("band")
    )
    actual = bands_df.select(
        "band", "mean_score", "observed_rate", "brier_score"
    ).collect()
    expected = [
        (2, 0.25, 0.5, (0.71**2 + 0.21**2) / 2),
        (5, 0.5, 0, 0.25),
        (7, 0.7, 0.5, 0.29),
        (9, 0.95, 1, 0.0025),
    ]
    assert [tuple(band) for band in actual] == [
        pytest.approx(band) for band in expected
    ]


@pytest.mark.parametrize(
    "known", [[30.0] * 200, [7.0] * 4 + [30.0] * 196], ids=["constant", "heavily tied"]
)
def test_drift_is_detected_in_both_directions(spark, known):
    periods = {"same": known, "fallen": [7.0] * 200, "risen": [90.0] * 200}
    rows = [(name, days) for name, values in periods.items() for days in values]
    current_df = create_local_dataframe(spark, rows, "month string, days double")
    drift = population_stability(
        create_local_dataframe(spark, zip(known), "days double"),
        current_df,
        "month",
        ["days"],
    ).collect()
    assert {row.month: row.verdict for row in drift} == {
        "same": "stable",
        "fallen": "shifted",
        "risen": "shifted",
    }


def test_population_stability_index_with_two_bins(spark):
    baseline_df = create_local_dataframe(
        spark, zip([1.0, 2.0, 3.0, 4.0]), "days double"
    )
    current_df = create_local_dataframe(
        spark,
        [("may", days) for days in (1.0, 3.0, 3.5, 4.0)],
        "month string, days double",
    )
    (drift,) = population_stability(
        baseline_df, current_df, "month", ["days"], tiles=2
    ).collect()
    assert drift.stability_index == pytest.approx(
        (math.log(3.5 / 2.5) - math.log(1.5 / 2.5)) / 5.5
    )

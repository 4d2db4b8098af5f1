"""Tests for nearest neighbour search and SMOTE, checked against brute-force results."""

import numpy as np
import pytest

from holdfast.functions.tables import create_local_dataframe
from holdfast.operators.neighbours import find_nearest_neighbours
from holdfast.operators.rebalancing import generate_smote_samples
from holdfast.plans import sampling
from tests.support import column, read_workspace_table

pytestmark = pytest.mark.usefixtures("many_slices")


def compute_pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def test_neighbour_recall_is_high_with_small_blocks_and_duplicate_points(spark):
    vectors = np.random.default_rng(1).normal(size=(4500, 10))
    vectors[::3] = 0.25
    points_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "key bigint, vector array<double>"
    )
    neighbours = np.array(
        column(
            find_nearest_neighbours(points_df, 5, block_rows=256), "neighbours", "key"
        )
    )
    distances = compute_pairwise_distances(vectors)
    assert all(len(set(neighbour_ids)) == 5 for neighbour_ids in neighbours)
    assert (
        np.take_along_axis(distances, neighbours, axis=1) <= np.sort(distances)[:, 4:5]
    ).mean() > 0.9


def test_smote_interpolates_between_neighbours_and_balances_classes(
    spark, usual_dir, tmp_path
):
    samples = (
        sampling.synthesize_minority(spark, usual_dir, str(tmp_path))
        .orderBy("synthetic_id")
        .toPandas()
    )
    balanced = read_workspace_table(spark, tmp_path, "balanced").toPandas()
    assert balanced.churn.mean() == 0.5 and balanced.is_synthetic.sum() == len(samples)
    assert list(samples.synthetic_id) == list(range(1, len(samples) + 1))

    minority = (
        balanced[~balanced.is_synthetic & (balanced.churn == 1)]
        .set_index("customer_id")
        .features
    )
    source_counts = samples.source_id.value_counts().reindex(
        minority.index, fill_value=0
    )
    assert source_counts.max() - source_counts.min() <= 1
    vectors, (source, neighbour) = np.stack(minority), map(
        minority.index.get_indexer, (samples.source_id, samples.neighbour_id)
    )
    interpolated = vectors[source] + samples.fraction.to_numpy()[:, None] * (
        vectors[neighbour] - vectors[source]
    )
    np.testing.assert_allclose(np.stack(samples.features), interpolated, atol=1e-12)
    distances = compute_pairwise_distances(vectors)
    ranks = (distances[source] < distances[source, neighbour][:, None]).sum(axis=1)
    np.testing.assert_allclose(np.bincount(ranks)[:5] / len(samples), 0.2, atol=0.03)
    np.testing.assert_allclose(
        np.quantile(samples.fraction, [0, 0.25, 0.5, 1]), [0, 0.25, 0.5, 1], atol=0.03
    )


@pytest.mark.parametrize(
    ("stayed", "left", "expected"),
    [(0, 0, 0), (5, 0, 0), (5, 1, 0), (3, 3, 0), (2, 7, 5)],
)
def test_smote_requires_at_least_two_minority_rows(spark, stayed, left, expected):
    rows = [(key, int(key < left), [float(key)]) for key in range(stayed + left)]
    df = create_local_dataframe(
        spark, rows, "id bigint, label int, features array<double>"
    )
    samples = generate_smote_samples(df, "id", "label", "features").collect()
    assert [(row.label, row.source_id + row.neighbour_id) for row in samples] == [
        (0, 15)
    ] * expected

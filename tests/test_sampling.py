"""Tests that splits, folds and resampling produce exact sizes and are independent of partitioning."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from holdfast.bank import CUSTOMER_TYPES
from holdfast.functions.tables import create_local_dataframe
from holdfast.operators import rebalancing, splitting
from holdfast.operators.splitting import (
    RandomOrder,
    exact_split,
    stable_split,
    assign_stratified_folds,
)
from holdfast.plans import sampling
from tests.support import column, get_query_plan, read_workspace_table


def labelled(spark, sizes: dict[int, int]):
    labels = [label for label, size in sizes.items() for _ in range(size)]
    return create_local_dataframe(spark, enumerate(labels), "id bigint, label int")


def sort_by_sampling_hash(ids) -> list:
    return sorted(
        ids, key=lambda key: (hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], key)
    )


def held_out(split_df) -> set:
    return set(column(split_df.filter("subset = 'test'"), "id"))


@pytest.mark.parametrize(
    ("rows", "test_rows"), [(0, 0), (1, 1), (11, 3), (15, 3), (50_000, 10_000)]
)
def test_exact_split_holds_out_first_20_percent_in_hash_order(spark, rows, test_rows):
    assert held_out(exact_split(spark.range(rows), "id")) == set(
        sort_by_sampling_hash(range(rows))[:test_rows]
    )


def test_exact_split_does_not_shuffle(spark):
    assert "Exchange" not in get_query_plan(exact_split(spark.range(100), "id"))


def test_exact_split_accepts_string_keys(spark):
    ids = [f"key {i}" for i in range(40)]
    assert held_out(
        exact_split(create_local_dataframe(spark, zip(ids), "id string"), "id")
    ) == set(sort_by_sampling_hash(ids)[:8])


def test_exact_split_finds_cutoff_when_large_buckets_need_multiple_scans(
    spark, monkeypatch
):
    monkeypatch.setattr(splitting, "_DIGITS_PER_SCAN", 1)
    monkeypatch.setattr(splitting, "_BUCKETS_PER_SCAN", 16)
    assert held_out(exact_split(spark.range(20_000), "id")) == set(
        sort_by_sampling_hash(range(20_000))[:4000]
    )


def test_exact_split_breaks_hash_ties_by_key(spark):
    hash_df = (
        spark.range(400_000)
        .groupBy(splitting.draw("id", 42))
        .agg(F.min("id").alias("a"), F.max("id").alias("b"))
    )
    _, min_id, max_id = hash_df.filter("a < b").first()
    df = create_local_dataframe(spark, [(max_id,), (min_id,)], "id bigint")
    assert held_out(exact_split(df, "id")) == {min_id}


def test_stable_split_preserves_assignments_as_table_grows(spark):
    small_test_ids, large_test_ids = (
        held_out(stable_split(spark.range(size), "id")) for size in (1000, 5000)
    )
    assert small_test_ids == {key for key in large_test_ids if key < 1000}
    assert len(large_test_ids) == pytest.approx(1000, rel=0.1)


def test_rejects_id_column_as_class_label(spark):
    with pytest.raises(ValueError, match="not a class label"):
        RandomOrder(spark.range(1000), "id", 1, strata="id")


@pytest.mark.parametrize("sizes", [{0: 100, 1: 31}, {0: 2, 1: 1}, {1: 7}])
def test_folds_are_balanced_within_and_across_classes(spark, sizes):
    df = labelled(spark, sizes)
    folds_df = assign_stratified_folds(df, "id", "label")
    counts = Counter((row.label, row.fold) for row in folds_df.collect())
    assert counts.total() == sum(sizes.values())
    for labels in [*zip(sizes), sizes]:
        fold_sizes = [
            sum(counts[label, fold] for label in labels) for fold in (1, 2, 3)
        ]
        assert max(fold_sizes) - min(fold_sizes) <= 1
    assert column(
        assign_stratified_folds(df.repartition(5), "id", "label"), "fold"
    ) == column(folds_df, "fold")


@pytest.mark.parametrize("sizes", [{0: 100, 1: 7}, {0: 3, 1: 30}, {0: 5, 1: 5}, {1: 4}])
def test_resampling_balances_classes(spark, sizes):
    df = labelled(spark, sizes)
    undersampled_df = rebalancing.undersample(df, "id", "label").balanced
    assert Counter(column(undersampled_df, "label")) == dict.fromkeys(
        sizes, min(sizes.values())
    )

    majority_size = max(sizes.values())
    oversampled_rows = rebalancing.oversample(
        df, "id", "label", block=4
    ).balanced.collect()
    assert Counter(row.label for row in oversampled_rows) == dict.fromkeys(
        sizes, majority_size
    )
    assert len(set(oversampled_rows)) == sum(sizes.values())
    assert all(
        copies - majority_size // sizes[row.label] in (0, 1)
        for row, copies in Counter(oversampled_rows).items()
    )


def test_undersampling_is_deterministic_and_independent_of_id_order(spark):
    df = labelled(spark, {0: 4000, 1: 1000})
    kept_flags = column(rebalancing.undersample(df, "id", "label").marked, "kept")
    assert sum(kept_flags[:2000]) == pytest.approx(500, abs=60)
    assert (
        column(rebalancing.undersample(df.repartition(3), "id", "label").marked, "kept")
        == kept_flags
    )


def test_jobs_use_only_training_customers_and_write_balanced_tables(
    spark, awkward_dir, tmp_path
):
    train_ids = column(
        sampling.read_training_customers(spark, awkward_dir),
        "customer_id",
        "customer_id",
    )
    assert (
        column(sampling.cv_folds(spark, awkward_dir), "customer_id", "customer_id")
        == train_ids
    )
    for job in (sampling.undersample_majority, sampling.oversample_minority):
        copies_by_id = {
            key: int(copies)
            for key, _, copies in job(spark, awkward_dir, str(tmp_path)).collect()
        }
        balanced_df = read_workspace_table(spark, tmp_path, "balanced")
        assert sorted(copies_by_id) == train_ids
        assert balanced_df.columns == list(CUSTOMER_TYPES)
        assert Counter(row.customer_id for row in balanced_df.collect()) == Counter(
            copies_by_id
        )
        assert balanced_df.agg(avg("churn")).first()[0] == 0.5


def test_splits_and_folds_reject_existing_output_column(spark):
    df = spark.range(10).selectExpr(
        "id", "id % 2 AS label", "id AS Fold", "id AS subset"
    )
    for split_fn in (
        exact_split,
        stable_split,
        lambda df, key: assign_stratified_folds(df, key, "label"),
    ):
        with pytest.raises(ValueError, match="already have a column"):
            split_fn(df, "id")

"""Class rebalancing for training data: class weights, undersampling, oversampling and SMOTE."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from holdfast.functions.literals import map_literal
from holdfast.operators.joins import lookup_join
from holdfast.operators.neighbours import find_nearest_neighbours
from holdfast.operators.ordering import add_row_numbers
from holdfast.operators.splitting import MAX_STRATA, RandomOrder, validate_strata, draw
from holdfast.problem import SEED
from holdfast.session import get_shuffle_partitions
from holdfast.storage.scratch import materialize

NUM_NEIGHBOURS = 5


class ResamplingResult(NamedTuple):
    """The input annotated with each row's sampling outcome (``marked``) and the resampled output (``balanced``)."""

    marked: DataFrame
    balanced: DataFrame


def with_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Add class_rows, class_share and ``weight``. Weights sum to the row count, with an equal total per class."""
    class_counts = dict(
        df.dropna(subset=label).groupBy(label).count().take(MAX_STRATA + 1)
    )
    validate_strata(label, class_counts)
    total_rows = lit(sum(class_counts.values()))
    class_rows = map_literal(
        class_counts, df.schema[label].dataType.simpleString(), "bigint"
    )[col(label)]
    share = try_divide(class_rows, total_rows)
    weight = try_divide(total_rows, class_rows * len(class_counts))
    return df.withColumns(
        {"class_rows": class_rows, "class_share": share, "weight": weight}
    )


def undersample(
    df: DataFrame, key: str, label: str, seed: int = SEED
) -> ResamplingResult:
    """Randomly downsample every class to the exact size of the smallest. The ``kept`` column flags sampled rows."""
    order = RandomOrder(df, key, f"undersample-{seed}", strata=label)
    minority_count = min(order.sizes.values(), default=0)
    marked_df = df.withColumn(
        "kept", order.first(dict.fromkeys(order.sizes, minority_count))
    )
    return ResamplingResult(marked_df, marked_df.filter("kept").drop("kept"))


def oversample(
    df: DataFrame, key: str, label: str, seed: int = SEED, block: int = 1024
) -> ResamplingResult:
    """Replicate rows as evenly as possible until every class matches the largest. ``copies`` is each row's count."""
    order = RandomOrder(df, key, f"oversample-{seed}", strata=label)
    majority_count = max(order.sizes.values(), default=0)
    copies = order.first(
        {value: majority_count % size for value, size in order.sizes.items()}
    ).cast("bigint")
    for value, size in order.sizes.items():
        copies += when(col(label).eqNullSafe(value), majority_count // size).otherwise(
            0
        )
    marked_df = df.withColumn("copies", copies)

    blocks_df = (
        _repartition_copies(marked_df, block)
        if any(majority_count > block * size for size in order.sizes.values())
        else marked_df
    )
    return ResamplingResult(
        marked_df,
        blocks_df.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
            "copies"
        ),
    )


def generate_smote_samples(
    df: DataFrame,
    key: str,
    label: str,
    features_col: str,
    num_neighbours: int = NUM_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Generate the synthetic minority rows needed to balance two classes (SMOTE; Chawla et al., 2002).

    Each row has a 1-based ``synthetic_id``. Its ``features_col`` array is interpolated by a random ``fraction`` from
    that of ``source_id`` to that of ``neighbour_id``, one of the source's nearest neighbours in the same class.
    Minority rows are used as sources round-robin. The result is empty if that class has fewer than two rows.
    """
    class_counts = sorted(df.groupBy(label).count().select("count", label).take(3))
    if len(class_counts) > 2:
        raise ValueError(f"{label} has more than two classes")
    (minority_count, minority_label), (majority_count, _) = (
        class_counts if len(class_counts) == 2 else [(0, None)] * 2
    )
    num_samples = majority_count - minority_count if minority_count > 1 else 0

    minority_df = df.filter(col(label) == minority_label)
    hashed_df = minority_df.select(
        key, features_col, label, draw(key, f"synthesize-{seed}")
    ).toDF("key", "vector", "label", "draw")
    points_df, _ = add_row_numbers(hashed_df, ["draw", "key"], "turn")
    sources_df = materialize(
        points_df.join(
            find_nearest_neighbours(points_df, num_neighbours, seed=seed), "key"
        )
    )
    targets_df = points_df.select(
        col("key").alias("neighbour_id"), col("vector").alias("target")
    )

    def sample_uniform(salt: str) -> Column:
        return pmod(xxhash64(lit(f"{salt}-{seed}"), "id"), lit(2**52)) / 2**52

    samples_df = df.sparkSession.range(num_samples).withColumn(
        "turn", col("id") % max(minority_count, 1)
    )
    neighbour = get(
        "neighbours", (sample_uniform("neighbour") * F.size("neighbours")).cast("int")
    )
    with_source_df = lookup_join(
        samples_df, sources_df, "turn", "inner", row_key=["id"]
    ).withColumn("neighbour_id", neighbour)
    pairs_df = lookup_join(
        with_source_df, targets_df, "neighbour_id", "inner", row_key=["id"]
    ).withColumn("fraction", sample_uniform("way"))
    return pairs_df.select(
        (col("id") + 1).alias("synthetic_id"),
        col("label").alias(label),
        *[col("key").alias("source_id"), "neighbour_id", "fraction"],
        zip_with(
            "vector",
            "target",
            lambda start, end: start + col("fraction") * (end - start),
        ).alias(features_col),
    )


def _repartition_copies(marked_df: DataFrame, block: int) -> DataFrame:
    """Split large copy counts into blocks and repartition them, so that no single task writes a whole class."""
    copies = col("copies")
    blocks_df = (
        marked_df.filter(copies > block)
        .withColumn("_start", explode(sequence(lit(0), copies - 1, lit(block))))
        .repartition(get_shuffle_partitions(marked_df.sparkSession))
        .withColumn("copies", least(copies - col("_start"), lit(block)))
        .drop("_start")
    )
    return marked_df.filter(copies <= block).unionByName(blocks_df)

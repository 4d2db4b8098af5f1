"""Row numbers and running totals without a window over a whole table or a whole group.

Rows are range-partitioned into partitions of similar size, so a large group spans many partitions. Each partition is
aggregated independently and offset by the totals of the preceding ones. The partitioned data is materialized because
Spark samples the range boundaries, and both passes must see the same boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from holdfast.functions.literals import array_literal
from holdfast.storage.scratch import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add 0-based row numbers in ascending ``order_by`` order as ``output_col``. Return the result and its row count."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.min(output_col), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    total_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = total_rows - first_id
        total_rows += row_count
    return (
        partitioned_df.withColumn(
            output_col,
            col(output_col) + array_literal(offsets, "bigint")[col("_slice")],
        ).drop("_slice"),
        total_rows,
    )


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each of ``columns``.

    ``<name>_before`` sums the group's rows with a smaller ``order_by`` value, and ``<name>_total`` sums the whole
    group. ``order_by`` must be unique within a group; aggregate ties first.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals_df = partitioned_df.groupBy(*group_by, "_slice").agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    offsets_df = partition_totals_df.select(
        struct(*group_by, "_slice").alias("_piece"),
        *[
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_before")
            for name in columns
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in columns],
    )

    running_window = (
        Window.partitionBy("_piece")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sums = {
        f"{name}_before": col(f"{name}_before")
        + F.sum(name).over(running_window)
        - col(name)
        for name in columns
    }
    joined_df = partitioned_df.withColumn("_piece", struct(*group_by, "_slice")).join(
        offsets_df, "_piece"
    )
    return joined_df.withColumns(preceding_sums).drop("_piece", "_slice")

"""Target encoding for high-cardinality columns: each value is encoded as its smoothed positive rate.

The rate is (positives + smoothing * prior) / (rows + smoothing), which shrinks rare and unseen values towards the
prior, the overall positive rate. Training rows are encoded out-of-fold to prevent target leakage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, get, try_divide, zeroifnull

from holdfast.functions.literals import array_literal
from holdfast.functions.tables import create_local_dataframe
from holdfast.operators.joins import lookup_join
from holdfast.session import run_concurrently
from holdfast.storage.scratch import materialize

SMOOTHING = 10.0

_SETTINGS_SCHEMA = "columns array<string>, sizes array<bigint>, positives array<bigint>, smoothing double"


@dataclass(frozen=True)
class TargetEncoding:
    """A lookup table per column with each ``value`` and its per-fold ``sizes`` and ``positives``, plus fold totals.

    Values are matched exactly, and null is its own category. The lookup tables have no size limit.
    """

    tables: dict[str, DataFrame]
    sizes: list[int]
    positives: list[int]
    smoothing: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        label_col: str,
        num_folds: int,
        smoothing: float = SMOOTHING,
    ) -> "TargetEncoding":
        """Count rows and positives per value and fold. Requires a 0/1 label and a ``fold`` from 1 to ``num_folds``."""
        fold_conditions = [col("fold") == fold for fold in range(1, num_folds + 1)]
        counts = [
            array(*[count_if(in_fold) for in_fold in fold_conditions]).alias("sizes"),
            array(
                *[
                    count_if(in_fold & (col(label_col) == 1))
                    for in_fold in fold_conditions
                ]
            ).alias("positives"),
        ]
        jobs = [
            partial(
                materialize, train_df.groupBy(col(name).alias("value")).agg(*counts)
            )
            for name in columns
        ]
        totals, *tables = run_concurrently(
            train_df.sparkSession, [train_df.agg(*counts).first, *jobs]
        )
        return cls(
            dict(zip(columns, tables)), totals.sizes, totals.positives, smoothing
        )

    def transform(
        self, df: DataFrame, key_col: str, own_fold: Column | None = None
    ) -> DataFrame:
        """Add ``<column>_rate`` for each column. The rate is null if there are no training rows to estimate it from.

        ``own_fold`` is the fold to exclude when encoding a row, and is null for rows outside the training set.
        """
        rate = self._rate(col("_positives"), col("_sizes"), own_fold)
        for name, lookup_df in self.tables.items():
            # Wrap the join key in an array to make the join null-safe.
            counts_df = lookup_df.select(array("value"), "sizes", "positives").toDF(
                "_value", "_sizes", "_positives"
            )
            joined_df = lookup_join(
                df.withColumn("_value", array(name)),
                counts_df,
                "_value",
                row_key=[key_col],
            )
            df = joined_df.select(*df.columns, rate.alias(f"{name}_rate"))
        return df

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``settings`` and, under ``rates``, each lookup table with its ``rate`` computed over all folds."""
        rate = self._rate(col("positives"), col("sizes"), own_fold=None)
        for name, lookup_df in self.tables.items():
            lookup_df.withColumn("rate", rate).write.parquet(f"{path}/rates/{name}")
        settings = (list(self.tables), self.sizes, self.positives, self.smoothing)
        create_local_dataframe(spark, [settings], _SETTINGS_SCHEMA).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TargetEncoding":
        columns, *settings = spark.read.parquet(f"{path}/settings").first()
        return cls(
            {name: spark.read.parquet(f"{path}/rates/{name}") for name in columns},
            *settings,
        )

    def _rate(
        self, positives: Column, sizes: Column, own_fold: Column | None
    ) -> Column:
        def sum_out_of_fold(fold_counts: Column) -> Column:
            total = sum(fold_counts[index] for index in range(len(self.sizes)))
            return zeroifnull(
                total
                if own_fold is None
                else total - zeroifnull(get(fold_counts, own_fold - 1))
            )

        prior = try_divide(
            *[
                sum_out_of_fold(array_literal(counts, "bigint"))
                for counts in (self.positives, self.sizes)
            ]
        )
        return try_divide(
            sum_out_of_fold(positives) + self.smoothing * prior,
            sum_out_of_fold(sizes) + self.smoothing,
        )

"""Standard, min-max and robust scaling. Each computes (value - centre) / spread, treating a spread of 0 as 1."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from holdfast.functions.aggregates import mean, population_variance
from holdfast.functions.literals import double_sql
from holdfast.ml.column_stage import ColumnEstimator, ColumnModel
from holdfast.operators.quantiles import quartiles
from holdfast.operators.reshape import collect_column_statistics


class ScalerModel(ColumnModel):
    """Scales values without clipping and preserves missing values."""

    def rewrite(
        self,
        value: str,
        centre: float | None = None,
        spread: float = 0.0,
        value_count: int = 0,
    ) -> str:
        return f"({value} - {double_sql(centre)}) / {double_sql(spread or 1.0)}"


class ImputingScalerModel(ScalerModel):
    """Imputes missing values with the centre, so they scale to exactly 0. A column whose variance overflows becomes 0."""

    def rewrite(self, value: str, **stats: float) -> str:
        if not all(map(math.isfinite, stats.values())):
            return double_sql(0)
        return f"coalesce({super().rewrite(value, **stats)}, 0)"


def _compute_moments(df: DataFrame, columns: list[str]) -> dict[str, Row]:
    aggregates = [
        mean("value").alias("mean"),
        population_variance("value").alias("variance"),
    ]
    return collect_column_statistics(
        df, columns, [*aggregates, count("*").alias("row_count")]
    )


class Standardiser(ColumnEstimator):
    """Centres on the mean and scales by the population standard deviation (MLlib uses the sample standard deviation)."""

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        column_stats = {
            name: {
                "centre": row.mean,
                "spread": math.sqrt(row.variance),
                "value_count": row.value_count,
            }
            for name, row in _compute_moments(dataset, self.columns).items()
        }
        return ScalerModel(self.columns, learned=column_stats)


class ZeroFillStandardiser(Standardiser):
    """Applies ``Standardiser``, then fills missing values with 0. They are excluded from the standard deviation."""

    def _fit(self, dataset: DataFrame) -> ImputingScalerModel:
        return ImputingScalerModel(self.columns, learned=super()._fit(dataset).figures)


class ImputingStandardiser(ColumnEstimator):
    """Equivalent to ``MeanImputer`` followed by ``Standardiser``, fitted in a single scan.

    Mean imputation preserves the mean and multiplies the variance by the fraction of non-missing rows.
    """

    def _fit(self, dataset: DataFrame) -> ImputingScalerModel:
        column_stats = {
            name: {
                "centre": row.mean,
                "spread": math.sqrt(row.variance * row.value_count / row.row_count),
            }
            for name, row in _compute_moments(dataset, self.columns).items()
        }
        return ImputingScalerModel(self.columns, learned=column_stats)


class MinMaxScaler(ColumnEstimator):
    """Maps the training minimum to 0 and the training maximum to 1."""

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        ranges = collect_column_statistics(
            dataset,
            self.columns,
            [F.min("value").alias("low"), F.max("value").alias("high")],
        )
        column_stats = {
            name: {"centre": row.low, "spread": row.high - row.low}
            for name, row in ranges.items()
        }
        return ScalerModel(self.columns, learned=column_stats)


class RobustScaler(ColumnEstimator):
    """Centres on the exact median and scales by the interquartile range, which is robust to outliers."""

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        column_quartiles = quartiles(dataset, self.columns)
        column_stats = {
            name: {"centre": median, "spread": q3 - q1}
            for name, (q1, median, q3) in column_quartiles.items()
        }
        return ScalerModel(self.columns, learned=column_stats)

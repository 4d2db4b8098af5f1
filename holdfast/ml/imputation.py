"""Missing value imputation using the mean, exact median or mode."""

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct

from holdfast.functions.aggregates import mean
from holdfast.functions.literals import double_sql
from holdfast.functions.numeric import count_true, finite_or_null_sql
from holdfast.ml.column_stage import (
    ColumnEstimator,
    ColumnModel,
    ColumnStage,
    stage_param,
)
from holdfast.operators.quantiles import exact_quantiles
from holdfast.operators.reshape import collect_column_statistics


class ImputerModel(ColumnModel):
    """Imputes numeric columns, casting them to double so that fill values are never truncated."""

    def rewrite(self, value: str, fill: float | None = None) -> str:
        return (
            double_sql(None)
            if fill is None
            else f"coalesce({value}, {double_sql(fill)})"
        )

    def filled_count(self, df: DataFrame) -> Column:
        """Count the values that will be imputed in each row of the untransformed input."""
        return count_true(
            f"{finite_or_null_sql(df, name)} IS NULL" for name in self.figures
        )


class TextImputerModel(ColumnStage, Model):
    """Imputes string columns, treating only null as missing."""

    fills = stage_param("fills", "the fill value of each column that had values")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.fillna(self.getOrDefault(self.fills))


class MeanImputer(ColumnEstimator):
    def _fit(self, dataset: DataFrame) -> ImputerModel:
        means = collect_column_statistics(
            dataset, self.columns, [mean("value").alias("mean")]
        )
        return ImputerModel(
            self.columns,
            learned={name: {"fill": row.mean} for name, row in means.items()},
        )


class MedianImputer(ColumnEstimator):
    def _fit(self, dataset: DataFrame) -> ImputerModel:
        medians = exact_quantiles(dataset, self.columns, [0.5])
        return ImputerModel(
            self.columns,
            learned={name: {"fill": median} for name, (median,) in medians.items()},
        )


class ModeImputer(ColumnEstimator):
    """Learns each string column's most frequent value. Ties resolve to the first value in code point order."""

    def _fit(self, dataset: DataFrame) -> TextImputerModel:
        counts = (
            dataset.unpivot([], self.columns, "name", "value")
            .dropna()
            .groupBy("name", "value")
            .count()
        )
        modes = counts.groupBy("name").agg(
            min_by("value", struct(-col("count"), "value"))
        )
        return TextImputerModel(self.columns, fills=dict(modes.collect()))

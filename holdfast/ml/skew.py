"""Skewness reduction with log and square root transforms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when, zeroifnull

from holdfast.functions.aggregates import is_non_constant
from holdfast.functions.literals import double_sql
from holdfast.ml.column_stage import ColumnEstimator, ColumnModel, stage_param
from holdfast.operators.reshape import collect_column_statistics

# Every transform preserves zero, sign and ordering.
_TRANSFORM_SQL = {
    "log": "signum({0}) * log1p(abs({0}))",
    "sqrt": "signum({0}) * sqrt(abs({0}))",
    "identity": "{0}",
}


class SkewReducerModel(ColumnModel):
    def rewrite(
        self, value: str, curve: str | None = None, skewness: float | None = None
    ) -> str:
        return _TRANSFORM_SQL[curve].format(value) if curve else double_sql(None)


class SkewReducer(ColumnEstimator):
    """Selects a signed log, signed square root or identity transform for each column based on its population skewness."""

    log_above = stage_param(
        "log_above", "absolute skewness above which a column takes the logarithm"
    )
    sqrt_above = stage_param(
        "sqrt_above",
        "absolute skewness above which any other column takes the square root",
    )

    def __init__(
        self,
        columns: Sequence[str] = (),
        log_above: float = 1.0,
        sqrt_above: float = 0.5,
    ) -> None:
        super().__init__(columns, log_above=log_above, sqrt_above=sqrt_above)

    def _curve_for(self, skewness: float) -> str:
        if abs(skewness) > self.getOrDefault(self.log_above):
            return "log"
        return (
            "sqrt" if abs(skewness) > self.getOrDefault(self.sqrt_above) else "identity"
        )

    def _fit(self, dataset: DataFrame) -> SkewReducerModel:
        skewness = (
            when(is_non_constant("value"), zeroifnull(F.skewness("value")))
            .otherwise(0.0)
            .alias("skewness")
        )
        column_stats = {
            name: {"curve": self._curve_for(row.skewness), "skewness": row.skewness}
            for name, row in collect_column_statistics(
                dataset, self.columns, [skewness]
            ).items()
        }
        return SkewReducerModel(self.columns, learned=column_stats)

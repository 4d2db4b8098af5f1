"""Outlier detection, clipping and removal using interquartile range (IQR) fences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from holdfast.functions.literals import array_literal, double_sql
from holdfast.functions.numeric import count_true, finite_or_null_sql
from holdfast.ml.column_stage import ColumnEstimator, ColumnModel, stage_param
from holdfast.operators.quantiles import quartiles
from holdfast.operators.reshape import melt, lookup_column_name

_NO_FENCES = {"low": float("-inf"), "high": float("inf")}


class OutlierClipperModel(ColumnModel):
    """``transform`` clips each outlier to the nearest fence."""

    def rewrite(
        self, value: str, low: float | None = None, high: float | None = None
    ) -> str:
        if low is None:
            return double_sql(None)
        return f"if({value} IS NULL, NULL, least(greatest({value}, {double_sql(low)}), {double_sql(high)}))"

    def outlier_count(self, df: DataFrame) -> Column:
        """Count the values strictly outside their fences in each row of the untransformed input."""
        return count_true(
            f"{finite_or_null_sql(df, name)} NOT BETWEEN {double_sql(fences['low'])} AND {double_sql(fences['high'])}"
            for name, fences in self.figures.items()
        )

    def outliers(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per outlier: the key, measure, observed value, and the side and value of the fence crossed."""
        fences = array_literal(
            self.figures.values(), "struct<low: double, high: double>"
        )[col("position")]
        value = col("value")
        is_low = value < fences["low"]
        outliers = melt(df, list(self.figures), keep=[key]).filter(
            is_low | (value > fences["high"])
        )
        return outliers.select(
            key,
            lookup_column_name(list(self.figures)).alias("measure"),
            value.alias("observed"),
            when(is_low, "low").otherwise("high").alias("side"),
            when(is_low, fences["low"]).otherwise(fences["high"]).alias("fence"),
        )


class OutlierClipper(ColumnEstimator):
    """Learns the fences Q1 - ``reach`` * IQR and Q3 + ``reach`` * IQR from exact quartiles.

    Columns with an IQR of zero are left unbounded; otherwise every value except the median would be an outlier.
    """

    reach = stage_param(
        "reach", "distance of the fences from the quartiles, in interquartile ranges"
    )

    def __init__(self, columns: Sequence[str] = (), reach: float = 1.5) -> None:
        super().__init__(columns, reach=reach)

    def _fit(self, dataset: DataFrame) -> OutlierClipperModel:
        multiplier = self.getOrDefault(self.reach)
        fences = {
            name: (
                {
                    "low": q1 - multiplier * (q3 - q1),
                    "high": q3 + multiplier * (q3 - q1),
                }
                if q1 < q3
                else _NO_FENCES
            )
            for name, (q1, _, q3) in quartiles(dataset, self.columns).items()
        }
        return OutlierClipperModel(self.columns, learned=fences)

"""Principal component analysis (PCA) on the correlation matrix."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from holdfast.functions.literals import double_sql, quoted
from holdfast.functions.tables import create_local_dataframe
from holdfast.ml.column_stage import ColumnEstimator, ColumnStage, stage_param
from holdfast.ml.scaling import ImputingScalerModel, ImputingStandardiser


class PCAModel(ColumnStage, Model):
    """Replaces the input columns with component scores ``pc1``, ``pc2``, etc. Scores of missing components are null."""

    count = stage_param("count", "the number of score columns")
    scales = stage_param("scales", "the centre and spread of each column")
    components = stage_param(
        "components", "the loadings and explained share of each component"
    )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the loadings, with one row per component and non-constant column."""
        rows = [
            (number, name, loading, component["explained_share"])
            for number, component in enumerate(
                self.getOrDefault(self.components), start=1
            )
            for name, loading in component["loadings"].items()
        ]
        return create_local_dataframe(
            spark,
            rows,
            "component int, measure string, loading double, explained_share double",
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        components = self.getOrDefault(self.components)

        def build_score_sql(index: int) -> str:
            loadings = components[index]["loadings"] if index < len(components) else {}
            terms = [
                f"{quoted(name)} * {double_sql(loading)}"
                for name, loading in loadings.items()
            ]
            return " + ".join(terms) or double_sql(None)

        scaled_df = ImputingScalerModel(
            self.columns, learned=self.getOrDefault(self.scales)
        ).transform(dataset)
        scores = {
            f"pc{index + 1}": expr(build_score_sql(index))
            for index in range(self.getOrDefault(self.count))
        }
        return scaled_df.withColumns(scores).drop(*self.columns)


def _scatter_matrix(centred_df: DataFrame, columns: list[str]) -> np.ndarray:
    """Sum the pairwise column products in a single aggregation, whose size depends only on the number of columns."""
    lower = np.tril_indices(len(columns))
    products = [
        f"sum({quoted(columns[i])} * {quoted(columns[j])})" for i, j in zip(*lower)
    ]
    matrix = np.zeros((len(columns), len(columns)))
    matrix[lower] = matrix.T[lower] = (
        centred_df.selectExpr(f"array({', '.join(products)}) AS sums").first().sums
    )
    return matrix


class PCAEstimator(ColumnEstimator):
    """Imputes and standardises the columns, excludes constant ones, and fits the top ``count`` principal components.

    Each component's sign is chosen so that its largest-magnitude loading is positive, which makes results reproducible.
    """

    count = stage_param("count", "the number of components")

    def __init__(self, columns: Sequence[str] = (), count: int = 5) -> None:
        super().__init__(columns, count=count)

    def _fit(self, dataset: DataFrame) -> PCAModel:
        count = self.getOrDefault(self.count)
        scaler = ImputingStandardiser(self.columns).fit(dataset)
        varying_cols = [
            name for name, stats in scaler.figures.items() if stats["spread"] > 0
        ]
        components = []
        if varying_cols:
            eigenvalues, eigenvectors = np.linalg.eigh(
                _scatter_matrix(scaler.transform(dataset), varying_cols)
            )
            for eigenvector, ratio in list(
                zip(eigenvectors.T, eigenvalues.clip(0) / eigenvalues.sum())
            )[::-1][:count]:
                loadings = eigenvector * np.sign(
                    eigenvector[np.abs(eigenvector).argmax()]
                )
                components.append(
                    {
                        "loadings": dict(zip(varying_cols, loadings.tolist())),
                        "explained_share": float(ratio),
                    }
                )
        return PCAModel(
            self.columns, count=count, scales=scaler.figures, components=components
        )

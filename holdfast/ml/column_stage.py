"""Base classes for pipeline stages that fit per-column statistics and then transform each column in place."""

from abc import abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import finite_or_null_sql
from holdfast.ml.persistence import StageWriter


def stage_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class ColumnStage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that operates on ``columns`` and can be saved and loaded with any ``pyspark.ml`` pipeline."""

    def __init__(self, columns: Sequence[str] = (), **params: Any) -> None:
        super().__init__()
        self._set(inputCols=list(columns), **params)

    @property
    def columns(self) -> list[str]:
        return self.getInputCols()

    def write(self) -> StageWriter:
        return StageWriter(self)


class ColumnEstimator(ColumnStage, Estimator):
    """An estimator that uses only the rows passed to ``fit``, which prevents test data leakage."""


class ColumnModel(ColumnStage, Model):
    """Applies fitted statistics as native column expressions, with no joins, shuffles or Python UDFs.

    Null, NaN and infinite values are treated as missing. A column that had no values during fitting becomes all null.
    """

    learned = stage_param(
        "learned", "the figures learned for each column that had values"
    )

    @property
    def figures(self) -> dict[str, dict[str, Any]]:
        return self.getOrDefault(self.learned)

    @abstractmethod
    def rewrite(self, value: str, **stats: Any) -> str:
        """Return the SQL expression that transforms ``value``, a SQL expression for the finite-or-null input.

        ``stats`` is empty if no statistics were fitted for the column.
        """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = {
            name: self.rewrite(
                finite_or_null_sql(dataset, name), **self.figures.get(name, {})
            )
            for name in self.columns
        }
        return dataset.withColumns({name: F.expr(expr) for name, expr in exprs.items()})

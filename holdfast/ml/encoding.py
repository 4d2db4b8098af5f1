"""Label encoding of categorical columns, for vocabularies of any size."""

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Model
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    when,
)

from holdfast.functions.literals import map_literal
from holdfast.ml.column_stage import ColumnEstimator, ColumnStage, stage_param
from holdfast.ml.persistence import StageWriter
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import add_row_numbers
from holdfast.storage.scratch import materialize

MAX_INLINE_VALUES = 512


class LabelEncoderModel(ColumnStage, Model):
    """Encodes a column's k known values as 0 to k-1 in ascending order. Null and unseen values are encoded as k.

    Small vocabularies are inlined in the query plan. Large ones are lookup tables of ``_value`` and ``_code`` that
    are joined to the input and saved alongside the model's parameters.
    """

    learned = stage_param(
        "learned",
        "each column's type and vocabulary size, and its values if they are few",
    )

    def __init__(
        self,
        columns: Sequence[str] = (),
        tables: dict[str, DataFrame] | None = None,
        **params: Any,
    ) -> None:
        super().__init__(columns, **params)
        self.tables = tables or {}

    @property
    def vocabularies(self) -> dict[str, dict[str, Any]]:
        return self.getOrDefault(self.learned)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df, codes = dataset, {}
        for name, vocabulary in self.vocabularies.items():
            if name in self.tables:
                joined = lookup_join(
                    df.withColumnRenamed(name, "_value"), self.tables[name], "_value"
                )
                df = joined.drop("_value").withColumnRenamed("_code", name)
                code = col(name)
            else:
                value_to_code = {
                    value: index for index, value in enumerate(vocabulary["values"])
                }
                code = map_literal(value_to_code, vocabulary["type"], "bigint")[
                    col(name)
                ]
            codes[name] = coalesce(code, lit(vocabulary["size"]))
        return df.withColumns(codes).select(dataset.columns)

    def indicators(self, df: DataFrame, key: str) -> DataFrame:
        """One-hot encode in sparse form, with one row per active indicator. Null and unseen values produce no rows.

        ``slot`` is a zero-based index across all columns' vocabularies; ``slot_count`` is the full vector length.
        """
        names = array(
            *[
                concat(lit(f"{name}="), col(name).cast("string"))
                for name in self.columns
            ]
        )
        slots, slot_count = [], 0
        for name in self.columns:
            size = self.vocabularies[name]["size"]
            slots.append(when(col(name) < size, col(name) + slot_count).cast("int"))
            slot_count += size
        encoded = self.transform(
            df.select(key, *self.columns, names.alias("indicator"))
        )
        exploded = encoded.withColumn("slot", array(*slots)).select(
            key, inline(arrays_zip("slot", "indicator"))
        )
        return exploded.filter(col("slot").isNotNull()).withColumn(
            "slot_count", lit(slot_count)
        )

    def write(self) -> "_Writer":
        return _Writer(self)

    @classmethod
    def read(cls) -> "_Reader":
        return _Reader(cls)


class _Writer(StageWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for name, table in self.instance.tables.items():
            table.write.parquet(f"{path}/codes/{self.instance.columns.index(name)}")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> LabelEncoderModel:
        model = super().load(path)
        for position, name in enumerate(model.columns):
            if "values" not in model.vocabularies[name]:
                model.tables[name] = self.sparkSession.read.parquet(
                    f"{path}/codes/{position}"
                )
        return model


class LabelEncoder(ColumnEstimator):
    """Learns the distinct values of all columns in one scan. Strings sort by code point and numbers sort numerically.

    By contrast, MLlib's ``StringIndexer`` sorts numbers as strings and holds every vocabulary in a single process.
    """

    inline_limit = stage_param(
        "inline_limit",
        "the longest vocabulary that is kept in the plan and not as a table",
    )

    def __init__(
        self, columns: Sequence[str] = (), inline_limit: int = MAX_INLINE_VALUES
    ) -> None:
        super().__init__(columns, inline_limit=inline_limit)

    def _fit(self, dataset: DataFrame) -> LabelEncoderModel:
        if not self.columns:
            return LabelEncoderModel(learned={})
        grouping_sets = [[name] for name in self.columns]
        values = materialize(
            dataset.groupingSets(grouping_sets, *self.columns)
            .count()
            .select(self.columns)
        )
        sizes = (
            values.agg(*[count(name).alias(name) for name in self.columns])
            .first()
            .asDict()
        )
        inline_columns = [
            name
            for name in self.columns
            if sizes[name] <= self.getOrDefault(self.inline_limit)
        ]
        inline_rows = (
            values.select(inline_columns).dropna("all").collect()
            if inline_columns
            else []
        )

        learned, tables = {}, {}
        for name in self.columns:
            learned[name] = {
                "type": dataset.schema[name].dataType.simpleString(),
                "size": sizes[name],
            }
            if name in inline_columns:
                learned[name]["values"] = sorted(
                    row[name] for row in inline_rows if row[name] is not None
                )
            else:
                tables[name], _ = add_row_numbers(
                    values.select(col(name).alias("_value")).dropna(),
                    ["_value"],
                    "_code",
                )
        return LabelEncoderModel(self.columns, tables, learned=learned)

"""Key, label and feature column definitions for a binary classification problem."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StringType

SEED = 42
CLASSES = (0, 1)

# Columns added by splitting, cross-validation and MLlib. Spark resolves column names case-insensitively.
RESERVED_COLUMNS = frozenset(
    {"subset", "fold", "features", "rawprediction", "probability", "prediction"}
)


@dataclass(frozen=True)
class Problem:
    """Column names for a table's unique key, binary (0/1) label, and categorical and numeric features."""

    key: str
    label: str
    categories: tuple[str, ...]
    measures: tuple[str, ...]

    def __post_init__(self) -> None:
        leaked_cols = {self.key, self.label} & set(self.features)
        if leaked_cols:
            raise ValueError(
                f"the key and the label cannot be features: {sorted(leaked_cols)}"
            )
        if conflicting_cols := [
            name for name in self.columns if name.lower() in RESERVED_COLUMNS
        ]:
            raise ValueError(
                f"rename these columns, which a study would overwrite: {conflicting_cols}"
            )

    @classmethod
    def of(cls, df: DataFrame, key: str, label: str) -> "Problem":
        """Infer categorical (string) and numeric features from the schema, excluding the key and label."""
        candidate_fields = [
            field for field in df.schema if field.name not in (key, label)
        ]
        categories = tuple(
            field.name
            for field in candidate_fields
            if isinstance(field.dataType, StringType)
        )
        measures = tuple(
            field.name
            for field in candidate_fields
            if isinstance(field.dataType, NumericType)
        )
        return cls(key, label, categories, measures)

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.categories, *self.measures)

    @property
    def probability(self) -> str:
        """Name of the column that holds the predicted probability of class 1."""
        return f"{self.label}_probability"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, self.label, *self.features)

    def labelled(self, df: DataFrame) -> DataFrame:
        """Return the rows whose label is 0 or 1. Missing labels are never imputed."""
        return df.filter(col(self.label).isin(*CLASSES))

    def unlabelled(self, df: DataFrame) -> DataFrame:
        """Return the rows whose label is null or a value other than 0 or 1."""
        label = col(self.label)
        return df.filter(label.isNull() | ~label.isin(*CLASSES))

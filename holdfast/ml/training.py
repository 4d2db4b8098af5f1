"""From raw labelled rows to a model that scores raw rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, struct
from pyspark.sql.types import NumericType

from holdfast.ml.classifiers import Classifier, partition_deterministically
from holdfast.ml.column_stage import ColumnEstimator
from holdfast.ml.encoding import LabelEncoder
from holdfast.ml.persistence import save_pipeline
from holdfast.ml.scaling import ImputingStandardiser
from holdfast.operators.metrics import DECISION_THRESHOLD, compute_binary_metrics
from holdfast.problem import CLASSES, Problem


def fit_preprocessing_pipeline(
    rows: DataFrame,
    problem: Problem,
    scaler: type[ColumnEstimator] = ImputingStandardiser,
) -> PipelineModel:
    """Learn to encode the categories, fill the measures with means, standardise both and assemble ``features``."""
    stages = [
        LabelEncoder(problem.categories),
        scaler(problem.features),
        VectorAssembler(inputCols=list(problem.features), outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(rows)


def positive_probability() -> Column:
    """The probability of class 1 in the output of an MLlib classifier."""
    return vector_to_array(col("probability"))[1]


def apply_decision_threshold(probability: Column) -> Column:
    return (probability > DECISION_THRESHOLD).cast("int")


@dataclass(frozen=True)
class TrainedModel:
    """A classifier together with its fitted preparation. It is stored as one ordinary ``PipelineModel``."""

    preparation: PipelineModel
    classifier: Model

    @property
    def feature_types(self) -> dict[str, str]:
        """The type of each feature: 'double' for a measure, and for a category the type that it was learned in."""
        encoder, _, assembler = self.preparation.stages
        categories = {
            name: vocabulary["type"]
            for name, vocabulary in encoder.vocabularies.items()
        }
        return dict.fromkeys(assembler.getInputCols(), "double") | categories

    def check(self, rows: DataFrame) -> None:
        """Raise ``ValueError`` unless ``rows`` have every feature in its type. Any number serves as a double."""
        found = {field.name: field.dataType for field in rows.schema}
        faults = []
        for name, expected in self.feature_types.items():
            if name not in found:
                faults.append(f"{name} is missing")
            elif expected == "double" and isinstance(found[name], NumericType):
                continue
            elif found[name].simpleString() != expected:
                faults.append(f"{name} is {found[name].simpleString()}, not {expected}")
        if faults:
            raise ValueError(f"cannot score these rows: {'; '.join(faults)}")

    def transform(
        self, rows: DataFrame, keep: Sequence[str], output: Column
    ) -> DataFrame:
        """The ``keep`` columns of raw rows, and an expression over what the classifier makes of them."""
        self.check(rows)
        prepared = self.preparation.transform(
            rows.select(struct(*keep).alias("_kept"), *self.feature_types)
        )
        return self.classifier.transform(prepared).select("_kept.*", output)

    def score(self, rows: DataFrame, keep: Sequence[str], name: str) -> DataFrame:
        """The ``keep`` columns, the probability of class 1 as ``name``, and a 0/1 ``prediction``. No row is dropped."""
        scored = self.transform(rows, keep, positive_probability().alias(name))
        return scored.withColumn("prediction", apply_decision_threshold(col(name)))

    def accuracy(self, rows: DataFrame, label: str) -> float | None:
        """The share of the labelled ``rows`` that are predicted right; None without rows."""
        scored = self.score(rows, [label], "_score")
        return scored.agg(avg((col("prediction") == col(label)).cast("int"))).first()[0]

    def save(self, path: str) -> None:
        save_pipeline(PipelineModel([*self.preparation.stages, self.classifier]), path)

    @classmethod
    def load(cls, path: str) -> "TrainedModel":
        *preparation, classifier = PipelineModel.load(path).stages
        return cls(PipelineModel(preparation), classifier)


class TrainingSet:
    """Labelled rows, prepared once for any number of fits.

    The label numbers ``classes`` classes from 0. ``tasks`` sets how many tasks share each pass of a fit, and a caller
    that knows the number of rows gives it as ``size``.
    """

    def __init__(
        self,
        rows: DataFrame,
        problem: Problem,
        scaler: type[ColumnEstimator] = ImputingStandardiser,
        classes: int = len(CLASSES),
        tasks: int | None = None,
        size: int | None = None,
    ) -> None:
        self.problem = problem
        self.size = rows.count() if size is None else size
        if not self.size:
            raise ValueError("there are no labelled rows to train on")
        # Declaring the classes spares MLlib a scan for them, and keeps a table with one class trainable.
        self._label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(classes, len(CLASSES))}
        }
        self.preparation = fit_preprocessing_pipeline(rows, problem, scaler)
        self.examples = partition_deterministically(
            self.examples_of(rows), self.size, tasks
        )

    def examples_of(self, rows: DataFrame) -> DataFrame:
        """Labelled rows as ``key``, ``label`` and ``features``, prepared with what the training rows taught."""
        return self.preparation.transform(rows.select(*self.problem.columns)).select(
            col(self.problem.key).alias("key"),
            col(self.problem.label)
            .cast("int")
            .alias("label", metadata=self._label_metadata),
            "features",
        )

    def fit(self, classifier: Classifier) -> TrainedModel:
        return TrainedModel(self.preparation, classifier.fit(self.examples))


def evaluate_models(
    models: Mapping[str, Model], examples: DataFrame, name: str
) -> DataFrame:
    """One row of ``score_quality`` for each fitted classifier on held-out examples; ``name`` tells them apart."""
    scored = [
        model.transform(examples).select(
            lit(title).alias(name), "label", positive_probability().alias("score")
        )
        for title, model in models.items()
    ]
    return compute_binary_metrics(
        reduce(DataFrame.unionByName, scored), [name], "score", col("label") == 1
    )

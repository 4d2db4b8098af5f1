"""A random forest study for multiclass classification with named classes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    get,
    posexplode,
)

from holdfast.functions.literals import array_literal
from holdfast.ml.experiment import write_reports
from holdfast.ml.persistence import save_pipeline
from holdfast.ml.settings import DEFAULTS, StudySettings
from holdfast.ml.training import TrainedModel, TrainingSet
from holdfast.operators.profile import write_pair_plot
from holdfast.operators.splitting import exact_split, get_train_test_subsets
from holdfast.problem import Problem
from holdfast.session import run_concurrently
from holdfast.storage.scratch import materialize
from holdfast.storage.workspace import Workspace

# Capped because every node of every tree stores a count per class.
MAX_CLASSES = 10_000


@dataclass(frozen=True)
class NamedClassModel:
    """A trained model and its class names, saved as a ``PipelineModel`` that adds ``predicted_label``."""

    trained: TrainedModel
    classes: list[str]

    @classmethod
    def fit(
        cls, train: DataFrame, problem: Problem, settings: StudySettings = DEFAULTS
    ) -> "NamedClassModel":
        """Fit the baseline forest. Every distinct label is a class, however rare; classes are sorted as strings."""
        label = col(problem.label).cast("string")
        classes = sorted(
            name for (name,) in train.select(label).distinct().take(MAX_CLASSES + 1)
        )
        if len(classes) > MAX_CLASSES:
            raise ValueError(
                f"{problem.label} is not a class label: it has more than {MAX_CLASSES} values"
            )
        indexed = train.withColumn(
            problem.label, array_position(array_literal(classes, "string"), label) - 1
        )
        training_set = TrainingSet(
            indexed, problem, classes=len(classes), tasks=settings.tasks
        )
        return cls(training_set.fit(settings.baseline), classes)

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, the class ``probabilities`` and ``predicted_label``. Ties go to the first class."""
        scored = self.trained.transform(
            df, keep_cols, vector_to_array(col("probability")).alias("probabilities")
        )
        argmax = array_position("probabilities", array_max("probabilities")).cast("int")
        return scored.withColumn(
            "predicted_label", element_at(array_literal(self.classes, "string"), argmax)
        )

    def save(self, path: str) -> None:
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_label", labels=self.classes
        )
        save_pipeline(
            PipelineModel(
                [
                    *self.trained.preparation.stages,
                    self.trained.classifier,
                    label_decoder,
                ]
            ),
            path,
        )

    @classmethod
    def load(cls, path: str) -> "NamedClassModel":
        *preprocessing_stages, classifier, label_decoder = PipelineModel.load(
            path
        ).stages
        return cls(
            TrainedModel(PipelineModel(preprocessing_stages), classifier),
            label_decoder.getLabels(),
        )


def run_multiclass_study(
    df: DataFrame,
    problem: Problem,
    workspace: Workspace,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Profile the data, then train, evaluate and save a multiclass forest. Rows with a null label are dropped.

    Returns one row per test row and training class: the key, ``class_label``, ``actual_label``, ``probability`` and
    ``is_predicted``. Writes ``split``, ``profile``, ``predictions``, ``confusion_matrix``, ``report`` and ``model``.
    """
    labelled = materialize(df.select(*problem.columns).dropna(subset=problem.label))
    split = workspace.write(
        "split",
        exact_split(labelled, problem.key, settings.test_share, settings.seed),
        ["subset"],
    )
    train, test = get_train_test_subsets(split)
    profile = partial(
        write_pair_plot,
        labelled,
        problem.measures,
        problem.label,
        workspace.folder("profile"),
    )
    model, _ = run_concurrently(
        workspace.spark,
        [partial(NamedClassModel.fit, train, problem, settings), profile],
    )

    def evaluate() -> DataFrame:
        labelled_test = test.withColumn(
            "actual_label", col(problem.label).cast("string")
        )
        scored = workspace.write(
            "predictions", model.score(labelled_test, [problem.key, "actual_label"])
        )
        write_reports(
            scored, "actual_label", "predicted_label", model.classes, workspace
        )
        return scored

    predictions, _ = run_concurrently(
        workspace.spark, [evaluate, partial(workspace.publish, "model", model.save)]
    )
    by_class = predictions.select(
        "*",
        posexplode(array_literal(model.classes, "string")).alias(
            "_index", "class_label"
        ),
    )
    return by_class.select(
        *[
            problem.key,
            "class_label",
            "actual_label",
            get("probabilities", "_index").alias("probability"),
        ],
        (col("class_label") == col("predicted_label")).alias("is_predicted"),
    )

"""Jobs that apply a saved churn model to ``scoring_requests``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, trunc, year

from holdfast.bank import (
    CATEGORIES,
    CHURN,
    MEASURES,
    read_customers,
    read_requests,
    read_table,
)
from holdfast.ml.classifiers import Forest
from holdfast.ml.experiment import verified_scores
from holdfast.ml.training import TrainedModel, TrainingSet
from holdfast.operators.dedupe import latest_per_key
from holdfast.operators.drift import population_stability
from holdfast.operators.quality import surprises
from holdfast.operators.reshape import spread
from holdfast.operators.splitting import get_train_test_subsets
from holdfast.plans.models import COMPACT_FOREST
from holdfast.plans.study import split_export
from holdfast.sources.keyed_table import KeyedTable
from holdfast.storage.workspace import Workspace, resolve_current_version

__all__ = [
    "validate_unseen_rows",
    "feature_drift",
    "load_and_score",
    "merge_latest_scores",
]

_RECENCY = ("requested_at", "request_id")


def _train_on_export(
    spark: SparkSession, data_dir: str, workspace: Workspace, forest: Forest
) -> TrainedModel:
    train_df, _ = get_train_test_subsets(split_export(spark, data_dir, workspace))
    return TrainingSet(train_df, CHURN).fit(forest)


def deployed_model(
    spark: SparkSession, data_dir: str, workspace: Workspace, model_dir: str | None
) -> TrainedModel:
    """Load the model from ``model_dir``. If unset, train a forest on the export and save it, once per workspace."""

    def train_and_save() -> None:
        workspace.publish(
            "model", _train_on_export(spark, data_dir, workspace, COMPACT_FOREST).save
        )

    if model_dir is None:
        workspace.once("model", train_and_save)
    return TrainedModel.load(
        resolve_current_version(spark, model_dir or workspace.path("model"))
    )


def latest_scores(workspace: Workspace) -> KeyedTable:
    """Return the keyed table that stores the score for each customer's latest request."""
    request_schema = "customer_id bigint, request_id bigint, requested_at timestamp_ntz"
    schema = f"{request_schema}, {CHURN.probability} double, prediction int"
    return KeyedTable(workspace, "latest_scores", schema, ["customer_id"], _RECENCY)


def validate_unseen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests with missing values, unseen categories or out-of-range values before scoring."""
    reference_df = CHURN.labelled(read_customers(spark, data_dir))
    report = surprises(
        reference_df,
        read_requests(spark, data_dir, CHURN.features),
        CATEGORIES,
        MEASURES,
    )
    return report.withColumnRenamed("row_count", "request_count")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's monthly drift (PSI) between requests and labelled customers to signal when to retrain."""
    requests = read_requests(spark, data_dir, ["received_at", *MEASURES])
    requests_with_month = requests.withColumn(
        "received_month", trunc(to_date("received_at"), "month")
    )
    return population_stability(
        CHURN.labelled(read_customers(spark, data_dir)),
        requests_with_month,
        "received_month",
        MEASURES,
    )


def load_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the baseline forest, then score every request once.

    Missing measures are imputed with the training mean, and unseen categories are treated as null. The job fails if
    the reloaded and original models score any request differently. Writes ``model`` and ``scores``.
    """
    workspace = Workspace(spark, output_dir)
    trained_model = _train_on_export(spark, data_dir, workspace, Forest())
    loaded_model = TrainedModel.load(workspace.publish("model", trained_model.save))
    requests = spread(read_requests(spark, data_dir, ["customer_id", *CHURN.features]))
    scores = verified_scores(
        loaded_model,
        trained_model,
        requests,
        ["request_id", "customer_id"],
        CHURN.probability,
    )
    return workspace.write("scores", scores)


def merge_latest_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Upsert each customer's latest churn score into ``latest_scores``, in batches by month received.

    Keeps the request with the latest requested_at, breaking ties by highest request_id, so a late-arriving older
    request never overwrites a newer one. Only the latest request per customer in each batch is scored.
    """
    workspace = Workspace(spark, output_dir)
    model = deployed_model(spark, data_dir, workspace, model_dir)
    requests = read_table(spark, data_dir, "scoring_requests").dropna(
        subset=["customer_id", "requested_at"]
    )
    requests_with_month = requests.withColumn(
        "month", year("received_at") * 100 + F.month("received_at")
    )
    batches = workspace.write(
        "batches",
        latest_per_key(requests_with_month, ["month", "customer_id"], _RECENCY),
        ["month"],
    )

    table = latest_scores(workspace)
    for (month,) in sorted(batches.select("month").distinct().collect()):
        table.upsert(
            model.score(
                batches.filter(col("month") == month),
                ["customer_id", *_RECENCY],
                CHURN.probability,
            )
        )
    return table.read()

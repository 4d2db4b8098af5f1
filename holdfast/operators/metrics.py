"""Classification metrics. All metrics are exact, and undefined ratios default to 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count_if,
    explode,
    inline_outer,
    least,
    lit,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from holdfast.functions.literals import array_literal
from holdfast.functions.numeric import ratio_or_zero
from holdfast.functions.tables import create_local_dataframe
from holdfast.operators.binning import rates_by_tile
from holdfast.operators.contingency import complete_table
from holdfast.operators.ordering import with_running_totals
from holdfast.storage.scratch import materialize

CLASS_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")
DECISION_THRESHOLD = 0.5


def compute_class_metrics(
    tp: Column, predicted: Column, support: Column
) -> list[Column]:
    """Compute ``CLASS_METRIC_COLUMNS`` from a class's true positive count, predicted count and support."""
    ratios = (
        ratio_or_zero(tp, predicted),
        ratio_or_zero(tp, support),
        ratio_or_zero(2 * tp, predicted + support),
    )
    return [ratio.alias(name) for ratio, name in zip(ratios, CLASS_METRIC_COLUMNS)]


def _count_label_pairs(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    valid_df = df.dropna(subset=[label_col, prediction_col])
    return materialize(
        valid_df.groupBy(label_col, prediction_col).agg(F.count("*").alias("row_count"))
    )


def compute_confusion_matrix(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Count the rows for every ordered pair of the classes found in either column, including zero counts."""
    counts_df = _count_label_pairs(df, label_col, prediction_col)
    classes_df = counts_df.select(explode(array(label_col, prediction_col))).distinct()
    return complete_table(
        counts_df, classes_df.toDF(label_col), classes_df.toDF(prediction_col)
    )


def build_classification_report(
    df: DataFrame, label_col: str, prediction_col: str, classes: Sequence = ()
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and the macro and weighted averages.

    ``row_kind`` identifies the type of each row. ``classes`` are reported even if absent from both columns.
    """
    count, label = col("row_count"), col("label")
    actual = col(label_col).cast("string")
    predicted = col(prediction_col).cast("string")
    pair_labels = explode(array_distinct(array(actual, predicted)))
    classes_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(array_literal(map(str, classes), "string"))
    )
    per_class_df = (
        _count_label_pairs(df, label_col, prediction_col)
        .select(
            pair_labels.alias("label"),
            actual.alias("truth"),
            predicted.alias("guess"),
            count,
        )
        .unionByName(classes_df.toDF("label"), allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.sum(when(col("truth") == col("guess"), count).otherwise(0)).alias("hits"),
            F.sum(when(col("guess") == label, count).otherwise(0)).alias("guessed"),
            F.sum(when(col("truth") == label, count).otherwise(0)).alias("support"),
        )
        .select(
            "*", *compute_class_metrics(col("hits"), col("guessed"), col("support"))
        )
    )

    total = zeroifnull(F.sum("support"))
    averages = {
        "accuracy": lambda name: ratio_or_zero(F.sum("hits"), total),
        "macro avg": lambda name: ratio_or_zero(F.sum(name), F.count("*")),
        "weighted avg": lambda name: ratio_or_zero(
            F.sum(col(name) * col("support")), total
        ),
    }
    summaries = [
        struct(
            lit(kind).alias("row_kind"),
            *[average(name).alias(name) for name in CLASS_METRIC_COLUMNS],
            total.alias("support"),
        )
        for kind, average in averages.items()
    ]
    summary_df = per_class_df.agg(array(*summaries).alias("rows")).select(
        inline_outer("rows"), lit("").alias("label")
    )
    return per_class_df.select(
        lit("class").alias("row_kind"), "label", *CLASS_METRIC_COLUMNS, "support"
    ).unionByName(summary_df)


def compute_binary_metrics(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    is_positive: Column,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute ranking and classification metrics per group, predicting positive for scores above ``threshold``.

    ``roc_auc`` is the fraction of positive-negative pairs ranked correctly, with ties counting as half. It is computed
    from running totals over the distinct scores, which avoids generating pairs or binning scores.
    """
    counts_df = df.groupBy(*group_cols, score_col).agg(
        count_if(is_positive).alias("yes"), count_if(~is_positive).alias("no")
    )
    pos_count = col("yes")
    neg_count = col("no")
    predicted_positive = col(score_col) > threshold
    cumulative_tp, cumulative_fp = (
        col(f"{name}_total") - col(f"{name}_before") for name in ("yes", "no")
    )
    concordant_pairs = F.sum(pos_count * (col("no_before") + neg_count / 2))
    precision_sum = F.sum(pos_count * (cumulative_tp / (cumulative_tp + cumulative_fp)))
    grouped = with_running_totals(
        counts_df, group_cols, score_col, ["yes", "no"]
    ).groupBy(*group_cols)
    metrics_df = grouped.agg(
        F.sum(pos_count).alias("positives"),
        F.sum(neg_count).alias("negatives"),
        F.sum(when(predicted_positive, pos_count).otherwise(0)).alias("true_positives"),
        F.sum(when(predicted_positive, neg_count).otherwise(0)).alias(
            "false_positives"
        ),
        try_divide(
            concordant_pairs, F.sum(pos_count).cast("double") * F.sum(neg_count)
        ).alias("roc_auc"),
        try_divide(precision_sum, F.sum(pos_count)).alias("average_precision"),
    )
    positives = col("positives")
    negatives = col("negatives")
    tp = col("true_positives")
    fp = col("false_positives")
    return metrics_df.select(
        "*",
        (positives + negatives).alias("row_count"),
        ratio_or_zero(tp + negatives - fp, positives + negatives).alias("accuracy"),
        *compute_class_metrics(tp, tp + fp, positives),
    )


def _bucketize_score(score_col: str, num_bins: int) -> Column:
    """Return the largest integer k such that score >= k / num_bins."""
    # score * num_bins can round across an integer boundary, so verify the nearest edge by division.
    nearest_edge = rint(col(score_col) * num_bins)
    return (nearest_edge - (nearest_edge / num_bins > col(score_col)).cast("int")).cast(
        "int"
    )


def compute_calibration(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    is_positive: Column,
    num_bins: int = 10,
) -> DataFrame:
    """Compare the mean score with the observed positive rate per group and equal-width ``band`` of scores in [0, 1]."""
    outcome = is_positive.cast("int")
    return df.groupBy(
        *group_cols,
        least(_bucketize_score(score_col, num_bins), lit(num_bins - 1)).alias("band"),
    ).agg(
        F.count("*").alias("row_count"),
        avg(score_col).alias("mean_score"),
        avg(outcome).alias("observed_rate"),
        avg((col(score_col) - outcome) ** 2).alias("brier_score"),
    )


def compute_cumulative_gains(
    df: DataFrame, score_col: str, label_col: str, tiles: int = 10
) -> DataFrame:
    """Compute the cumulative fractions of rows and positives by score quantile, with the highest scores in tile 1.

    ``lift`` is the fraction of positives divided by the fraction of rows: the improvement over a random ranking.
    """
    counts = rates_by_tile(
        materialize(df.select(score_col, label_col)), [score_col], label_col, tiles
    ).collect()
    total_rows, total_positives = (
        sum(tile[name] for tile in counts) for name in ("row_count", "positives")
    )
    records = []
    cumulative_rows = 0
    cumulative_positives = 0
    for tile in sorted(counts, key=lambda row: -row.tile):
        cumulative_rows = cumulative_rows + tile.row_count
        cumulative_positives = cumulative_positives + tile.positives
        fractions = (
            cumulative_rows / total_rows,
            cumulative_positives / (total_positives or 1),
        )
        records.append(
            (
                tiles + 1 - tile.tile,
                tile.min_value,
                tile.row_count,
                tile.positives,
                *fractions,
            )
        )
    schema = "tile int, min_score double, row_count bigint, positives bigint, share_reached double, share_caught double"
    gains_df = create_local_dataframe(df.sparkSession, records, schema)
    return gains_df.withColumn("lift", col("share_caught") / col("share_reached"))


def compute_threshold_metrics(
    df: DataFrame, score_col: str, is_positive: Column
) -> DataFrame:
    """Compute confusion counts and class metrics at each whole-percent threshold (inclusive) for scores in [0, 1]."""
    score_pct = _bucketize_score(score_col, 100).alias("reached")
    counts_df = df.groupBy(score_pct).agg(
        count_if(is_positive).alias("yes"), count_if(~is_positive).alias("no")
    )
    zero_counts_df = df.sparkSession.range(0, 1, 1, 1).select(
        *[lit(0).alias(name) for name in counts_df.columns]
    )

    predicted_positive = col("reached") >= col("threshold_pct")
    outcomes = {
        "true_positives": (predicted_positive, "yes"),
        "false_positives": (predicted_positive, "no"),
        "false_negatives": (~predicted_positive, "yes"),
        "true_negatives": (~predicted_positive, "no"),
    }
    confusion_df = (
        counts_df.unionByName(zero_counts_df)
        .withColumn("threshold_pct", explode(array_literal(range(101), "int")))
        .groupBy("threshold_pct")
        .agg(
            *[
                F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)
                for name, (condition, count_col) in outcomes.items()
            ]
        )
    )
    tp = col("true_positives")
    return confusion_df.select(
        "*",
        *compute_class_metrics(
            tp, tp + col("false_positives"), tp + col("false_negatives")
        ),
    )

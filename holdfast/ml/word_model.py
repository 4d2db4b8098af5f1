"""Naive Bayes classification on each author's distinct tokens.

The model is a table with one row per token, fitted with one aggregation and applied with one join. Unlike a coefficient
vector, it needs no vocabulary size limit, and an author's tokens are never collected into a single row.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    exp,
    explode,
    log,
    zeroifnull,
)

from holdfast.functions.text import tokens
from holdfast.operators.joins import lookup_join
from holdfast.storage.scratch import materialize

TEXT_BYTES_PER_TASK = 4 * 2**20


def explode_distinct_words(
    messages_df: DataFrame, author_col: str, text: str, text_bytes: int
) -> DataFrame:
    """Explode the ``text`` column into one row per author and distinct ``token``. Other columns are preserved.

    Spark sizes partitions by compressed bytes, but tokens use far more memory in a hash table. Rows are therefore
    repartitioned according to the total text size, ``text_bytes``, before deduplication. Each author's tokens are
    distributed across all partitions.
    """
    num_partitions = max(
        messages_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(text_bytes / TEXT_BYTES_PER_TASK),
    )
    tokens_df = messages_df.withColumn(
        "token", explode(array_distinct(tokens(text)))
    ).drop(text)
    return tokens_df.repartition(num_partitions, author_col, "token").distinct()


@dataclass(frozen=True)
class WordModel:
    """A fitted model. ``weights`` maps each ``token`` to its ``evidence``, its contribution to the class 1 log-odds."""

    weights: DataFrame
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        authors_df: DataFrame,
        tokens_df: DataFrame,
        label: str,
        min_authors: int = 2,
    ) -> "WordModel":
        """Fit on the 0/1 ``label`` in both inputs. ``tokens_df`` has one row per author and distinct ``token``."""
        class_aggs = [
            count_if(col(label) == 1).alias("yes"),
            count_if(col(label) == 0).alias("no"),
        ]
        counts_df = materialize(
            tokens_df.groupBy("token")
            .agg(*class_aggs)
            .filter(col("yes") + col("no") >= min_authors)
        )
        smoothed_pos = col("yes") + 1
        smoothed_neg = col("no") + 1
        pos_total, neg_total = counts_df.agg(
            F.sum(smoothed_pos), F.sum(smoothed_neg)
        ).first()
        log_ratio = log(smoothed_pos / pos_total) - log(smoothed_neg / neg_total)
        class_counts = authors_df.agg(*class_aggs).first()
        return cls(
            counts_df.select("token", log_ratio.alias("evidence")),
            math.log((class_counts.yes + 1) / (class_counts.no + 1)),
        )

    def score(
        self, authors_df: DataFrame, tokens_df: DataFrame, key: str, name: str
    ) -> DataFrame:
        """Add each author's class 1 probability as column ``name``. Authors with no in-vocabulary tokens get the prior."""
        evidence_df = (
            lookup_join(tokens_df, self.weights, "token", "inner")
            .groupBy(key)
            .agg(F.sum("evidence").alias("evidence"))
        )
        log_odds = zeroifnull("evidence") + self.prior_log_odds
        return (
            authors_df.join(evidence_df, key, "left")
            .withColumn(name, 1 / (1 + exp(-log_odds)))
            .drop("evidence")
        )

"""Text preprocessing and modelling jobs for customer feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    explode,
    octet_length,
    zeroifnull,
)

from holdfast.bank import CHURN, read_table
from holdfast.functions.text import clean_words, tokens
from holdfast.ml.training import apply_decision_threshold
from holdfast.ml.word_model import WordModel, explode_distinct_words
from holdfast.operators import text
from holdfast.operators.joins import lookup_join
from holdfast.operators.rephrasing import normalize_wording
from holdfast.operators.reshape import spread
from holdfast.operators.splitting import get_train_test_subsets
from holdfast.plans.sampling import split_customers
from holdfast.storage.scratch import materialize
from holdfast.storage.workspace import Workspace

__all__ = [
    "expand_contractions",
    "clean_text",
    "rephrase_text",
    "tokenize_text",
    "remove_stopwords",
    "lexicon_annotate",
    "vectorize_text",
    "preprocess_feedback",
    "feedback_churn_model",
]

KEY = "feedback_id"


def _read_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_feedback")


def _read_feedback_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(_read_feedback(spark, data_dir).select(KEY, "body"))


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand contractions in each message using the ``contractions`` lookup table, leaving other text unchanged."""
    contractions = read_table(spark, data_dir, "contractions")
    return text.with_expanded_contractions(
        _read_feedback_bodies(spark, data_dir), KEY, "body", contractions
    ).drop("body")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each message and remove URLs, words with digits, punctuation and extra whitespace."""
    return _read_feedback_bodies(spark, data_dir).select(
        KEY, array_join(clean_words("body"), " ").alias("cleaned")
    )


def rephrase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the wording of each message so that equivalent complaints produce the same tokens."""
    return normalize_wording(_read_feedback_bodies(spark, data_dir), KEY, "body")


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message into lowercase alphanumeric tokens, returning one row per token with its position."""
    return text.explode_tokens(
        _read_feedback_bodies(spark, data_dir), KEY, tokens("body")
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove words found in any ``stop_words`` list from each message, preserving token order and duplicates."""
    return text.filter_stop_words(
        _read_feedback_bodies(spark, data_dir),
        KEY,
        "body",
        read_table(spark, data_dir, "stop_words"),
    )


def lexicon_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each token with the lemma and part of speech of its most frequent ``lexicon`` entry."""
    return text.with_lemma_and_pos(
        tokenize_text(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )


def vectorize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse count and TF-IDF vectors for the messages, with a minimum document frequency of 2."""
    bodies = _read_feedback_bodies(spark, data_dir)
    vocabulary = text.vocabulary(
        bodies.select(explode(array_distinct(tokens("body"))).alias("term"))
    )
    term_counts = text.count_tokens(bodies, KEY, tokens("body"))
    weights = text.with_tf_idf(
        term_counts, vocabulary, _read_feedback(spark, data_dir).count()
    )
    return weights.select(
        KEY, "term", "term_index", "term_count", "doc_count", "tf_idf"
    )


def preprocess_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand contractions, clean, remove stop words, lemmatise and compute TF-IDF weights for each message.

    Writes ``weights`` and the ``vocabulary`` with its document frequencies.
    """
    workspace = Workspace(spark, output_dir)
    words = text.explode_tokens(
        expand_contractions(spark, data_dir), KEY, clean_words("expanded")
    )
    filtered_words = lookup_join(
        words,
        text.normalize_stop_words(read_table(spark, data_dir, "stop_words")),
        "token",
        "left_anti",
    )
    term_counts = text.count_terms(
        text.with_lemma_and_pos(filtered_words, read_table(spark, data_dir, "lexicon")),
        KEY,
        "lemma",
    )
    vocabulary = workspace.write("vocabulary", text.vocabulary(term_counts))
    weights = text.with_tf_idf(
        term_counts, vocabulary, _read_feedback(spark, data_dir).count()
    )
    return workspace.write(
        "weights", weights.select(KEY, "term", "term_count", "doc_count", "tf_idf")
    )


def feedback_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bag-of-words churn model on each customer's combined messages and score test customers with feedback."""
    messages = (
        _read_feedback(spark, data_dir).select(KEY, "customer_id", "body").dropna()
    )
    customers = split_customers(spark, data_dir).select(
        "customer_id", "churn", "subset"
    )
    message_counts = messages.groupBy("customer_id").agg(
        count("*").alias("message_count")
    )
    customers_with_feedback = materialize(customers.join(message_counts, "customer_id"))

    labelled = lookup_join(
        spread(messages),
        customers_with_feedback.drop("message_count"),
        "customer_id",
        "inner",
        row_key=[KEY],
    )
    (text_bytes,) = messages.agg(zeroifnull(F.sum(octet_length("body")))).first()
    words = materialize(
        explode_distinct_words(labelled.drop(KEY), "customer_id", "body", text_bytes)
    )
    (train_customers, test_customers), (train_words, test_words) = (
        get_train_test_subsets(customers_with_feedback),
        get_train_test_subsets(words),
    )
    scored = WordModel.fit(train_customers, train_words, "churn").score(
        test_customers, test_words, "customer_id", CHURN.probability
    )
    return scored.withColumn(
        "prediction", apply_decision_threshold(col(CHURN.probability))
    )

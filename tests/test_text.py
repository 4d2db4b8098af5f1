"""Tests for text operator behaviour not covered by the reference SQL. The messages are synthetic."""

import math
import re

import pytest

from holdfast.bank import read_table
from holdfast.functions.tables import create_local_dataframe
from holdfast.ml.word_model import WordModel
from holdfast.operators import text
from holdfast.operators.rephrasing import normalize_wording
from holdfast.plans import feedback, feedback_sql
from holdfast.plans.shared_sql import SPLIT
from tests.support import (
    query_duckdb,
    assert_same_rows,
    column,
    roc_auc,
    read_workspace_table,
)


def test_word_lists_above_inline_limit_match_reference_sql(spark, awkward_dir):
    messages_df, contractions_df, stop_words_df = (
        read_table(spark, awkward_dir, name)
        for name in ("customer_feedback", "contractions", "stop_words")
    )
    expanded_df = text.with_expanded_contractions(
        messages_df.select("feedback_id", "body"),
        "feedback_id",
        "body",
        contractions_df,
        0,
    )
    assert_same_rows(
        expanded_df.drop("body").toArrow(),
        query_duckdb(feedback_sql.EXPAND_CONTRACTIONS, awkward_dir),
    )
    filtered_df = text.filter_stop_words(
        messages_df, "feedback_id", "body", stop_words_df, inline_limit=0
    )
    assert_same_rows(
        filtered_df.toArrow(), query_duckdb(feedback_sql.REMOVE_STOPWORDS, awkward_dir)
    )


REPHRASING_CASES = [
    (None, None, 0),
    (" \t", "", 0),
    ("I CAN’T pay — it’s too costly", "i cannot pay - it is too expensive", 3),
    (
        "You shouldn't've; my partner's card isnt ok",
        "you should not have; my partner's card is not ok",
        3,
    ),
    (
        "Paid €1,204.50 &amp; $3 on the 4th?!!",
        "paid 1204.50 euros and 3 dollars on the 4th?",
        0,
    ),
    ("See ref-42 (https://x.example/a?b=1&c=2).", "see ref-42 (link).", 0),
    ("Reply as soon\nas possible, thx", "reply quickly, thanks", 2),
    (
        "It's been slow, thats been so, and it's closed",
        "it has been slow, that has been so, and it is closed",
        3,
    ),
    ("It's already charged me twice", "it has already charged me twice", 1),
    ("I'd been waiting", "i had been waiting", 1),
    (
        "We'd never asked; I'd need it; you'd better go",
        "we had never asked; i would need it; you had better go",
        3,
    ),
    ("It ain't right", "it is not right", 1),
    (
        "I ain't happy, we ain't got it, fees ain't low",
        "i am not happy, we have not got it, fees ain't low",
        2,
    ),
    ("Why didn't you call? This isn't it", "why did you not call? this is not it", 2),
    ("My purchase was declined", "my purchase was declined", 0),
    ("I want to thank you for it", "i want to thank you for it", 0),
    ("This is confusing me", "this is confusing me", 0),
    ("Two fees at once", "two fees at once", 0),
    ("A costly card and an impolite clerk", "an expensive card and a rude clerk", 2),
    ("scant, repurchase, 'd' and 口座", "scant, repurchase, 'd' and 口座", 0),
    ("won't " * 2000, " ".join(["will not"] * 2000), 2000),
]


def test_normalize_wording_returns_expected_text_and_is_idempotent(spark):
    df = create_local_dataframe(
        spark,
        [(i, case[0]) for i, case in enumerate(REPHRASING_CASES)],
        "id int, body string",
    )
    result_df = normalize_wording(df, "id", "body")
    assert [tuple(row)[1:] for row in result_df.orderBy("id").collect()] == [
        case[1:] for case in REPHRASING_CASES
    ]
    assert column(
        normalize_wording(result_df, "id", "rephrased"), "rephrased"
    ) == column(result_df, "rephrased")


def test_rephrasing_keeps_all_messages_and_replaces_contractions_and_urls(
    spark, usual_dir
):
    before = column(
        read_table(spark, usual_dir, "customer_feedback"), "body", "feedback_id"
    )
    after = column(feedback.rephrase_text(spark, usual_dir), "rephrased", "feedback_id")
    assert [body is None for body in after] == [body is None for body in before]
    disallowed_pattern = re.compile(
        r"\b(is|would) been\b|\ba expensive|n't|'ll|’|https?:|[A-Z\t\n\xa0]|  "
    )
    assert not [body for body in after if body and disallowed_pattern.search(body)]


def test_preprocessing_writes_vocabulary_consistent_with_weights(
    spark, small_dir, tmp_path
):
    weights_df = feedback.preprocess_feedback(spark, small_dir, str(tmp_path))
    vocab_df = read_workspace_table(spark, tmp_path, "vocabulary")
    assert dict(vocab_df.select("term", "doc_count").collect()) == dict(
        weights_df.groupBy("term").count().collect()
    )


def test_word_model_matches_hand_computed_naive_bayes(spark):
    authors_df = create_local_dataframe(
        spark, [(1, 1), (2, 1), (3, 0)], "id int, label int"
    )
    train_rows = [
        (1, 1, "rude"),
        (2, 1, "rude"),
        (2, 1, "card"),
        (3, 0, "card"),
        (3, 0, "rare"),
    ]
    model = WordModel.fit(
        authors_df,
        create_local_dataframe(spark, train_rows, "id int, label int, token string"),
        "label",
    )
    words_df = create_local_dataframe(
        spark,
        [(1, "rude"), (1, "card"), (2, "rare"), (2, "new")],
        "id int, token string",
    )
    odds = (3 / 2) * math.prod([(3 / 5) / (1 / 3), (2 / 5) / (2 / 3)])
    assert column(model.score(authors_df, words_df, "id", "p"), "p") == pytest.approx(
        [odds / (1 + odds), 3 / 5, 3 / 5]
    )


def test_scores_all_test_customers_with_feedback(spark, data_dir, usual_dir):
    scores = feedback.feedback_churn_model(spark, data_dir).toArrow()
    authors_sql = f"""
        SELECT customer_id, churn, count(*) AS message_count FROM {SPLIT} JOIN customer_feedback USING (customer_id)
        WHERE subset = 'test' AND body IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        scores.select(["customer_id", "churn", "message_count"]),
        query_duckdb(authors_sql, data_dir),
    )
    scores_pdf = scores.to_pandas()
    assert scores_pdf.churn_probability.between(0, 1).all()
    assert (scores_pdf.prediction == (scores_pdf.churn_probability > 0.5)).all()
    if data_dir == usual_dir:
        assert roc_auc(scores_pdf.churn, scores_pdf.churn_probability) >= 0.8

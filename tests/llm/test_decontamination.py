"""Tests for benchmark overlap detection, span offsets and benchmarks split across multiple automata."""

import random

from holdfast.functions.tables import create_local_dataframe
from holdfast.llm.decontamination import with_benchmark_overlap, remove_contaminated
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, make_text_df
from tests.support import column

ITEM_SCHEMA = "item_id bigint, text string"


def test_matching_ignores_case_and_punctuation_and_reports_original_offsets(spark):
    item = (7, "What is the größte river of them all?", "The long one")
    benchmark = create_local_dataframe(
        spark, [item], "item_id int, question string, answer string"
    )
    text = "😀 Quiz -- WHAT is\nthe  größte... river? Answer: the, LONG one! Not the long ones."
    overlap_df = with_benchmark_overlap(
        make_text_df(spark, [text]), benchmark, ["question", "answer"], window=4
    )
    (overlap,) = column(overlap_df, "overlap", "doc_id")
    assert [text[span.start : span.end] for span in overlap.spans] == [
        "WHAT is\nthe  größte... river",
        "the, LONG one",
    ]
    assert (overlap.n_words, overlap.n_hit, overlap.item_ids) == (15, 8, ["7"])


def test_multiple_automata_match_brute_force(spark):
    rng = random.Random(1)
    items = [rng.choices("abc", k=rng.randint(3, 9)) for _ in range(8)]
    texts = [rng.choices("abc", k=rng.randint(0, 40)) for _ in range(40)]
    benchmark = create_local_dataframe(
        spark, enumerate(map(" ".join, items)), ITEM_SCHEMA
    )
    docs = make_text_df(spark, map(" ".join, texts))
    overlap_df = with_benchmark_overlap(
        docs.union(docs), benchmark, window=5, automaton_bytes=80
    )

    for doc_id, overlap in overlap_df.select("doc_id", "overlap").collect():
        words = texts[doc_id]
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item in enumerate(items):
            ngrams = [
                item[offset : offset + 5] for offset in range(max(len(item) - 4, 1))
            ]
            for start in range(len(words)):
                if words[start : start + len(ngrams[0])] in ngrams:
                    matched_positions.update(range(start, start + len(ngrams[0])))
                    matched_item_ids.add(str(item_id))
        assert (overlap.n_hit, overlap.item_ids) == (
            len(matched_positions),
            sorted(matched_item_ids),
        )
    assert overlap_df.count() == 80


def test_contamination_at_end_of_long_text_removes_only_that_document(spark):
    benchmark = create_local_dataframe(
        spark, [(None, "the last three"), (1, None), (2, "")], ITEM_SCHEMA
    )
    docs = make_text_df(
        spark, [*EDGE_CASE_TEXTS, LONG_TEXT, f"{LONG_TEXT} The last three"]
    )
    assert column(remove_contaminated(docs, benchmark), "text", "doc_id") == [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
    ]

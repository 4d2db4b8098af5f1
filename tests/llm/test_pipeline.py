"""End-to-end pipeline tests on a corpus with injected defects. The password is fake."""

import random

import pytest

import corpus_pipeline
from holdfast.llm.jobs import read_table
from tests.llm.corpus import TRAINING_LANGUAGES, generate_text, write_corpus
from tests.support import read_workspace_table


def test_each_stage_removes_expected_defects_and_restart_skips_completed_stages(
    spark, tmp_path
):
    rng = random.Random(1)
    clean_rows = [
        (generate_text(rng, 400, lang), lang) for lang in TRAINING_LANGUAGES * 20
    ]
    question = generate_text(rng, 15)
    defective_texts = {
        "no letters": "1 2 3",
        "foreign": generate_text(rng, 200, "xq"),
        "copy": clean_rows[0][0].replace(" ", "\n"),
        "leak": f"{generate_text(rng, 100)} {question}",
        "secret": f"{generate_text(rng, 100)} password=opensesame1",
    }
    ids = {name: 100 + index for index, name in enumerate(defective_texts)}
    rows = [
        *enumerate(clean_rows),
        *[(ids[name], (text, None)) for name, text in defective_texts.items()],
    ]
    documents = [
        (doc_id, text, lang, f"s{doc_id % 3}", len(text))
        for doc_id, (text, lang) in rows
    ]
    data_dir = write_corpus(tmp_path, documents=documents, benchmark=[(1, question)])
    output_dir = tmp_path / "out"
    mix = corpus_pipeline.run(spark, data_dir, str(output_dir)).collect()

    current_df, changed_ids = read_table(spark, data_dir, "documents"), {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = read_workspace_table(spark, output_dir, name)
        assert stage_df.dtypes == current_df.dtypes
        changed_ids[name], current_df = {
            row.doc_id for row in set(current_df.collect()) - set(stage_df.collect())
        }, stage_df
    assert changed_ids == {
        "language_id": {ids["no letters"], ids["foreign"]},
        "near_dedup": {ids["copy"]},
        "decontamination": {ids["leak"]},
        "secret_scan": {ids["secret"]},
    }
    retained_docs = {row.doc_id: row for row in current_df.collect()}
    assert retained_docs[ids["secret"]].text.endswith("password=[REDACTED]")
    assert all(row.n_chars == len(row.text) for row in retained_docs.values())
    total_words = sum(len(row.text.split()) for row in retained_docs.values())
    words_per_source = [
        sum(len(segment.text.split()) for segment in mix if segment.source == source)
        for source in ("s0", "s1", "s2")
    ]
    assert words_per_source == pytest.approx(
        [total_words * weight / 8 for weight in (5, 2, 1)], abs=0.5
    )

    (output_dir / "_finished" / "source_mixing").unlink()
    assert sorted(
        corpus_pipeline.run(spark, data_dir, str(output_dir)).collect()
    ) == sorted(mix)
    assert [version.parent.name for version in output_dir.glob("*/v00000002")] == [
        "source_mixing"
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_duplicate_rows(
    spark, repeated_corpus, name, stage
):
    docs = read_table(spark, repeated_corpus, "documents")
    result = stage(spark, docs, repeated_corpus)
    rows = result.collect()
    assert len(rows) > 45
    if name != "source_mixing":
        assert result.dtypes == docs.dtypes
        assert {(row.row, row.overlap, row.clean, row.fingerprint) for row in rows} == {
            ("theirs",) * 4
        }


def test_empty_corpus_returns_empty_mix(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []

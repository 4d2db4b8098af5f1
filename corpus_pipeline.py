"""Build a shuffled training mix: filter by language, deduplicate, decontaminate, redact secrets and mix sources.

    spark-submit corpus_pipeline.py DATA OUT

Each stage takes a session, the previous stage's output and the input data directory. Stage outputs are written to
Parquet and read back by the next stage, so rerunning with the same output directory skips the completed stages.
All stages except the last preserve their input columns. Every stage accepts empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from holdfast import build_session
from holdfast.llm.decontamination import remove_contaminated
from holdfast.llm.jobs import (
    fit_corpus_language_identifier,
    read_table,
    build_weighted_mix,
)
from holdfast.llm.secrets import redact_secrets
from holdfast.llm.simhash import remove_near_duplicates
from holdfast.operators.reshape import spread
from holdfast.storage.workspace import Workspace


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by language identification: null text, no letters, or a low confidence margin."""
    return spread(docs).filter(
        ~fit_corpus_language_identifier(docs).predict("text")["rejected"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash near-duplicate cluster. Duplicate rows are kept once."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with the ``benchmark`` table. Null and empty texts are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders, keeping every document. ``n_chars`` is updated where the text changes."""
    redacted_df = docs.select(
        struct("*").alias("row"), redact_secrets("text").alias("clean")
    )
    row = col("row").withField("text", col("clean"))
    if "n_chars" in docs.columns:
        length = when(col("clean") != col("row.text"), F.length("clean")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return redacted_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight into shuffled shards of text chunks. Texts without words produce no chunks."""
    return build_weighted_mix(docs).texts()


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the mix. Each output table is named after its stage."""
    workspace, docs = Workspace(spark, output_dir), read_table(
        spark, sf_dir, "documents"
    )
    if output_dir:
        workspace.bind_to(docs)
        workspace.folder("decontamination").bind_to(
            read_table(spark, sf_dir, "benchmark")
        )
    for name, stage in STAGES:
        workspace.once(name, lambda: workspace.write(name, stage(spark, docs, sf_dir)))
        docs = workspace.read(name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the tables of all stages")
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.data, args.output)
    workspace = Workspace(spark, args.output)
    for name, _ in STAGES:
        print(
            f"{name}: {workspace.read(name).count()} rows in {workspace.current(name)}"
        )


if __name__ == "__main__":
    main()

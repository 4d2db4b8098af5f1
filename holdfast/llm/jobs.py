"""Jobs that run the corpus operators on full tables. Each takes a SparkSession and the input data directory.

Jobs that train on the corpus hold out one fold of documents, assigned by id, so that their results show how well the
model generalises to unseen text.
"""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from holdfast.llm import quality, toxicity
from holdfast.llm.decontamination import with_benchmark_overlap
from holdfast.llm.impact_search import ImpactIndex, to_fixed_point
from holdfast.llm.language_id import LanguageIdentifier
from holdfast.llm.language_model import LanguageModel
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.mixing import Mix, SourceMixer, compute_capped_targets
from holdfast.llm.secrets import PATTERN_KINDS, find_secrets
from holdfast.llm.simhash import near_duplicate_groups
from holdfast.operators.reshape import spread

EMBEDDING_SCALE = 1024
QUERY_STRIDE = 100
NUM_NEIGHBOURS = 10
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fit_corpus_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Fit a language identifier on four fifths of the documents."""
    return LanguageIdentifier.fit(docs.filter(~_in_fold(0, 5)))


def build_weighted_mix(docs: DataFrame) -> Mix:
    """Build a corpus-sized mix, assigning ``SOURCE_WEIGHTS`` round-robin and capping each source at ``MAX_EPOCHS``."""
    mixer = SourceMixer.measure(docs)
    weights = dict(zip(mixer.sizes, itertools.cycle(SOURCE_WEIGHTS)))
    return mixer.mix(
        compute_capped_targets(
            mixer.sizes, weights, sum(mixer.sizes.values()), MAX_EPOCHS
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top ten neighbours of every hundredth embedding by fixed-point inner product, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point("embedding", EMBEDDING_SCALE).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return ImpactIndex.build(vectors).search(queries, NUM_NEIGHBOURS, exclude_own=True)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on two thirds of the labels and score every document."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = toxicity.ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams, and the matching benchmark items, for each document."""
    annotated = with_benchmark_overlap(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return annotated.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-margin predictions as rejected."""
    docs = read_table(spark, data_dir, "documents")
    predictions = spread(docs.select("doc_id", "text")).withColumn(
        "found", fit_corpus_language_identifier(docs).predict("text")
    )
    return predictions.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        col("found.lang").alias("lang_pred"),
        *["found.score", "found.margin", "found.rejected"],
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the neural language model on six sevenths of the documents and compute each text's log10 probability."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        *["doc_id", held_out.alias("held_out"), "n_tokens", "n_known"],
        *[
            lit(model.train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        ],
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    usage = build_weighted_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's mentions of the tracked license phrases and the labels detected by all signature rules."""
    scanned = _read_documents(spark, data_dir).withColumn("scan", scan_licenses("text"))
    findings = concat("mentions", "detections")
    return scanned.select("doc_id", "scan.*").select(
        "doc_id",
        "n_words",
        _count("mentions").alias("n_base"),
        array_min("mentions.first_word").alias("first_word"),
        array_max("mentions.first_word").alias("last_word"),
        _join_distinct_labels(col("mentions.label")).alias("base_labels"),
        _join_distinct_labels(findings["label"]).alias("labels"),
        zeroifnull(array_max(findings["confidence"])).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by pattern and list all spans, including those found by the randomness tests."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span["end"])
            ),
            ",",
        )

    scanned = _read_documents(spark, data_dir).select(
        "doc_id", find_secrets("text", whole_assignments=True).alias("found")
    )
    return scanned.select(
        "doc_id",
        *[_count(filter_spans(kind)).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained only on heuristics. A prediction of 1 means high quality."""
    docs = _read_documents(spark, data_dir)
    scored = docs.select(
        "doc_id", quality.QualityClassifier.fit(docs).score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


JOBS = {
    job.__name__: job
    for job in (
        nearest_embeddings,
        toxicity_scores,
        benchmark_overlap,
        document_languages,
        language_model_scores,
        source_mix,
        license_findings,
        near_duplicates,
        secret_findings,
        quality_scores,
    )
}


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _count(array: Column | str) -> Column:
    return size(array).cast("long")


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")

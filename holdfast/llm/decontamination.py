"""Detect benchmark contamination in training documents with an Aho-Corasick automaton.

Each n-gram of ``window`` words in a benchmark question or answer is added to an automaton, which scans each normalised
document in a single pass. Matching therefore ignores case, punctuation and whitespace. Hits are mapped back to
offsets in the original text.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    sha2,
    sort_array,
    struct,
)

from holdfast.llm.tasks import map_texts, readable, share
from holdfast.llm.words import (
    SPAN_FIELDS,
    WordPositions,
    to_byte_strings,
    join_padded_words,
    split_words,
)
from holdfast.operators.joins import salted_join
from holdfast.storage.scratch import materialize

WINDOW_WORDS = 10
MAX_AUTOMATON_BYTES = 4_000_000

_SPAN_TYPE = pa.struct(SPAN_FIELDS | {"item_id": pa.string()})
_SCAN_TYPE = pa.struct({"n_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text_cols: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    output_col: str = "overlap",
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add a benchmark overlap struct to ``docs`` as ``output_col``, replacing any existing column of that name.

    The struct contains ``n_words``, ``n_hit`` (words in any matched n-gram), sorted ``item_ids`` as strings, and
    ``spans``: maximal ranges covered by one item's n-grams, as word indices and code point offsets in the original ``text``.

    ``benchmark`` must have ``item_id`` and ``text_cols``, such as question and answer. A text shorter than ``window``
    words yields one pattern; a null text or one without words yields none. A null ``item_id`` is treated as the empty
    string, and duplicate items count once. A null document has zero words. An empty benchmark matches nothing.

    Each automaton is limited to about ``automaton_bytes`` of patterns and uses roughly 50 times that in memory. Larger
    benchmarks are split across several automata, each requiring another scan of the documents. The same words are
    matched, but a contiguous range may be reported as several spans.
    """
    spark = docs.sparkSession
    items_df = benchmark.select(
        readable(col("item_id").cast("string")),
        explode(array(*map(readable, text_cols))),
    )
    pattern_sets = _build_pattern_sets(
        items_df.toLocalIterator(), window, automaton_bytes
    )
    scanned_df = docs.withColumn(
        output_col, _build_scan_column(spark, next(pattern_sets))
    )
    extra_hit_dfs = [
        materialize(_find_hits_by_digest(docs, patterns)) for patterns in pattern_sets
    ]
    if extra_hit_dfs:
        scanned_df = _merge_hits(
            scanned_df, reduce(DataFrame.union, extra_hit_dfs), output_col
        )
    return scanned_df.withColumn(output_col, _summarise_overlap(col(output_col)))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, leaving the remaining rows unchanged."""
    overlap_df = with_benchmark_overlap(
        docs.select("text", struct("*").alias("row")), benchmark, text_cols
    )
    return overlap_df.filter(col("overlap.n_hit") == 0).select("row.*")


def _build_pattern_sets(
    items: Iterable[Row], window: int, max_bytes: int
) -> Iterator[dict[str, set[str]]]:
    """Yield one or more mappings from benchmark n-gram to item IDs, each capped at about ``max_bytes`` of patterns."""
    patterns, num_bytes = defaultdict(set), 0
    for item_id, text in items:
        words = split_words(text.encode())
        for start in range(max(len(words) - window, 0) + bool(words)):
            if num_bytes >= max_bytes:
                yield patterns
                patterns, num_bytes = defaultdict(set), 0
            pattern = join_padded_words(words[start : start + window])
            patterns[pattern].add(item_id)
            num_bytes += len(pattern)
    yield patterns


def _build_scan_column(spark: SparkSession, patterns: dict[str, set[str]]) -> Column:
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in patterns.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, tuple(item_ids)))
    automaton.make_automaton()
    broadcast = share(spark, automaton if patterns else None)
    return map_texts(
        "text",
        lambda texts: [
            _scan_text(text, broadcast.value) for text in to_byte_strings(texts)
        ],
        _SCAN_TYPE,
    )


def _scan_text(text: bytes, automaton: ahocorasick.Automaton | None) -> dict:
    words = split_words(text)
    hits = [] if automaton is None else list(automaton.iter(join_padded_words(words)))
    if not hits:
        return {"n_words": len(words), "spans": []}

    positions = WordPositions(text)
    ranges_by_item = defaultdict(list)
    for end, (_, (size, item_ids)) in zip(
        positions.word_after(np.array([offset for offset, _ in hits])).tolist(), hits
    ):
        for item_id in item_ids:
            merged_ranges = ranges_by_item[item_id]
            start = end - size
            while merged_ranges and merged_ranges[-1][1] >= start:
                start = min(start, merged_ranges.pop()[0])
            merged_ranges.append((start, end))
    spans = [
        positions.span(*bounds) | {"item_id": item}
        for item, ranges in ranges_by_item.items()
        for bounds in ranges
    ]
    return {"n_words": len(words), "spans": spans}


def _text_digest() -> Column:
    return sha2(readable("text"), 256).alias("digest")


def _find_hits_by_digest(docs: DataFrame, patterns: dict[str, set[str]]) -> DataFrame:
    scanned_df = docs.select(
        _text_digest(), _build_scan_column(docs.sparkSession, patterns).alias("scan")
    )
    return scanned_df.select("digest", explode("scan.spans").alias("span"))


def _merge_hits(
    scanned_df: DataFrame, hits_df: DataFrame, output_col: str
) -> DataFrame:
    spans_df = hits_df.groupBy("digest").agg(collect_set("span").alias("spans"))
    keyed_df = scanned_df.select(_text_digest(), struct("*").alias("row"))
    joined_df = salted_join(keyed_df, spans_df, ["digest"], row_key=["row.doc_id"])
    spans = concat(col("row")[output_col]["spans"], coalesce("spans", array()))
    return joined_df.select(
        col("row").withField(f"{output_col}.spans", spans).alias("row")
    ).select("row.*")


def _summarise_overlap(scan: Column) -> Column:
    def accumulate_coverage(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end_word"])
        added_words = max_end - greatest(acc["reach"], span["first_word"])
        return struct(
            (acc["words"] + added_words).alias("words"), max_end.alias("reach")
        )

    spans = sort_array(scan["spans"])
    return struct(
        scan["n_words"].alias("n_words"),
        aggregate(spans, expr("struct(0L AS words, 0L AS reach)"), accumulate_coverage)[
            "words"
        ].alias("n_hit"),
        sort_array(array_distinct(spans["item_id"])).alias("item_ids"),
        spans.alias("spans"),
    )

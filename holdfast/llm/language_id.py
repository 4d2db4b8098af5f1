"""Compression-based language identification.

Each language is modelled by a zstandard raw-content dictionary built from sample text. A document is compressed with
every dictionary and assigned the language with the smallest output. If the runner-up is nearly as small, the document
is rejected as mixed, unknown or too short to classify.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from holdfast.functions.literals import map_literal
from holdfast.llm.model_store import load_fields, save_fields
from holdfast.llm.tasks import map_texts, readable, share
from holdfast.llm.words import LETTER_BYTES, to_byte_strings

UNDETERMINED = "und"
SAMPLE_DOCS = 256
EXCERPT_CHARS = 1024
DICTIONARY_BYTES = 96 * 2**10
MIN_MARGIN = 0.03
MAX_LANGUAGES = 500

# Compress in independent segments, because a long text soon matches itself better than any dictionary.
_SEGMENT_BYTES = 4096
# zstandard stores a segment raw unless compression saves space, so without padding all dictionaries tie on short texts.
_PADDING = bytes(64)
# The margin at which the score reaches 1 - 1/e. Prose in a trained language has a margin of about 0.2.
_SCORE_SCALE = 0.05
_PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "margin": pa.float64(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one compression dictionary per language, ordered by descending document count."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_docs: int = SAMPLE_DOCS,
        dictionary_bytes: int = DICTIONARY_BYTES,
    ) -> "LanguageIdentifier":
        """Fit on the ``text`` and ``lang`` columns. Rows with a null language or no letters are ignored.

        Each dictionary holds up to ``dictionary_bytes`` of deduplicated excerpts from at most ``sample_docs``
        documents, sampled by a hash of ``doc_id``. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
        """
        labelled = docs.select(
            "doc_id", col("lang").cast("string"), readable("text").alias("text")
        )
        labelled = labelled.filter(col("lang").isNotNull())
        doc_counts = dict(
            labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")

        samples = defaultdict(list)
        excerpts = (
            _sample_excerpts(labelled, doc_counts, sample_docs)
            .toArrow()
            .sort_by("turn")
        )
        for lang, excerpt in zip(
            excerpts["lang"].to_pylist(),
            _normalise_texts(excerpts["excerpt"].combine_chunks()),
        ):
            samples[lang].append(excerpt)
        languages = sorted(samples, key=lambda lang: (-doc_counts[lang], lang))
        return cls(
            {lang: b"".join(samples[lang])[:dictionary_bytes] for lang in languages}
        )

    def predict(self, text: Column | str, min_margin: float = MIN_MARGIN) -> Column:
        """Predict the language of each full text as a struct of ``lang``, ``margin``, ``score`` and ``rejected``.

        ``lang`` compresses the text best; ties go to the more common language. ``margin`` is the fraction of bytes
        saved relative to the runner-up; a single-language model uses its reversed dictionary as the baseline. ``score``
        maps the margin to a confidence from 0 to 1, and the text is ``rejected`` if the margin is below ``min_margin``.

        Null texts and texts with no letters are labelled 'und' and rejected. If the model has no languages, all other
        texts are also labelled 'und', but are not rejected.
        """
        broadcast = share(SparkSession.active(), self.dictionaries)

        def predict_batch(texts: pa.Array) -> list[dict]:
            languages = list(broadcast.value)
            dictionaries = list(broadcast.value.values())
            if len(languages) == 1:
                dictionaries.append(dictionaries[0][::-1])
            compressors = [*map(_build_compressor, dictionaries)]

            def predict_text(content: bytes, has_letter: bool) -> dict:
                if not has_letter or not languages:
                    return {
                        "lang": UNDETERMINED,
                        "margin": 0.0,
                        "score": 0.0,
                        "rejected": not has_letter,
                    }
                best_idx, margin = _select_best_language(
                    content, compressors, len(languages)
                )
                score = -math.expm1(-margin / _SCORE_SCALE)
                return {
                    "lang": languages[best_idx],
                    "margin": margin,
                    "score": score,
                    "rejected": margin < min_margin,
                }

            return list(
                map(
                    predict_text,
                    _normalise_texts(texts),
                    pc.match_substring_regex(texts, r"\pL").to_pylist(),
                )
            )

        return map_texts(text, predict_batch, _PREDICTION_TYPE)

    def save(self, path: str) -> None:
        save_fields(
            path,
            languages=list(self.dictionaries),
            dictionaries=list(self.dictionaries.values()),
        )

    @classmethod
    def load(cls, path: str) -> "LanguageIdentifier":
        fields = load_fields(path)
        return cls(dict(zip(fields["languages"], fields["dictionaries"])))


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a greedy compressor that uses every four-byte match. The optimal parsers skip these in short texts."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=4,
        search_log=3,
        hash_log=17,
        chain_log=16,
        window_log=(len(dictionary) + 2 * _SEGMENT_BYTES).bit_length(),
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _select_best_language(
    content: bytes, compressors: list[zstandard.ZstdCompressor], num_languages: int
) -> tuple[int, float]:
    """Return the index of the best of the first ``num_languages`` compressors, and its margin over all the others."""
    segments = [
        content[start : start + _SEGMENT_BYTES] + _PADDING
        for start in range(0, len(content), _SEGMENT_BYTES)
    ]
    sizes = [
        sum(len(compressor.compress(segment)) for segment in segments)
        - len(segments) * len(compressor.compress(_PADDING))
        for compressor in compressors
    ]
    best_idx = sizes.index(min(sizes[:num_languages]))
    best_size = sizes.pop(best_idx)
    return best_idx, min(max(1 - best_size / max(min(sizes), 1), 0.0), 1.0)


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Reduce each text to its distinct lower-case words. Case, digits, punctuation and repeats carry little signal."""
    word_lists = (
        text.translate(LETTER_BYTES).split()
        for text in to_byte_strings(pc.utf8_lower(texts))
    )
    return [b" ".join([b"", *dict.fromkeys(words), b""]) for words in word_lists]


def _sample_excerpts(
    labelled: DataFrame, doc_counts: dict[str, int], sample_docs: int
) -> DataFrame:
    """Sample up to ``sample_docs`` distinct excerpts per language.

    Each language is downsampled to a few times the sample size before ranking, so a large one is never fully shuffled.
    """
    fractions = map_literal(
        {lang: 4 * sample_docs / count for lang, count in doc_counts.items()},
        "string",
        "double",
    )
    sample_key = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    start = pmod(
        xxhash64("text"), greatest(length("text") - EXCERPT_CHARS + 1, lit(1))
    ).cast("int")
    sampled = labelled.filter(sample_key < fractions[col("lang")]).select(
        "lang",
        sample_key.alias("draw"),
        substring("text", start + 1, EXCERPT_CHARS).alias("excerpt"),
    )
    deduplicated = sampled.groupBy("lang", "excerpt").agg(F.min("draw").alias("draw"))
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt"))
    ranked = deduplicated.filter(col("excerpt").rlike(r"\p{L}")).withColumn(
        "turn", rank
    )
    return ranked.filter(col("turn") <= sample_docs)

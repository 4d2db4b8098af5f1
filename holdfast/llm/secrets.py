"""Detect and redact secrets using only built-in Spark functions.

Three regexes match credential assignments, cloud access keys and long hexadecimal strings. Other secrets are detected
with randomness tests. Each long token is assigned the smallest common encoding alphabet that contains its characters,
then tested for whether those characters could be independent, uniform draws from that alphabet:

- chi-squared uniformity tests on characters and on character classes (digits, uppercase, lowercase vowels, other);
- a runs test on the lower and upper halves of the alphabet;
- a serial correlation test on adjacent characters.

The squared deviations sum to the token's total *deviation* from randomness. For a key this stays near the degrees of
freedom, while for ordinary text it grows with length. Each token therefore gets a length-adjusted p-value under the
null hypothesis that it is ordinary text, and the Benjamini-Hochberg procedure controls the false discovery rate within
each document.

Keys often appear inside a path or after a prefix, where ordinary words would mask their randomness. Each long
alphanumeric run between a token's separators is therefore also tested, and reported only if the whole token is not.
"""

import math
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    arrays_zip,
    btrim,
    col,
    concat,
    element_at,
    flatten,
    floor,
    get,
    greatest,
    instr,
    lit,
    log2,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    tanh,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from holdfast.functions.literals import array_literal
from holdfast.llm.tasks import readable

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
MIN_TOKEN_CHARS = 20
FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY = "(AKIA[A-Z0-9]{16,})"
_HEX = "([0-9a-f]{24,})"

# Encodings, ordered by increasing alphabet size.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}
_SEPARATORS = "+/_-"
_CHAR_CLASSES = ("[0-9]", "[A-Z]", "[aeiou]", "[^0-9A-Zaeiou]")
# Exclude plain numbers and words by requiring a letter/digit or lowercase-to-uppercase transition.
_CHAR_CLASS_TRANSITION = "[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]"

# The mean deviation of a random token, and a conservative estimate of the increase per character of ordinary text.
_RANDOM_DEVIATION = 5.5
_ORDINARY_DEVIATION_PER_CHAR = 0.8


def find_secrets(
    text: Column | str,
    min_token_chars: int = MIN_TOKEN_CHARS,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_assignments: bool = False,
) -> Column:
    """Return all secret spans in the text as structs of ``kind``, ``start``, ``end`` and ``start_byte``.

    ``start`` and ``end`` are code point offsets, and ``end`` is exclusive. An assignment's span covers only the value
    to redact; with ``whole_assignments`` it starts at the name. Spans of the same kind never overlap, but spans of
    different kinds can: an assigned value that is also flagged as 'random' is unlikely to be a placeholder. Spans are
    sorted by start offset, then in ``KINDS`` order. Null or empty text returns an empty array.
    """

    def has_min_value_length(match: Column) -> Column:
        value = (
            regexp_extract(match.value, _ASSIGNMENT, 1)
            if whole_assignments
            else match.value
        )
        return F.length(value) >= _MIN_ASSIGNED_CHARS

    def find_spans(content: Column) -> Column:
        assignments = F.filter(
            _find_matches(content, _ASSIGNMENT, group=0 if whole_assignments else 1),
            has_min_value_length,
        )
        random_tokens = _let(
            _apply_benjamini_hochberg(
                _find_candidates(content, min_token_chars), false_discovery_rate
            ),
            _drop_nested_candidates,
        )
        matches_by_kind = (
            assignments,
            _find_matches(content, _ACCESS_KEY),
            _find_matches(content, _HEX),
            random_tokens,
        )
        return sort_array(
            concat(
                *[
                    _as_spans(matches, rank)
                    for rank, matches in enumerate(matches_by_kind)
                ]
            )
        )

    return transform(
        _let(readable(text), find_spans), lambda span: span.dropFields("rank")
    )


def redact_secrets(
    text: Column | str, spans: Column | None = None, placeholder: str = PLACEHOLDER
) -> Column:
    """Replace each of the ``spans`` from ``find_secrets`` with ``placeholder``, merging overlapping spans.

    Null text and text without secrets are returned unchanged.
    """

    def replace_spans(secret_spans: Column, text_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(text_bytes, start + 1, end - start).cast("string")

        def join_segments(max_ends: Column) -> Column:
            def get_preceding_text(span: Column, index: Column) -> Column:
                prev_end = zeroifnull(get(max_ends, index - 1))
                return when(
                    span.start_byte >= prev_end, slice_text(prev_end, span.start_byte)
                )

            suffix = slice_text(element_at(max_ends, -1), F.length(text_bytes))
            return array_join(
                array_append(transform(secret_spans, get_preceding_text), suffix),
                placeholder,
            )

        end_offsets = transform(
            secret_spans, lambda span: span.start_byte + span["end"] - span.start
        )
        return _let(_prefix_scan(end_offsets, greatest), join_segments)

    # Slice by byte offset, which takes constant time; locating a code point requires a scan from the start.
    def redact(secret_spans: Column) -> Column:
        redacted = _let(
            readable(text).cast("binary"),
            lambda text_bytes: replace_spans(secret_spans, text_bytes),
        )
        return when(size(secret_spans) > 0, redacted).otherwise(
            col(text) if isinstance(text, str) else text
        )

    return _let(find_secrets(text) if spans is None else spans, redact)


def randomness_tests(token: Column) -> Column:
    """Return a token's test statistics, ``encoding`` and ``p_value`` under the null hypothesis of ordinary text.

    ``uniformity`` and ``pooled_uniformity`` are chi-squared statistics; ``runs`` and ``serial`` are z-scores. Returns
    null if the token matches no encoding alphabet or has fewer than two characters.
    """
    encodings = array_literal(
        [{"name": name, "symbols": symbols} for name, symbols in ALPHABETS.items()],
        "struct<name: string, symbols: string>",
    )
    smallest_encoding = get(
        F.filter(encodings, lambda encoding: btrim(token, encoding.symbols) == ""), 0
    )
    length = F.length(token)

    def with_p_value(stats: Column, encoding: Column) -> Column:
        dof = F.length(encoding.symbols) - 1
        uniformity_z = greatest((stats.uniformity - dof) / sqrt(2 * dof), lit(0.0))
        deviation = (
            uniformity_z**2 + stats.pooled_uniformity + stats.runs**2 + stats.serial**2
        )
        # The square root of a non-central chi-squared variable is approximately normal with variance 1.
        null_mean = sqrt(_RANDOM_DEVIATION - 1 + _ORDINARY_DEVIATION_PER_CHAR * length)
        p_value = _normal_cdf(sqrt(deviation) - null_mean)
        return stats.withField("encoding", encoding["name"]).withField(
            "p_value", p_value
        )

    def run_tests(encoding: Column) -> Column:
        result = _let(
            _compute_randomness_statistics(token, encoding.symbols),
            lambda stats: with_p_value(stats, encoding),
        )
        return when(encoding.isNotNull() & (length > 1), result)

    return _let(smallest_encoding, run_tests)


def _compute_randomness_statistics(token: Column, alphabet: Column) -> Column:
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet)

    counts = transform(
        split(alphabet, ""), lambda symbol: length - F.length(replace(token, symbol))
    )
    uniformity = (
        aggregate(counts, lit(0.0), lambda acc, x: acc + x * x) * alphabet_size / length
        - length
    )

    def compute_chi_squared_term(char_class: str) -> Column:
        expected = length * regexp_count(alphabet, lit(char_class)) / alphabet_size
        return zeroifnull(
            try_divide((regexp_count(token, lit(char_class)) - expected) ** 2, expected)
        )

    def compute_serial_z_score(values: Column) -> Column:
        """Return the z-score of the sum of lag-1 products, assuming independent values with mean 0 and variance 1."""
        products = transform(
            values, lambda value, index: value * zeroifnull(get(values, index + 1))
        )
        return aggregate(products, lit(0.0), lambda acc, x: acc + x) / sqrt(length - 1)

    def build_statistics(values: Column) -> Column:
        return struct(
            uniformity.alias("uniformity"),
            sum(map(compute_chi_squared_term, _CHAR_CLASSES)).alias(
                "pooled_uniformity"
            ),
            (
                -_let(
                    transform(values, lambda value: signum(value)),
                    compute_serial_z_score,
                )
            ).alias("runs"),
            compute_serial_z_score(values).alias("serial"),
        )

    mean = (alphabet_size + 1) / 2
    stddev = sqrt((alphabet_size * alphabet_size - 1) / 12)
    standardised = transform(
        split(token, ""), lambda symbol: (instr(alphabet, symbol) - mean) / stddev
    )
    return _let(standardised, build_statistics)


def _find_candidates(text: Column, min_chars: int) -> Column:
    """Return long tokens in ``_find_matches`` format, each followed by its long separator-delimited parts."""

    def build_run_pattern(symbols: str) -> str:
        return f"(?<![{symbols}])([{symbols}]{{{min_chars},}})"

    def with_parts(token: Column) -> Column:
        def to_absolute_offsets(part: Column) -> Column:
            suffix_len = octet_length(token.value) - part["end"]
            return part.withField("end", token["end"] - suffix_len).withField(
                "end_byte", token.end_byte - suffix_len
            )

        parts = F.filter(
            _find_matches(token.value, build_run_pattern("A-Za-z0-9")),
            lambda part: part.value != token.value,
        )
        return concat(array(token), transform(parts, to_absolute_offsets))

    return flatten(
        transform(
            _find_matches(text, build_run_pattern(f"A-Za-z0-9{_SEPARATORS}")),
            with_parts,
        )
    )


def _drop_nested_candidates(candidates: Column) -> Column:
    """Drop candidates that are contained in an earlier candidate."""

    def drop_nested(max_ends: Column) -> Column:
        return F.filter(
            candidates,
            lambda match, index: match["end"] > zeroifnull(get(max_ends, index - 1)),
        )

    return _let(_prefix_scan(candidates["end"], greatest), drop_nested)


def _apply_benjamini_hochberg(tokens: Column, fdr: float) -> Column:
    """Return the tokens for which the Benjamini-Hochberg procedure rejects the null hypothesis of ordinary text."""

    def select_significant(tested: Column) -> Column:
        passing_p_values = F.filter(
            sort_array(tested["p_value"]),
            lambda p, rank: p * size(tested) <= fdr * (rank + 1),
        )
        return _let(
            array_max(passing_p_values),
            lambda cutoff: F.filter(tested, lambda token: token.p_value <= cutoff),
        )

    candidates = F.filter(
        tokens, lambda token: token.value.rlike(_CHAR_CLASS_TRANSITION)
    )
    scored = transform(
        candidates,
        lambda token: token.withField("p_value", randomness_tests(token.value).p_value),
    )
    return _let(
        F.filter(scored, lambda token: token.p_value.isNotNull()), select_significant
    )


def _find_matches(text: Column, pattern: str, group: int = 1) -> Column:
    """Return the ``value``, ``end`` and ``end_byte`` of capture ``group`` for each match of ``pattern``.

    The group must be ASCII and end where the match ends.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            lengths = transform(
                matches, lambda match, index: length_fn(gaps[index]) + length_fn(match)
            )
            return _prefix_scan(lengths, lambda a, b: a + b)

        values = transform(matches, lambda match: regexp_extract(match, pattern, group))
        match_structs = arrays_zip(
            values, compute_end_offsets(F.length), compute_end_offsets(octet_length)
        )
        return match_structs.cast(
            "array<struct<value: string, end: int, end_byte: int>>"
        )

    def locate_if_matched(matches: Column) -> Column:
        match_structs = _let(
            split(text, pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, match_structs).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), locate_if_matched)


def _as_spans(matches: Column, rank: int) -> Column:
    return transform(
        matches,
        lambda match: struct(
            (match["end"] - F.length(match.value)).alias("start"),
            lit(rank).alias("rank"),
            match["end"].alias("end"),
            lit(KINDS[rank]).alias("kind"),
            (match.end_byte - F.length(match.value)).alias("start_byte"),
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers.

    Uses a Hillis-Steele scan, which is O(n log n); repeatedly appending to an array would be O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda value, index: combine(value, zeroifnull(get(acc, index - stride))),
        )

    return _let(
        values,
        lambda initial: aggregate(
            sequence(lit(0), floor(log2(size(initial)))), initial, scan_step
        ),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order functions.
    """
    return transform(array(value), lambda x: func(x))[0]


def _normal_cdf(z: Column) -> Column:
    """Compute the standard normal CDF using the tanh approximation, accurate to within 0.0002."""
    return (1 + tanh(math.sqrt(2 / math.pi) * (z + 0.044715 * z**3))) / 2

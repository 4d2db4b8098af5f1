"""License detection using prioritized signature rules.

Documents are normalized to lowercase words, so comment markers, line breaks and punctuation are ignored. A rule is
only evaluated if the document contains one of its keywords. Overlapping detections are resolved by rule priority, and
nested detections are suppressed: "CC BY-NC 4.0" is not also reported as "CC BY".
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession

from holdfast.llm.license_rules import RULES, Priority, Rule
from holdfast.llm.tasks import map_texts, share
from holdfast.llm.words import (
    SPAN_FIELDS,
    WordPositions,
    to_byte_strings,
    join_padded_words,
    split_words,
)

# Maps phrases to labels. Every occurrence of these phrases is reported, regardless of rule detections.
WATCHED_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_FINDINGS_TYPE = pa.list_(
    pa.struct(SPAN_FIELDS | {"label": pa.string(), "confidence": pa.float64()})
)
_SCAN_TYPE = pa.struct(
    {"n_words": pa.int64(), "mentions": _FINDINGS_TYPE, "detections": _FINDINGS_TYPE}
)


class Match(NamedTuple):
    """A rule match in normalized text. ``start`` and ``end`` are the offsets of the surrounding spaces."""

    start: int
    end: int
    rule: Rule


class RuleSet:
    """Compiled rules, indexed by keyword for prefiltering."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = [
            (rule, re.compile(f" (?:{rule.pattern})(?= )")) for rule in rules
        ]
        self._gates = defaultdict(list)
        for index, rule in enumerate(rules):
            for keyword in rule.keywords.encode().split():
                self._gates[keyword].append(index)
        self.keywords = frozenset(self._gates)

    def matches(
        self, normalized_text: str, keywords: frozenset[bytes]
    ) -> Iterator[Match]:
        """Yield all matches of the rules selected by ``keywords``, in rule order."""
        for index in sorted(
            {
                index
                for keyword in keywords & self.keywords
                for index in self._gates[keyword]
            }
        ):
            rule, pattern = self._rules[index]
            yield from (
                Match(*match.span(), rule)
                for match in pattern.finditer(normalized_text)
            )


def resolve_overlaps(matches: Sequence[Match]) -> list[Match]:
    """Drop matches that overlap an accepted match of higher priority or are contained in one of equal priority.

    Ties are broken by input order. Decoys can suppress other matches but are excluded from the result.
    """
    accepted = []
    matches_by_offset = defaultdict(list)
    for match in sorted(
        matches, key=lambda match: (-match.rule.priority, match.start - match.end)
    ):
        offsets = range(match.start, match.end)
        overlaps = {other for offset in offsets for other in matches_by_offset[offset]}
        is_lower_priority = any(
            other.rule.priority > match.rule.priority for other in overlaps
        )
        if not is_lower_priority and not any(
            other.start <= match.start and match.end <= other.end for other in overlaps
        ):
            accepted.append(match)
            for offset in offsets:
                matches_by_offset[offset].append(match)
    return sorted(match for match in accepted if match.rule.priority != Priority.DECOY)


def scan_licenses(
    text: Column | str,
    rules: Sequence[Rule] = RULES,
    phrases: Mapping[str, str] = WATCHED_PHRASES,
) -> Column:
    """Scan each full text and return a struct of ``n_words``, ``mentions`` of ``phrases`` and rule ``detections``.

    ``mentions`` and ``detections`` are arrays sorted by position. Each element has a ``label``, a ``confidence`` from
    0 to 1, and a span given as both word indices and code point offsets into the original text. Null or empty text
    produces a word count of zero and empty arrays.
    """
    phrase_rules = [
        Rule(label, max(phrase.split(), key=len), phrase, Priority.NAME)
        for phrase, label in phrases.items()
    ]
    shared_rule_sets = share(
        SparkSession.active(), (RuleSet(phrase_rules), RuleSet(rules))
    )

    def scan_batch(texts: pa.Array) -> list[dict]:
        keywords = frozenset.union(
            *[rule_set.keywords for rule_set in shared_rule_sets.value]
        )
        return [
            _scan_text(text_bytes, keywords, *shared_rule_sets.value)
            for text_bytes in to_byte_strings(texts)
        ]

    return map_texts(text, scan_batch, _SCAN_TYPE)


def _scan_text(
    text: bytes, keywords: frozenset[bytes], phrase_rules: RuleSet, rules: RuleSet
) -> dict:
    words = split_words(text)
    keyword_hits = keywords.intersection(words)
    normalized = join_padded_words(words) if keyword_hits else ""
    mentions = sorted(phrase_rules.matches(normalized, keyword_hits))
    detections = resolve_overlaps(list(rules.matches(normalized, keyword_hits)))
    positions = WordPositions(text) if mentions or detections else None

    def to_finding(match: Match) -> dict:
        span = positions.span(
            positions.word_after(match.start), positions.word_after(match.end)
        )
        return span | {
            "label": match.rule.label,
            "confidence": match.rule.priority.confidence,
        }

    return {
        "n_words": len(words),
        "mentions": [*map(to_finding, mentions)],
        "detections": [*map(to_finding, detections)],
    }

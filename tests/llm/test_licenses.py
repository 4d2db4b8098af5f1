"""Tests for license detection, overlap resolution and the soundness of keyword prefilters."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from holdfast.llm.license_rules import RULES, Priority, Rule
from holdfast.llm.licenses import Match, resolve_overlaps, scan_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, evaluate_on_texts

LICENSE_CASES = {
    "# Licensed under the Apache License,\n# Version 2.0 (the License)": ["apache-2.0"],
    "SPDX-License-Identifier: MIT": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": [
        "gpl-2.0-or-later",
        "classpath-exception-2.0",
    ],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, "
    "or (at your option) any later version.": ["gpl-3.0-or-later"],
    "GPLv3 or BSD-3-Clause": ["gpl-3.0", "bsd-3-clause"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-NoDerivs 3.0": ["cc-by-nd-3.0"],
    "https://creativecommons.org/publicdomain/zero/1.0/": ["cc0-1.0"],
    "Copyright (c) 2021 Someone. Alle Rechte vorbehalten.": [
        "copyright",
        "all-rights-reserved",
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "This photo is not in the public domain.": [],
    "It is not licensed under the MIT license.": [],
    "Send a cc by e-mail with your driver's license, komm mit.": [],
}


def test_assigns_most_specific_license_labels(spark):
    scans = evaluate_on_texts(spark, scan_licenses("text"), LICENSE_CASES)
    assert {
        text: [hit.label for hit in scan.detections]
        for text, scan in zip(LICENSE_CASES, scans)
    } == LICENSE_CASES


def test_mentions_are_never_suppressed_and_spans_use_original_offsets(spark):
    text = f"😀 {LONG_TEXT} cc by e-mail; (CC  BY-SA 2.5)"
    *edge_case_scans, scan = evaluate_on_texts(
        spark, scan_licenses("text"), [*EDGE_CASE_TEXTS, text]
    )
    assert not any(result.mentions or result.detections for result in edge_case_scans)
    mentions = [(hit.first_word, text[hit.start : hit.end]) for hit in scan.mentions]
    assert mentions == [(250_001, "cc by"), (250_005, "CC  BY")]
    assert [(text[hit.start : hit.end], hit.confidence) for hit in scan.detections] == [
        ("CC  BY-SA 2.5", 0.9)
    ]


def test_resolves_overlaps_by_priority_then_containment_then_rule_order():
    def make_match(
        label: str, start: int, end: int, priority: Priority = Priority.NAME
    ) -> Match:
        return Match(start, end, Rule(label, "", "", priority))

    matches = [
        *[
            make_match("inner", 2, 5),
            make_match("outer", 0, 9),
            make_match("twin", 0, 9),
            make_match("crossing", 7, 12),
        ],
        *[
            make_match("long but weak", 20, 40, Priority.HINT),
            make_match("strong", 38, 42, Priority.LINK),
        ],
    ]
    assert [match.rule.label for match in resolve_overlaps(matches)] == [
        "outer",
        "crossing",
        "strong",
    ]


@pytest.mark.slow
def test_keyword_prefilters_have_no_false_negatives():
    @settings(
        max_examples=12,
        database=None,
        deadline=None,
        derandomize=True,
        suppress_health_check=list(HealthCheck),
    )
    @given(data=st.data())
    def assert_match_contains_keyword(rule: Rule, data):
        example = data.draw(st.from_regex(re.compile(rule.pattern), fullmatch=True))
        assert set(example.split(" ")) & set(rule.keywords.split())

    assert len(RULES) > 250
    for rule in RULES:
        assert_match_contains_keyword(rule)

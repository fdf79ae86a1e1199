"""Tests for license scanning."""

import re

import pytest

from calmroads.llm.license_rules import RULES, LicenseRule
from calmroads.llm.licenses import LicenseScanner, scan_licenses
from calmroads.llm.text import ASCII_FOLD_TABLE
from tests.llm.corpora import LONG_TEXT, collect_sorted_by_id, documents

# These license notices are synthetic test data and do not apply to this file.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "submit licenses": [],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "the GNU Lesser General\nPublic Licence, v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License version 3": ["agpl-3.0"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial 4.0 International": ["cc-by-nc"],
    "see https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
    "This code is not licensed under the MIT License. All rights reserved.": [
        None,
        "all-rights-reserved",
    ],
    "Dual: BSD 3-Clause or GPLv3": ["bsd-3-clause", "gpl-3.0"],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "Attribution - Pas d’Utilisation Commerciale": ["cc-by-nc"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software": [
        "mit"
    ],
}


def _unsuppressed_labels(rules, text):
    return [
        match["label"]
        for match in LicenseScanner(rules).scan(text.encode())[1]
        if not match["suppressed"]
    ]


@pytest.mark.parametrize("notice", NOTICES)
def test_most_specific_rule_takes_precedence(notice):
    assert _unsuppressed_labels(RULES, notice) == NOTICES[notice]


def test_prefilter_has_no_false_negatives():
    text = " ".join(NOTICES).encode()
    normalized = b" ".join([b"", *text.translate(ASCII_FOLD_TABLE).split(), b""])
    n_matches = sum(
        len(list(re.finditer(f" (?:{rule.pattern})(?= )".encode(), normalized)))
        for rule in RULES
    )
    assert len(RULES) > 250 and len(LicenseScanner(RULES).scan(text)[1]) == n_matches


def test_overlaps_are_resolved_by_priority_then_containment():
    def make_rule(label, priority, pattern):
        return LicenseRule(label, priority, 1.0, ("b",), pattern)

    assert _unsuppressed_labels(
        [make_rule("long", 1, "a b c"), make_rule("high", 2, "b")], "a b c"
    ) == ["high"]
    assert _unsuppressed_labels(
        [make_rule("short", 1, "b"), make_rule("long", 1, "a b c")], "a b c"
    ) == ["long"]
    assert _unsuppressed_labels(
        [make_rule("left", 1, "a b"), make_rule("right", 1, "b c")], "a b c"
    ) == ["left", "right"]
    assert _unsuppressed_labels(
        [make_rule("first", 1, "b"), make_rule("second", 1, "b")], "b b"
    ) == ["first", "first"]


def test_detects_license_at_end_of_long_text(spark):
    [row] = scan_licenses(documents(spark, [LONG_TEXT + "MIT license"])).collect()
    assert [
        (match.label, match.first_word, match.end_word) for match in row.detections
    ] == [("mit", 120_000, 120_002)]


def test_returns_one_result_per_edge_case_row(odd, empty):
    word_counts = [
        (row.doc_id, row.n_words) for row in collect_sorted_by_id(scan_licenses(odd))
    ]
    assert word_counts == [
        (None, 80),
        (-5, 80),
        (1, 0),
        (2, 0),
        (3, 120_000),
        (4, 80),
        (4, 80),
        (2**62, 80),
    ]
    assert scan_licenses(empty).collect() == []

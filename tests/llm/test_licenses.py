"""Test license scanning. The surrounding prose and modified license texts are synthetic."""

import random
import re
import textwrap
from difflib import SequenceMatcher

import pytest

from tests.llm.support import EDGE_CASE_ROWS, create_df, prose, read_table_rows
from tests.support import assert_same_rows
from wagelens.llm import licenses, queries
from wagelens.llm.license_templates import TEMPLATES
from wagelens.llm.licenses import LICENSE_KEYWORD_PATTERN, LicenseScanner, scan_licenses

MIT = TEMPLATES[0].wording


def scan_texts(spark, *texts, **options):
    return (
        scan_licenses(create_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


def normalize_text(text):
    return f" {' '.join(re.findall(r'[a-z0-9+]+', text.lower()))} "


NORMALIZED_TEMPLATES = sorted(
    [(name, normalize_text(wording)) for name, wording in TEMPLATES],
    key=lambda pair: -len(pair[1]),
)


def brute_force_search(text):
    """Return the licenses whose wording appears in the text, trying all templates longest first."""
    remaining, matches = normalize_text(text), set()
    for name, wording in NORMALIZED_TEMPLATES:
        while wording in remaining:
            remaining = remaining.replace(wording, " | ")
            matches.add(name)
    return sorted(matches)


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [(doc_id, brute_force_search(text)) for doc_id, text in docs]
    assert len({name for _, matches in expected for name in matches}) >= 5
    assert_same_rows(
        queries.license_findings(spark, sample_dir).select("doc_id", "licenses"),
        expected,
    )


def test_mixed_exact_and_modified_licenses_match_brute_force(spark):
    rng = random.Random(0)
    long_templates = [wording for _, wording in TEMPLATES if len(wording.split()) >= 30]
    texts, expected = [], []
    for seed in range(100):
        words = rng.choice(long_templates).split()
        words.insert(rng.randrange(4, 12), "gladly")
        exact, modified = [
            template.wording for template in rng.sample(TEMPLATES, 2)
        ], normalize_text(" ".join(words)).split()
        texts.append(
            f"\n{prose(seed, 40)}.\n".join(rng.sample([*exact, " ".join(words)], 3))
        )
        best_match, _ = max(
            NORMALIZED_TEMPLATES,
            key=lambda pair: SequenceMatcher(None, pair[1].split(), modified).ratio(),
        )
        expected.append((brute_force_search(" and ".join(exact)), [best_match]))
    rows = scan_texts(spark, *texts)
    assert [
        (
            row.licenses,
            [finding.license for finding in row.findings if finding.differences],
        )
        for row in rows
    ] == expected


def test_compression_ranking_selects_among_matching_templates(monkeypatch):
    header = TEMPLATES[4].wording
    modified = TEMPLATES[7].wording.replace("modify", "improve")

    def get_best_matches():
        scanner = LicenseScanner(TEMPLATES, LICENSE_KEYWORD_PATTERN, 0.8)
        return scanner.scan(header)[0].end, scanner.scan(modified)[0].license

    assert get_best_matches() == (len(header) - 1, "GPL-3.0-or-later")
    original_size_fn = licenses._size
    monkeypatch.setattr(licenses, "_size", lambda *args: -original_size_fn(*args))
    end, name = get_best_matches()
    assert (
        header[:end] == "Licensed under the Apache License, Version 2.0"
        and name != "GPL-3.0-or-later"
    )


def test_each_template_outranks_similar_templates_regardless_of_context(spark):
    cases = [
        (name, wording, f"{prose(seed, n_words)}\n{wording} {prose(-seed, n_words)}")
        for seed, (name, wording) in enumerate(TEMPLATES)
        for n_words in (0, 15, 300)
    ]
    for (name, wording, text), row in zip(
        cases, scan_texts(spark, *[case[2] for case in cases]), strict=True
    ):
        [finding] = row.findings
        assert row.licenses == [name] and finding.saved_bytes > 0
        assert text[finding.start : finding.end] == wording.rstrip("./")


def test_ignores_comment_markers_case_and_list_numbering(spark):
    commented = textwrap.indent(textwrap.fill(MIT.swapcase(), 50), " * ")
    numbered = (
        TEMPLATES[3]
        .wording.replace("\nRedistributions", "\n  1. Redistributions")
        .replace("\nNei", "\n3) Nei")
    )
    assert [row.licenses for row in scan_texts(spark, commented, numbered)] == [
        ["MIT"],
        ["BSD-3-Clause"],
    ]


def test_modified_text_reports_differences_and_is_excluded_from_licenses(spark):
    modified = MIT.replace("free of charge", "for ten coins").replace(
        "sublicense, ", ""
    )
    [row] = scan_texts(
        spark,
        modified.replace("THE SOFTWARE IS", "Use it for good only. THE SOFTWARE IS"),
    )
    [finding] = row.findings
    assert (
        row.licenses == [] and finding.license == "MIT" and 0.9 < finding.similarity < 1
    )
    expected = [
        ("free of charge", "for ten coins"),
        ("sublicense", ""),
        ("", "use it for good only"),
    ]
    assert finding.differences == expected


def test_text_similar_to_many_templates_does_not_mask_adjacent_notice(spark):
    # A common source file header whose GPL wording is similar to many templates.
    header = (
        "Copyright (c) 2010 NVIDIA Corporation. All rights reserved. This program is free software; you can "
        "redistribute it and/or modify it under the terms and conditions of the GNU General Public License, "
        "version 2, as published by the Free Software Foundation."
    )
    [row] = scan_texts(spark, header)
    assert row.licenses == ["GPL-2.0-only", "LicenseRef-All-Rights-Reserved"]
    assert header[row.findings[0].start : row.findings[0].end] == "All rights reserved"


def test_truncated_license_matches_at_threshold_but_not_below(spark):
    words = ["license", *[f"term{i % 7}" for i in range(29)]]
    at_threshold, below_threshold = scan_texts(
        spark,
        " ".join(words[:20]),
        " ".join(words[:19]),
        templates=[("House", " ".join(words))],
    )
    assert [finding.similarity for finding in at_threshold.findings] == [
        0.8
    ] and below_threshold.findings == []


def test_negation_applies_only_to_notice_in_same_clause(spark):
    cases = {
        "This is not licensed under the MIT License.": True,
        "This is not in any way licensed under the MIT License.": True,
        "It isn't, whatever they say,\nreleased under the MIT License.": True,
        "Provided with no warranty. Licensed under the MIT License.": False,
        "Provided with no warranty and licensed under the MIT License.": False,
        "Not for sale\n * Licensed under the MIT License": False,
        "Journal of Botany, Vol. 3, No. 4. All rights reserved.": False,
        "Journal of Botany, No 4, all rights reserved.": False,
    }
    for expected, row in zip(cases.values(), scan_texts(spark, *cases), strict=True):
        [finding] = row.findings
        assert finding.negated == expected and row.licenses == (
            [] if expected else [finding.license]
        )


def test_matches_full_spdx_identifiers_and_allows_named_copyright_holder(spark):
    with_holder = re.sub(
        "<[^>]*>", "the Regents of the Made-Up University", TEMPLATES[3].wording
    )
    cases = {
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "/* SPDX-License-Identifier:\t(GPL-2.0+ OR Other) */": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: GPL-3.0-only.": ["GPL-3.0-only"],
        with_holder: ["BSD-3-Clause"],
        with_holder.replace("University BE LIABLE", "University NOT BE LIABLE"): [],
        TEMPLATES[4].wording.replace("may not use", "may freely use"): [],
    }
    assert [row.licenses for row in scan_texts(spark, *cases)] == list(cases.values())


def test_license_like_text_produces_no_false_positives(spark):
    near_misses = [
        "SPDX-License-Identifier: MIT-0",
        "Licensed under the Apache License, Version 1.1.",
        "Released under the Moon License.",
        "The fishing license was released to all, rights or no rights.",
    ]
    assert [row.findings for row in scan_texts(spark, *near_misses)] == [[]] * 4


def test_finds_all_licenses_in_long_document(spark):
    [row] = scan_texts(
        spark,
        prose(1, 50_000) + "\n" + "\n".join(wording for _, wording in TEMPLATES * 2),
    )
    assert [finding.license for finding in row.findings] == [
        name for name, _ in TEMPLATES * 2
    ]


def test_custom_templates_require_keyword_and_ties_resolve_to_first(spark):
    custom_templates = [
        ("House", "Only for the kitchen staff"),
        ("Twin", "Only for the kitchen staff"),
    ]
    assert scan_texts(
        spark,
        "Menu. ONLY for the kitchen staff!",
        templates=custom_templates,
        cues="kitchen",
    )[0].licenses == ["House"]
    with pytest.raises(ValueError, match="House"):
        scan_texts(spark, "", templates=custom_templates)


def test_handles_edge_cases_duplicate_rows_and_empty_input(spark):
    notices = [
        (None, "All rights reserved"),
        (99, "All rights reserved"),
        (99, "All rights reserved"),
    ]
    expected = [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    expected += [(row[0], ["LicenseRef-All-Rights-Reserved"]) for row in notices]
    assert_same_rows(
        scan_licenses(create_df(spark, EDGE_CASE_ROWS + notices)).drop("findings"),
        expected,
    )
    assert scan_texts(spark) == []

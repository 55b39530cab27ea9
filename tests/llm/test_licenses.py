"""Tests for license notice detection, checked against a brute-force search."""

from __future__ import annotations

import textwrap

import pytest

from marketlens.llm.license_notices import COMMON_NOTICES, Notice
from marketlens.llm.licenses import required_bands, scan_licenses
from marketlens.llm.queries import license_findings, read_table
from tests.helpers import collect_rows
from tests.llm.samples import collect_by_doc_id, replace_random_words, generate_text


def shingles(text):
    words = text.replace(".", "").split()
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize(("similarity", "band_rows"), [(0.15, 2), (0.3, 3), (0.5, 1)])
def test_required_bands_is_minimal_for_target_miss_rate(similarity, band_rows):
    num_bands = required_bands(similarity, band_rows, 1e-6)
    band_miss_prob = 1 - similarity**band_rows
    assert band_miss_prob**num_bands <= 1e-6 < band_miss_prob ** (num_bands - 1)


def test_each_reformatted_notice_yields_one_match_with_exact_offsets(corpus):
    bodies = [
        textwrap.fill(notice.text.upper(), 40, subsequent_indent=" * ")
        for notice in COMMON_NOTICES
    ]
    texts = [
        f"{generate_text(n, 3 * n + 1)} {body} {generate_text(-n, 70)}"
        for n, body in enumerate(bodies)
    ]
    actual = collect_by_doc_id(scan_licenses(corpus(texts)), "license_matches")
    for index, (text, body, matches) in enumerate(zip(texts, bodies, actual)):
        start = text.index(body)
        end = start + len(body.rstrip(".:"))
        assert matches == [(COMMON_NOTICES[index].license, index, 1.0, start, end)]


def test_edited_notices_match_iff_containment_meets_threshold(corpus):
    # These notices are synthetic.
    notices = [
        Notice(f"L{size}", generate_text(size, size, "bb"))
        for size in (12, 30, 75, 200)
    ]
    texts = [
        f"{generate_text(n, n + 1)} {replace_random_words(notice.text, n % 3 + n * len(notice.text) // 3000, n)} end"
        for notice in notices
        for n in range(40)
    ]
    containments = [
        {
            n.license: len(shingles(n.text) & shingles(text)) / len(shingles(n.text))
            for n in notices
        }
        for text in texts
    ]
    expected = [
        {name: score for name, score in row.items() if score >= 0.8}
        for row in containments
    ]
    actual = collect_by_doc_id(scan_licenses(corpus(texts), notices), "license_matches")
    assert [
        {m.license: m.containment for m in matches} for matches in actual
    ] == expected
    assert 40 < sum(map(bool, expected)) < 140


def test_handles_edge_case_rows_and_column_name_collisions(table):
    schema = "doc_id long, text string, licenses int"
    long_text = f"All rights reserved. {generate_text(0, 150_000)} Released under the MIT License"
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "All rights"),
        (4, "reserved."),
        (None, long_text),
        (None, long_text),
    ]
    actual = collect_rows(
        scan_licenses(table(schema, [(*row, 0) for row in edge_cases])),
        "doc_id licenses",
    )
    two_license_row = (None, ["LicenseRef-All-Rights-Reserved", "MIT"])
    assert actual == [
        (1, []),
        (2, []),
        (3, []),
        (4, []),
        two_license_row,
        two_license_row,
    ]
    assert scan_licenses(table(schema, [])).collect() == []
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(table(schema, []), [Notice("MIT", "MIT License")])


def test_query_finds_all_verbatim_notices(spark, sample_dir):
    texts = collect_by_doc_id(read_table(spark, sample_dir), "text")
    expected = [
        sorted({n.license for n in COMMON_NOTICES if n.text in text}) for text in texts
    ]
    assert (
        any(expected)
        and collect_by_doc_id(license_findings(spark, sample_dir), "licenses")
        == expected
    )

"""Test the license scan against a brute-force comparison of every document with every template."""

from __future__ import annotations

import textwrap
from random import Random

import pytest
import regex

from quayside.llm import queries
from quayside.llm.compliance.license_templates import TEMPLATES, LicenseTemplate
from quayside.llm.compliance.licenses import choose_lsh_params, scan_licenses
from tests.builders import assert_scalable_plan, rows_of
from tests.llm.corpus import documents, replace_random_words, random_prose


def expected_matches(rows, templates=TEMPLATES):
    def get_shingles(text):
        words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
        return set(zip(words, words[1:], words[2:]))

    shingles_by_template = {
        template: get_shingles(template.text) for template in templates
    }
    return rows_of(
        {
            (
                doc_id,
                template.license,
                template.form,
                len(doc_shingles & template_shingles),
            )
            for doc_id, doc_shingles in (
                (doc_id, get_shingles(text)) for doc_id, text in rows
            )
            for template, template_shingles in shingles_by_template.items()
            if 100 * len(doc_shingles & template_shingles)
            >= 80 * len(template_shingles)
        }
    )


def collect_matches(matches_df):
    return rows_of(matches_df, "doc_id", "license", "form", "n_shared")


def test_edge_case_documents(spark, odd_rows):
    rows = [
        (doc_id, text and f"{text} ALL RIGHTS\nreserved") for doc_id, text in odd_rows
    ]
    assert collect_matches(scan_licenses(documents(spark, rows))) == expected_matches(
        rows
    )


def test_edited_licenses_above_and_below_threshold_at_random_offsets(spark):
    rng, texts = Random(0), []
    for template in TEMPLATES * 10:
        normalized = " ".join(template.text.split())
        edited = replace_random_words(
            normalized, rng.randint(0, normalized.count(" ") // 9), rng.random()
        )
        texts.append(
            f"{random_prose(rng.randrange(20), 1)} {edited} {random_prose(rng.randrange(9), 2)}"
        )
    rows = list(enumerate(texts))
    assert collect_matches(scan_licenses(documents(spark, rows))) == expected_matches(
        rows
    )


def test_best_match_identifies_license_in_comment_header(spark):
    rows = [
        (i, textwrap.indent(textwrap.fill(template.text, 30), "# "))
        for i, template in enumerate(TEMPLATES)
    ]
    best_df = scan_licenses(documents(spark, rows)).where("is_best")
    assert rows_of(best_df, "doc_id", "license") == [
        (i, template.license) for i, template in enumerate(TEMPLATES)
    ]


def test_longer_templates_use_fewer_lsh_bands_with_more_rows():
    assert [
        choose_lsh_params(num_shingles, 80, 1e-4) for num_shingles in (1, 5, 100, 1000)
    ] == [(1, 69), (1, 16), (2, 7), (3, 2)]


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("X", "X", "notice", "two words")]
        )


def test_corpus_scan_matches_brute_force_without_python_udfs(
    spark, corpus_dir, corpus_texts
):
    matches_df = queries.license_scan(spark, corpus_dir)
    assert collect_matches(matches_df) == expected_matches(corpus_texts.items()) != []
    assert_scalable_plan(
        matches_df,
        banned=("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop"),
    )

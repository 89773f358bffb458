"""End-to-end pipeline tests on injected defects and on the corpus. All contact details are fictitious."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.storage.scratch import pin, get_checkpoint_folder
from tests.builders import rows_of
from tests.llm.corpus import documents, replace_random_words

*FILTERS, (_, PACK) = corpus_pipeline.STAGES


@pytest.fixture
def clean_texts(corpus_texts, corpus_labels):
    """Return the longest line from each of thirty high-quality documents."""
    longest_lines = {
        max(corpus_texts[doc_id].split("\n"), key=len)
        for doc_id, label in corpus_labels.items()
        if label
    }
    lines_by_prefix = {
        line[:30]: line
        for line in sorted(longest_lines)
        if len(line) > 600 and set(line).isdisjoint("0123456789@")
    }
    return list(lines_by_prefix.values())[::3][:30]


def test_each_stage_removes_only_its_injected_defects(spark, corpus_dir, clean_texts):
    expected = dict(enumerate(clean_texts))
    texts = {doc_id: f"{text}\nOf the footer." for doc_id, text in expected.items()}
    texts[0], expected[0] = f"{expected[0]} z@example.com", f"{expected[0]} <EMAIL>"
    texts |= {
        100: "!! ".join(expected[1].upper().split()),
        101: replace_random_words(expected[2], 1, 0),
        102: texts[3],
    }

    docs, row_counts = (
        documents(spark, texts.items()).withColumn("n_chars", F.length("text")),
        [],
    )
    for _, stage in FILTERS:
        input_docs, docs = docs, pin(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        row_counts.append(docs.count())
    assert row_counts == [len(expected) + extra for extra in (2, 2, 0, 0)]
    assert rows_of(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]
    assert {
        row.doc_id for row in PACK(spark, docs, corpus_dir).collect()
    } == expected.keys()


def test_all_stages_handle_edge_case_documents(spark, corpus_dir, odd_rows):
    docs = pin(
        documents(spark, odd_rows).withColumn("n_chars", F.lit(None).cast("bigint"))
    )
    for _, stage in FILTERS:
        result = stage(spark, docs, corpus_dir)
        assert result.dtypes == docs.dtypes and len(result.collect()) <= len(odd_rows)
    assert PACK(spark, docs, corpus_dir).where("piece = 0").count() == len(odd_rows)


def test_run_keeps_high_quality_documents_and_cleans_up_intermediate_checkpoints(
    spark, corpus_dir, corpus_texts, corpus_labels
):
    PACK(spark, documents(spark, []), corpus_dir)
    checkpoints_before = get_checkpoint_folder(spark).entries()
    kept_ids = {row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()}
    assert get_checkpoint_folder(spark).entries() == checkpoints_before + 1

    good_ids, bad_ids = (
        {doc_id for doc_id, label in corpus_labels.items() if label == target_label}
        for target_label in (1, 0)
    )
    assert len(kept_ids & good_ids) >= 0.8 * len(good_ids) and len(
        kept_ids & bad_ids
    ) <= 0.05 * len(bad_ids)
    assert len({corpus_texts[doc_id] for doc_id in kept_ids}) == len(kept_ids)

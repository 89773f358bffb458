"""Corpus-level queries that run each operator with its standard settings and return one summary row per item.

A corpus is a directory containing the Parquet tables ``documents``, ``labels`` and ``embeddings``. Large
outputs are summarized as lengths and digests, so two runs can be compared without storing the full results.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.compliance.licenses import scan_licenses
from quayside.llm.compliance.pii import detect_pii
from quayside.llm.dedup.lines import FrequentLineIndex
from quayside.llm.dedup.near_duplicates import near_duplicate_groups
from quayside.llm.dedup.passages import remove_repeated_passages
from quayside.llm.dedup.similarity import JaccardSimilarity
from quayside.llm.quality.classifier import MIN_SCORE, QualityClassifier
from quayside.llm.quality.rules import apply_quality_rules
from quayside.llm.search.top_k import BitSlicedIndex
from quayside.llm.tokens import bpe
from quayside.llm.tokens.packing import pack_documents
from quayside.llm.tokens.pieces import WordTokenizer
from quayside.llm.tokens.vocabulary import Vocabulary

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"

_COUNTED_KINDS = ("email", "ip", "card", "phone")

# Hold out 20% of the documents from training so they can be used to evaluate the classifier.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    vocabulary = Vocabulary.read(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    return bpe.round_trip(table(spark, corpus_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the license texts and notices found in each document, with their match coverage."""
    return scan_licenses(table(spark, corpus_dir, "documents"))


def pii_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the ``certain`` spans, and all spans as ``kind:start:end``."""
    spans_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    count_exprs = (
        f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in _COUNTED_KINDS
    )
    digest_expr = f"sha2({spans_template.format('certain')}, 256) AS base_sha256"
    return (
        detect_pii(table(spark, corpus_dir, "documents"))
        .selectExpr("*", "filter(spans, span -> span.certain) AS certain")
        .selectExpr(
            "doc_id",
            *count_exprs,
            digest_expr,
            f"{spans_template.format('spans')} AS spans",
        )
    )


def best_fit_packing(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each piece."""
    tokenizer = WordTokenizer.read(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return pack_documents(
        table(spark, corpus_dir, "documents"), tokenizer, with_ids=False
    )


def suffix_array_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document, returning removal counts and a digest of the rest."""
    return remove_repeated_passages(
        table(spark, corpus_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near duplicates at 85% Jaccard similarity of five-word shingles and flag the document kept per group."""
    return near_duplicate_groups(
        table(spark, corpus_dir, "documents"), JaccardSimilarity(percent=85)
    )


def quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's main counts and the quality decision, with rules weighted by vote-estimated accuracy."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = apply_quality_rules(table(spark, corpus_dir, "documents"))
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "probability", "objections"
    )


def quality_classifier(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out of training."""
    score = train_quality_classifier(spark, corpus_dir).score(spark).alias("score")
    scored_df = table(spark, corpus_dir, "documents").select(
        "doc_id", F.expr(HOLDOUT_CONDITION).alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, returning line counts and a digest of the remaining text."""
    docs = table(spark, corpus_dir, "documents")
    deduplicated_df = FrequentLineIndex.of(docs, min_docs=10).report(docs)
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_top_k(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is a multiple of 100."""
    vectors = table(spark, corpus_dir, "embeddings")
    return BitSlicedIndex.of(vectors, scale=1024).search(
        vectors.where("vec_id % 100 = 0"), k=10
    )


def train_quality_classifier(spark: SparkSession, corpus_dir: str) -> QualityClassifier:
    """Train a classifier on the corpus's ``quality`` labels, excluding the holdout set."""
    labels = (
        table(spark, corpus_dir, "labels")
        .where(f"NOT ({HOLDOUT_CONDITION})")
        .selectExpr("doc_id", "quality AS label")
    )
    return QualityClassifier.fit(table(spark, corpus_dir, "documents"), labels)


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``name`` in ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)

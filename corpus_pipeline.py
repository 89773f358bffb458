"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full
output of the previous stage. All stages except the last preserve their input columns and keep ``n_chars``
in sync with the text. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.compliance.pii import redact_pii
from quayside.llm.dedup.lines import FrequentLineIndex
from quayside.llm.dedup.near_duplicates import drop_near_duplicates
from quayside.llm.dedup.similarity import JaccardSimilarity
from quayside.llm.execution import working_tables
from quayside.llm.queries import (
    WORD_TOKENIZER,
    table,
    resolve_tokenizer_path,
    train_quality_classifier,
)
from quayside.llm.tokens.packing import pack_documents
from quayside.llm.tokens.pieces import WordTokenizer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels.

    Rows are scored independently, and null text is treated as empty.
    """
    return train_quality_classifier(spark, sf_dir).accepted(docs)


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more rows. All rows are kept, even if their text ends up empty or is null."""
    return _recompute_n_chars(FrequentLineIndex.of(docs, min_docs=10).strip(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group.

    Rows with no words or a null ID are always kept.
    """
    return drop_near_duplicates(docs, JaccardSimilarity(percent=80, shingle_words=5))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``. All rows are kept, and null text stays null."""
    return _recompute_n_chars(redact_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token IDs and positions in 2,048-token sequences.

    Null text is treated as empty.
    """
    return pack_documents(
        docs, WordTokenizer.read(resolve_tokenizer_path(WORD_TOKENIZER)), capacity=2048
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_frequent_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet for the next stage to read."""
    docs = table(spark, sf_dir, "documents")
    with working_tables(spark) as materialize_result:
        for _, stage in STAGES[:-1]:
            with working_tables(spark) as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return materialize_result(last_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )

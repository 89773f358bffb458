"""Detect and redact PII using Spark SQL functions only, without a shuffle.

Generators produce candidate spans, which may overlap. Candidates that pass a validation rule, such as
well-formed email addresses and card numbers with a valid Luhn checksum, are always accepted. The rest are
scored by boosted trees and filtered with a calibrated threshold for each PII kind.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.sql_text import quoted_list
from quayside.llm.compliance.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from quayside.llm.compliance.pii_candidates import FEATURES, PII_KINDS, with_candidates
from quayside.llm.compliance.pii_examples import generate_synthetic_examples
from quayside.llm.documents import select_texts
from quayside.llm.expressions import (
    fixed_width_substring_sql,
    to_fixed_width_sql,
    let,
    create_literal_table,
    prefix_scan_sql,
)

MAX_CANDIDATES = 50_000

_NUM_SYNTHETIC_EXAMPLES = 6_000

# Decision thresholds to search. Ties are broken by list order.
_THRESHOLDS = np.array([0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8])


@dataclass(frozen=True)
class PiiModel:
    """A PII classifier: boosted trees, Platt scaling coefficients and a probability threshold per kind."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, max_candidates: int = MAX_CANDIDATES) -> PiiModel:
        """Train the classifier on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

        At most ``max_candidates`` candidates are sampled by hash. The trees are trained on candidates from two
        thirds of the texts. The rest are held out to calibrate scores and tune each kind's threshold to minimize errors.
        """
        labeled_df = (
            with_candidates(
                examples.select(F.coalesce("text", F.lit("")).alias("text"), "spans")
            )
            .selectExpr("xxhash64(text) AS draw", "spans", "inline_outer(candidates)")
            .where("features IS NOT NULL")
            .selectExpr(
                "*",
                "exists(spans, span -> (span.kind, span.start, span.end) = (kind, start, end)) AS label",
            )
        )
        rows = (
            labeled_df.drop("spans")
            .orderBy("draw", "start", "end", "kind")
            .limit(max_candidates)
            .collect()
        )
        features = np.array([row.features for row in rows]).reshape(-1, len(FEATURES))
        labels = np.array([bool(row.label) for row in rows], bool)
        kinds = np.array([row.kind for row in rows], str)
        is_holdout = np.array([row.draw % 3 == 0 for row in rows], bool)

        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
        margins = trees.margins(features)
        slope, intercept = fit_platt_scaling(margins[is_holdout], labels[is_holdout])
        is_misclassified = (
            sigmoid(slope * margins + intercept)[:, None] >= _THRESHOLDS
        ) != labels[:, None]
        thresholds = {
            kind: _THRESHOLDS[
                is_misclassified[is_holdout & (kinds == kind)].sum(axis=0).argmin()
            ].item()
            for kind in PII_KINDS
        }
        return cls(trees, (slope, intercept), thresholds)

    @staticmethod
    @lru_cache(maxsize=1)
    def of_made_up_examples(spark: SparkSession) -> PiiModel:
        schema = (
            "text: string, spans: array<struct<kind: string, start: int, end: int>>"
        )
        return PiiModel.fit(
            create_literal_table(
                spark, generate_synthetic_examples(_NUM_SYNTHETIC_EXAMPLES), schema
            )
        )

    def probability_sql(self, features: str) -> str:
        slope, intercept = self.calibration
        return let(
            f"1 / (1 + exp(-({intercept!r}D + {slope!r}D * ({self.trees.sql('x')}))))",
            x=features,
        )

    def threshold_sql(self, kind: str) -> str:
        return f"map({', '.join(f'{name!r}, {threshold!r}D' for name, threshold in self.thresholds.items())})[{kind}]"


def detect_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in each document, sorted by start and then in ``PII_KINDS`` order.

    Each span has ``kind``, ``start`` and ``end`` (in code points), ``probability`` and a ``certain`` flag.
    Spans may overlap, but an uncertain span is never contained in another span. Each input row produces one
    output row regardless of its id; null or empty text has no spans. Other columns are ignored. The default
    model is trained on synthetic examples.
    """
    span_sql = "struct(span.kind, span.start, span.end, span.probability, span.certain)"
    sorted_spans_sql = f"sort_array(transform(spans, span -> struct(span.start, span.rank, {span_sql} AS span))).span"
    return _with_spans(select_texts(docs), model).selectExpr(
        "doc_id", f"{sorted_spans_sql} AS spans"
    )


def redact_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Replace each PII span with a placeholder such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder with the first span's kind. Null text stays null.
    """
    spans_df = _with_spans(
        docs.selectExpr("struct(*) AS row", "coalesce(string(text), '') AS text"), model
    )
    gap_and_placeholder_sql = f"{fixed_width_substring_sql('wide', 'reach[place]', 'span.start')} || '<' || upper(span.kind) || '>'"
    segments_sql = f"transform(found, (span, place) -> if(span.start < reach[place], '', {gap_and_placeholder_sql}))"
    tail_sql = fixed_width_substring_sql(
        "wide", "reach[size(found)]", "length(wide) div 4"
    )
    redacted_sql = let(
        f"array_join({segments_sql}, '') || {tail_sql}",
        wide=to_fixed_width_sql("text"),
        reach=_running_max_end_sql("found"),
    )
    redacted_text = F.expr(
        let(f"if(size(found) = 0, row.text, {redacted_sql})", found="spans")
    )
    return spans_df.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _with_spans(df: DataFrame, model: PiiModel | None) -> DataFrame:
    """Add a ``spans`` column of accepted candidates, sorted by start and then by descending length."""
    model = model or PiiModel.of_made_up_examples(df.sparkSession)
    probability_sql = (
        f"if(span.features IS NULL, 1D, {model.probability_sql('span.features')})"
    )
    scored_span_sql = let(
        "struct(span.start, -span.end AS longest_first, span.features IS NOT NULL AS certain_first,"
        f" -chance AS likeliest_first, array_position(array({quoted_list(PII_KINDS)}), span.kind) AS rank,"
        " span.kind, span.end, chance AS probability, span.features IS NULL AS certain)",
        chance=probability_sql,
    )
    meets_threshold_sql = f"span.probability >= {model.threshold_sql('span.kind')}"
    accepted_spans = F.expr(
        f"sort_array(filter(transform(candidates, span -> {scored_span_sql}), span -> {meets_threshold_sql}))"
    )
    keep_span_sql = "(span, place) -> span.certain OR span.end > reach[place]"
    pruned_spans = F.expr(
        let(
            f"filter(found, {keep_span_sql})",
            found="spans",
            reach=_running_max_end_sql("found"),
        )
    )
    return (
        with_candidates(df)
        .withColumn("spans", accepted_spans)
        .withColumn("spans", pruned_spans)
    )


def _running_max_end_sql(spans: str) -> str:
    """Return SQL for the running maximum of ``end`` before each span, followed by the overall maximum."""
    return prefix_scan_sql(f"{spans}.end", "greatest({}, {})")

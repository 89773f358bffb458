"""Quality filtering by weak supervision.

Each rule is a labelling function that votes good, votes bad or abstains. A label model estimates each rule's
accuracy on the corpus from the agreement between votes, and documents are filtered by posterior probability.
A good document that fails one unreliable rule is therefore kept, which it would not be if every rule had to pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.quality.label_model import ABSTAIN, BAD, GOOD, LabelModel
from quayside.llm.quality.statistics import compute_text_statistics
from quayside.storage.scratch import pin

# Fitting collects one count per combination of votes, so the number of rules must stay small.
MAX_RULES = 12

# Documents that are too short or too repetitive are rejected regardless of the votes.
_HARD_FAIL_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Rule:
    """SQL conditions on the columns of ``compute_text_statistics``. The rule abstains when neither holds."""

    name: str
    bad_if: str
    good_if: str

    @property
    def vote(self) -> Column:
        return F.expr(
            f"CASE WHEN {self.bad_if} THEN {BAD} WHEN {self.good_if} THEN {GOOD} ELSE {ABSTAIN} END"
        )


RULES = (
    Rule("length", "n_words < 20", "n_words >= 50"),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars < 8 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule(
        "punctuation",
        "n_punctuation > 0.12 * word_chars",
        "n_punctuation < 0.07 * word_chars",
    ),
    Rule("capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.15 * n_letters"),
    Rule(
        "letter_words",
        "n_letter_words < 0.8 * n_words",
        "n_letter_words > 0.95 * n_words",
    ),
    Rule(
        "function_words",
        "n_words >= 20 AND n_short_words < 0.05 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    Rule("echoes", "n_echo_words > 0.2 * n_words", "n_echo_words < 0.05 * n_words"),
    Rule(
        "repeated_words",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines > 2 AND n_dup_lines = 0",
    ),
    Rule(
        "closed_lines",
        "n_closed_lines < 0.12 * n_lines",
        "n_closed_lines > 0.8 * n_lines",
    ),
)


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the text statistics plus ``base_failed``, the ``probability`` of being good, ``objections`` and ``kept``.

    ``base_failed`` is true for texts with fewer than 10 words (including null and empty ones) or with over 20% of
    their words in repeated 5-grams. ``objections`` lists the rules that voted bad. Every row contributes to the
    fit and is scored, regardless of its id. Other input columns are ignored.
    """
    stats_df = pin(compute_text_statistics(docs))
    model = fit_label_model(stats_df, rules)
    log_odds = F.lit(model.prior_odds)
    for rule, good_weight, bad_weight in zip(
        rules, model.weights(GOOD).tolist(), model.weights(BAD).tolist()
    ):
        log_odds += (
            F.when(rule.vote == GOOD, good_weight)
            .when(rule.vote == BAD, bad_weight)
            .otherwise(0.0)
        )
    scored_df = stats_df.withColumns(
        {
            "base_failed": F.expr(_HARD_FAIL_CONDITION),
            "probability": 1 / (1 + F.exp(-log_odds)),
            "objections": F.concat_ws(
                ",", *(F.when(rule.vote == BAD, rule.name) for rule in rules)
            ),
        }
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= min_probability)
    )


def fit_label_model(stats_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the accuracy of each rule from the votes on all rows of ``stats_df``."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    vote_counts_df = stats_df.groupBy(
        *(rule.vote.alias(f"vote_{i}") for i, rule in enumerate(rules))
    ).count()
    vote_counts = np.array(sorted(vote_counts_df.collect()), np.int64).reshape(
        -1, len(rules) + 1
    )
    return LabelModel.fit(vote_counts[:, :-1], vote_counts[:, -1])

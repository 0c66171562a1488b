"""Quality filtering with weak supervision: heuristic rules vote or abstain, so no labels are needed.

Expectation-maximisation estimates each rule's vote distribution on good and bad documents (Dawid and Skene, 1979).
Documents are filtered on their posterior probability of being good, so one noisy negative vote doesn't drop them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from flowprep.functions.vectors import double_array_literal
from flowprep.llm.frames import filter_by_scorer, logistic
from flowprep.llm.statistics import with_statistics

AGAINST, ABSTAIN, FOR = range(3)

# Hard filters: the minimum word count and the maximum percentage of words in repeated n-grams.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Distinct vote patterns are collected to the driver, and there can be up to 3 ** MAX_RULES of them.
MAX_RULES = 13

# Floor on each rule's rate of negative votes on good documents, which caps the weight of a single negative vote.
MIN_FALSE_POSITIVE_RATE = 0.01

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rule:
    """Labelling function: votes FOR if the statistic is in ``usual``, AGAINST outside ``tolerable``, else ABSTAIN."""

    statistic: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = col(self.statistic)
        return (
            when(value.between(*self.usual), FOR)
            .when(value.between(*self.tolerable), ABSTAIN)
            .otherwise(AGAINST)
        )


RULES = (
    Rule("word_length", usual=(3.5, 8), tolerable=(3, 10)),
    Rule("symbols_per_word", usual=(0, 0.05), tolerable=(0, 0.1)),
    Rule("doubled_marks_per_word", usual=(0, 0.05), tolerable=(0, 0.2)),
    Rule("letter_share", usual=(0.8, 1), tolerable=(0.7, 1)),
    Rule("capital_share", usual=(0, 0.2), tolerable=(0, 0.4)),
    Rule("letter_word_share", usual=(0.9, 1), tolerable=(0.8, 1)),
    Rule("plain_word_share", usual=(0.85, 1), tolerable=(0.75, 1)),
    Rule("short_word_share", usual=(0.15, 0.7), tolerable=(0.1, 0.9)),
    Rule("repeat_word_share", usual=(0, 0.1), tolerable=(0, 0.25)),
    Rule("stutter_share", usual=(0, 0.1), tolerable=(0, 0.2)),
    Rule("word_variety", usual=(3, math.inf), tolerable=(2, math.inf)),
    Rule("dup_line_share", usual=(0, 0.1), tolerable=(0, 0.3)),
    Rule("finished_line_share", usual=(0.5, 1), tolerable=(0.12, 1)),
)


@dataclass(frozen=True)
class LabelModel:
    """Holds the prior ``good_share`` and the vote probabilities ``habits[class, rule, vote]`` (0 = bad, 1 = good)."""

    rules: tuple[Rule, ...]
    good_share: float
    habits: np.ndarray

    @classmethod
    def fit(cls, stats_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
        """Fit on the output of ``with_statistics``, including duplicate rows. Vote patterns are counted in Spark.

        Documents with fewer than ``MIN_WORDS`` words are excluded because their ratios are unreliable.
        """
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"Give 1 to {MAX_RULES} rules")
        vote_pattern = sum(rule.vote() * 3**i for i, rule in enumerate(rules))
        counts = (
            stats_df.where(col("n_words") >= MIN_WORDS)
            .groupBy(vote_pattern.alias("votes"))
            .count()
        )
        counts = counts.toArrow().sort_by("votes")
        votes = (
            counts["votes"].to_numpy()[:, None]
            // 3 ** np.arange(len(rules), dtype=np.int32)
            % 3
        )
        return cls(
            tuple(rules), *expectation_maximisation(votes, counts["count"].to_numpy())
        )

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions, keyed by statistic name."""
        bad, good = (
            self.habits
            * np.array([1 - self.good_share, self.good_share])[:, None, None]
        )
        correct = good[:, FOR] + bad[:, AGAINST]
        incorrect = good[:, AGAINST] + bad[:, FOR]
        return {
            rule.statistic: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }

    def assess(self, stats_df: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add ``n_objections``, the posterior ``p_good``, ``base_failed`` and ``kept`` to ``with_statistics`` output.

        Documents that fail a hard filter, including null and empty ones, are never kept. The threshold is inclusive.
        """
        votes = [rule.vote() for rule in self.rules]
        n_against = sum((vote == AGAINST).cast("int") for vote in votes)
        log_ratios = np.log(self.habits[1] / self.habits[0])
        prior_logit = math.log(self.good_share / (1 - self.good_share))
        logit = prior_logit + sum(
            double_array_literal(weights)[vote]
            for weights, vote in zip(log_ratios, votes)
        )
        n_words = col("n_words")
        base_failed = (n_words < MIN_WORDS) | (
            100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
        )
        scored_df = stats_df.withColumns(
            {"n_objections": n_against, "base_failed": base_failed}
        )
        scored_df = scored_df.withColumn(
            "p_good", when(col("n_objections") > 0, logistic(logit)).otherwise(1.0)
        )
        return scored_df.withColumn(
            "kept", ~col("base_failed") & (col("p_good") >= min_probability)
        )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Fit a label model and return the rows that pass it, unchanged. Texts are scanned twice and never shuffled."""
    model = LabelModel.fit(with_statistics(docs, text), rules)
    return filter_by_scorer(docs, lambda df: model.assess(with_statistics(df)), text)


def expectation_maximisation(
    votes: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate the good-class prior and the per-class vote probabilities from vote patterns and their counts.

    Documents with no negative votes are fixed as good. This anchors the two latent classes, which on a clean corpus
    would otherwise converge to an unrelated split, such as by length or language.
    """
    n_against = (votes == AGAINST).sum(axis=1)
    p_good = 0.5**n_against
    for _ in range(_MAX_ITERATIONS):
        soft_counts = np.array([1 - p_good, p_good]) * weights
        prior = (soft_counts[1].sum() + 1) / (weights.sum() + 2)
        probs = (
            np.array(
                [
                    [np.bincount(rule_votes, w, 3) for rule_votes in votes.T]
                    for w in soft_counts
                ]
            )
            + 1.0
        )
        probs[1, :, AGAINST] = np.maximum(
            probs[1, :, AGAINST], MIN_FALSE_POSITIVE_RATE * probs[1].sum(axis=1)
        )
        probs /= probs.sum(axis=2, keepdims=True)
        log_ratio = sum(
            ratios[rule_votes]
            for ratios, rule_votes in zip(np.log(probs[1] / probs[0]), votes.T)
        )
        posterior = np.where(
            n_against > 0, prior / (prior + (1 - prior) * np.exp(-log_ratio)), 1.0
        )
        if np.abs(posterior - p_good).max(initial=0) < _TOLERANCE:
            break
        p_good = posterior
    return float(prior), probs

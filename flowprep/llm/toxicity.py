"""Toxicity scoring with a classifier chain (Read et al., 2011).

Each category has a sparse logistic regression over a text's words and the probabilities of the preceding categories.
Training uses out-of-fold probabilities, so the weights on earlier classifiers reflect their accuracy on unseen texts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    arrays_overlap,
    col,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from flowprep.functions.names import quoted
from flowprep.functions.vectors import double_array_literal
from flowprep.llm.arrays import flatten_lists, parent_indices
from flowprep.llm.frames import (
    bind,
    sample_labelled_texts,
    logistic,
    materialize,
    with_scorer_columns,
)
from flowprep.llm.linear import SparseMatrix, fit_logistic, sigmoid
from flowprep.llm.texts import sanitize_text
from flowprep.sources.folders import Folder

# Keywords used to assign categories to texts that are already labelled toxic.
SEED_WORDS = {
    "insult": "clown dumb fool idiot imbecile jerk loser moron stupid",
    "contempt": "disgusting filth garbage pathetic scum subhuman trash vermin worthless",
    "threat": "hurt kill murder punch shoot stab strangle",
}

# A word's prefix of this length is also used as a feature, so that weights generalise to its inflected forms.
STEM_LENGTH = 5

_MODEL_FILE = "chain.json"

Numbers = TypeVar("Numbers", Column, np.ndarray)


class CategoryClassifier(NamedTuple):
    """The model for one category, with a weight for each vocabulary word and each preceding category."""

    category: str
    intercept: float
    word_weights: np.ndarray
    earlier_weights: np.ndarray


@dataclass(frozen=True)
class ClassifierChain:
    """The classifiers in chain order, and the vocabulary of words with a non-zero weight in any of them."""

    vocabulary: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``p_<category>`` column for each category, using built-in Spark functions and no shuffle.

        Features are binary word-presence indicators, so a long benign text doesn't dilute an insult. Null or empty
        text is scored like text with no vocabulary words.
        """
        output_cols = [f"p_{link.category}" for link in self.links]

        def predict_probability(link: CategoryClassifier) -> Column:
            weights = double_array_literal(link.word_weights).cast("array<double>")
            margin = aggregate(
                "cues",
                lit(link.intercept),
                lambda acc, word_index: acc + weights[word_index],
            )
            chain_terms = (
                col(quoted(name)) * weight
                for name, weight in zip(output_cols, link.earlier_weights.tolist())
            )
            return logistic(sum(chain_terms, margin))

        def score(df: DataFrame) -> DataFrame:
            # Use a generator, because Spark doesn't inline its result into downstream expressions.
            word_indices = explode_outer(array(_lookup_word_indices(self.vocabulary)))
            scored_df = df.withColumn("words", _extract_words("text")).withColumn(
                "cues", word_indices
            )
            for name, link in zip(output_cols, self.links):
                scored_df = scored_df.withColumn(name, predict_probability(link))
            return scored_df

        return with_scorer_columns(docs, score, output_cols, text)

    def save(self, folder: Folder) -> None:
        links = [[np.asarray(value).tolist() for value in link] for link in self.links]
        folder.write_json(_MODEL_FILE, {"vocabulary": self.vocabulary, "links": links})

    @classmethod
    def load(cls, folder: Folder) -> ClassifierChain:
        saved = folder.read_json(_MODEL_FILE)
        links = (
            CategoryClassifier(name, intercept, *map(np.array, weights))
            for name, intercept, *weights in saved["links"]
        )
        return cls(tuple(saved["vocabulary"]), tuple(links))


@dataclass(frozen=True)
class ChainLearner:
    """Fits a chain on up to ``max_examples`` hash-sampled labelled texts, using the ``max_words`` most predictive words.

    A word needs an odds ratio of at least ``min_odds_ratio`` for some category, which excludes the common words that
    would dominate the sample. A classifier uses a word only if, in its own training folds, the word co-occurs with
    the category at least ``min_association`` standard deviations more often than expected by chance.
    """

    max_examples: int = 30_000
    max_words: int = 3_000
    min_odds_ratio: float = 3.0
    n_folds: int = 4
    min_association: float = 3.0
    l1: float = 0.3
    l2: float = 0.01

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        key: str = "doc_id",
        text: str = "text",
    ) -> ClassifierChain:
        """Fit a chain on the binary (0 or 1) ``categories`` columns of ``labels``, in the given order.

        Label rows containing a null are skipped, and duplicates count once. A category that lacks positive or negative
        examples predicts its smoothed positive rate as a constant, which is below 0.5 if there are no examples at all.
        """
        sample = sample_labelled_texts(
            docs, labels, categories, self.max_examples, key, text
        )
        return self._fit_sample(_with_words(sample), categories)

    def fit_seeded(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        seed_words: Mapping[str, str] = SEED_WORDS,
        key: str = "doc_id",
        text: str = "text",
    ) -> ClassifierChain:
        """Like ``fit``, but for a single binary toxicity label, which is predicted last in the chain.

        A toxic example is assigned to every category for which it contains a seed word. Seed words are not used at
        prediction time.
        """
        sample = _with_words(
            sample_labelled_texts(docs, labels, [label], self.max_examples, key, text)
        )
        is_toxic = col("targets")[0]
        weak_labels = (
            is_toxic * arrays_overlap("words", lit(seeds.split())).cast("int")
            for seeds in seed_words.values()
        )
        return self._fit_sample(
            sample.withColumn("targets", array(*weak_labels, is_toxic)),
            [*seed_words, label],
        )

    def _fit_sample(
        self, sample: DataFrame, categories: Sequence[str]
    ) -> ClassifierChain:
        sample = materialize(sample, "toxicity-sample")
        # The sample can only exceed max_examples if different texts share a key.
        sample = sample.where(col("ticket") * sample.count() < self.max_examples)
        vocabulary = self._telling_words(sample, len(categories))
        examples = sample.select(
            "ticket", "targets", _lookup_word_indices(vocabulary).alias("cues")
        ).toArrow()
        examples = examples.sort_by("ticket")
        word_indices, offsets = flatten_lists(examples["cues"].combine_chunks())
        word_matrix = SparseMatrix(
            parent_indices(np.diff(offsets)),
            word_indices,
            np.ones(len(word_indices)),
            len(examples),
            len(vocabulary),
        )
        targets = flatten_lists(examples["targets"].combine_chunks())[0].reshape(
            -1, len(categories)
        )

        links, _ = self.fit_links(word_matrix, dict(zip(categories, targets.T)))
        used_mask = np.any([link.word_weights for link in links], axis=0)
        links = tuple(
            link._replace(word_weights=link.word_weights[used_mask]) for link in links
        )
        return ClassifierChain(
            tuple(word for word, is_used in zip(vocabulary, used_mask) if is_used),
            links,
        )

    def fit_links(
        self, word_matrix: SparseMatrix, targets: Mapping[str, np.ndarray]
    ) -> tuple[list[CategoryClassifier], list[np.ndarray]]:
        """Fit the classifiers on a document-term matrix and return them with their out-of-fold probabilities."""
        folds = np.arange(word_matrix.n_rows) % self.n_folds
        features, links, out_of_fold = word_matrix, [], []
        for category, target in targets.items():
            intercept, weights = self._fit_link(features, target, word_matrix.n_columns)
            links.append(
                CategoryClassifier(
                    category,
                    intercept,
                    weights[: word_matrix.n_columns],
                    weights[word_matrix.n_columns :],
                )
            )
            probabilities = np.zeros(word_matrix.n_rows)
            for fold in range(self.n_folds):
                held_out = folds == fold
                intercept, weights = self._fit_link(
                    features.where(~held_out), target[~held_out], word_matrix.n_columns
                )
                probabilities[held_out] = sigmoid(
                    intercept + features.where(held_out).times(weights)
                )
            out_of_fold.append(probabilities)
            features = features.with_column(probabilities)
        return links, out_of_fold

    def _telling_words(self, sample: DataFrame, n_categories: int) -> list[str]:
        """Select the words most strongly associated with any category, aggregating the whole sample in Spark."""
        agg_exprs = [
            count("*").alias("n"),
            *(F.sum(col("targets")[c]).alias(f"n{c}") for c in range(n_categories)),
        ]
        n_examples, *positive_counts = sample.agg(*agg_exprs).first()
        if not n_examples:
            return []
        word_counts = (
            sample.select(explode("words").alias("word"), "targets")
            .groupBy("word")
            .agg(*agg_exprs)
        )

        def score_association(n_positive: Column, base_rate: float) -> Column:
            meets_odds_ratio = n_positive * (
                1 - base_rate
            ) >= self.min_odds_ratio * base_rate * (col("n") - n_positive)
            return when(
                meets_odds_ratio, _association_z_score(n_positive, col("n"), base_rate)
            )

        z_scores = (
            score_association(col(f"n{c}"), n / n_examples)
            for c, n in enumerate(positive_counts)
        )
        word_scores = word_counts.where("n > 1").select(
            "word", array_max(array(*z_scores)).alias("leaning")
        )
        top_words = (
            word_scores.where("leaning > 0")
            .orderBy(desc("leaning"), "word")
            .limit(self.max_words)
        )
        return sorted(row.word for row in top_words.collect())

    def _fit_link(
        self, features: SparseMatrix, target: np.ndarray, n_words: int
    ) -> tuple[float, np.ndarray]:
        if not 0 < target.sum() < len(target):
            return math.log(
                (target.sum() + 0.5) / (len(target) - target.sum() + 1)
            ), np.zeros(features.n_columns)
        z_scores = _association_z_score(
            features.column_sums(target),
            features.column_sums(np.ones(len(target))),
            target.mean(),
        )
        feature_mask = (z_scores >= self.min_association) | (
            np.arange(features.n_columns) >= n_words
        )
        return fit_logistic(features.only(feature_mask), target, self.l1, self.l2)


def _extract_words(text: str) -> Column:
    """Extract the lowercased words (runs of letters), followed by their stems."""
    words = regexp_extract_all(lower(sanitize_text(text)), lit(r"[\p{L}\p{M}]++"), 0)
    return bind(
        words,
        lambda tokens: concat(
            tokens, transform(tokens, lambda word: word.substr(1, STEM_LENGTH))
        ),
    )


def _lookup_word_indices(vocabulary: Sequence[str]) -> Column:
    """Return the sorted, distinct indices of in-vocabulary ``words``. Words are all letters, so need no SQL escaping."""
    word_literals = ", ".join(f"'{word}'" for word in vocabulary or [""])
    known_words_sql = (
        f"array_distinct(filter(words, word -> word IN ({word_literals})))"
    )
    return expr(
        f"sort_array(transform({known_words_sql}, word -> int(array_position(array({word_literals}), word)) - 1))"
    )


def _with_words(sample: DataFrame) -> DataFrame:
    return sample.select(
        "ticket", "targets", array_distinct(_extract_words("text")).alias("words")
    )


def _association_z_score(
    n_positive: Numbers, n_texts: Numbers, base_rate: float
) -> Numbers:
    """Return the z-score of the positive count among texts containing a word, relative to ``base_rate``."""
    return (n_positive - n_texts * base_rate) / (
        n_texts * base_rate * (1 - base_rate) + 0.1
    ) ** 0.5

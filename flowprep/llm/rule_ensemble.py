"""Interpretable quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Each path in a random forest of shallow trees over text statistics is a candidate rule. Lasso logistic regression
selects and weights a few of them, and the model is compiled into a single column expression.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, count_if, expr, lit, when

from flowprep.llm.frames import (
    sample_labelled_texts,
    logistic,
    materialize,
    with_scorer_columns,
)
from flowprep.llm.statistics import RATIOS, with_statistics
from flowprep.runtime import checkpoint_dataframe, prepare_job_folder
from flowprep.sources.folders import Folder

STATISTICS = ("n_words", *RATIOS)

_MODEL_FILE = "rules.json"

# Use a fixed partition count for the sample, because the forest's random sampling depends on the partitioning.
_SAMPLE_PARTITIONS = 4


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``above`` is true, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        """Return the condition as a SQL predicate."""
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


Conjunction = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as ``intercept`` plus the weights of the rules that a text matches."""

    intercept: float
    weights: dict[Conjunction, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the ``with_statistics`` columns."""
        terms = (
            when(expr(_rule_to_sql(rule)), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return logistic(_balanced_sum([lit(self.intercept), *terms]))

    def predict(
        self, docs: DataFrame, threshold: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0) without a shuffle.

        Only the text column is used. Null and empty texts are scored normally, with all statistics equal to zero.
        """

        def add_predictions(df: DataFrame) -> DataFrame:
            scored_df = with_statistics(df).withColumn("score", self.probability())
            return scored_df.withColumn(
                "predicted", (col("score") >= threshold).cast("int")
            )

        return with_scorer_columns(docs, add_predictions, ["score", "predicted"], text)

    def describe(self) -> list[str]:
        """Return one line per rule, sorted by descending absolute weight."""
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [
            f"{weight:+.3f} if {_rule_to_sql(rule)}" for rule, weight in sorted_rules
        ]

    def save(self, folder: Folder) -> None:
        folder.write_json(
            _MODEL_FILE,
            {"intercept": self.intercept, "rules": list(self.weights.items())},
        )

    @classmethod
    def load(cls, folder: Folder) -> RuleEnsemble:
        data = folder.read_json(_MODEL_FILE)
        return cls(
            data["intercept"],
            {
                tuple(map(Condition._make, rule)): weight
                for rule, weight in data["rules"]
            },
        )


@dataclass(frozen=True)
class RuleLearner:
    """Fits an ensemble on up to ``max_examples`` hash-sampled labelled texts. A larger ``l1`` selects fewer rules."""

    max_examples: int = 50_000
    n_trees: int = 20
    max_depth: int = 3
    l1: float = 0.001
    seed: int = 42

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        key: str = "doc_id",
        text: str = "text",
    ) -> RuleEnsemble:
        """Fit on binary ``labels`` joined to ``docs`` by ``key``. Null labels are skipped and duplicates count once.

        If either class has no examples, the model has no rules and always predicts the smoothed positive rate.
        """
        sample = with_statistics(
            sample_labelled_texts(docs, labels, [label], self.max_examples, key, text)
        )
        sample = sample.select(
            "ticket", col("targets")[0].cast("double").alias("label"), *STATISTICS
        )
        sample = checkpoint_dataframe(
            sample.orderBy("ticket")
            .limit(self.max_examples)
            .repartition(_SAMPLE_PARTITIONS)
        )
        n_bad, n_good = sample.agg(
            *(count_if(col("label") == value) for value in (0, 1))
        ).first()
        rules = self._candidates(sample) if n_bad and n_good else []
        if not rules:
            return RuleEnsemble(math.log((n_good + 1) / (n_bad + 1)), {})

        # Aggregate examples with the same rule matches and label into one weighted row.
        matches = expr(f"array({', '.join(map(_rule_to_sql, rules))})").cast(
            "array<double>"
        )
        counts = (
            sample.groupBy(matches.alias("met"), "label")
            .count()
            .orderBy("met", "label")
            .limit(self.max_examples)
        )
        lasso = LogisticRegression(
            regParam=self.l1,
            elasticNetParam=1.0,
            standardization=False,
            weightCol="count",
        )
        model = lasso.fit(
            materialize(
                counts.withColumn("features", array_to_vector("met")), "rule-patterns"
            )
        )
        weights = zip(rules, model.coefficients.toArray().tolist())
        return RuleEnsemble(
            model.intercept, {rule: weight for rule, weight in weights if weight}
        )

    def _candidates(self, sample: DataFrame) -> list[Conjunction]:
        """Fit a random forest and return its distinct root-to-node paths, read from the saved model's node table."""
        forest = RandomForestClassifier(
            numTrees=self.n_trees, maxDepth=self.max_depth, maxBins=128, seed=self.seed
        )
        features = array_to_vector(array(*STATISTICS))
        folder = prepare_job_folder(sample.sparkSession, "rule-forest")
        forest.fit(sample.select("label", features.alias("features"))).save(
            folder.location
        )
        node_rows = (
            sample.sparkSession.read.parquet(folder.path("data"))
            .select("treeID", "nodeData.*")
            .collect()
        )
        nodes = {(node.treeID, node.id): node for node in node_rows}
        return sorted(
            {
                rule
                for tree in range(self.n_trees)
                for rule in _extract_tree_paths(nodes, nodes[tree, 0], ())
            }
        )


def _extract_tree_paths(
    nodes: dict[tuple[int, int], Row], node: Row, path: Conjunction
) -> Iterator[Conjunction]:
    if node.leftChild < 0:
        return
    statistic = STATISTICS[node.split.featureIndex]
    threshold = node.split.leftCategoriesOrThreshold[0]
    for above, child_id in ((False, node.leftChild), (True, node.rightChild)):
        # Replace any earlier bound with the same statistic and direction, since the deeper split is tighter.
        other_conditions = (
            cond for cond in path if (cond.statistic, cond.above) != (statistic, above)
        )
        child_path = tuple(
            sorted([*other_conditions, Condition(statistic, above, threshold)])
        )
        yield child_path
        yield from _extract_tree_paths(nodes, nodes[node.treeID, child_id], child_path)


def _rule_to_sql(rule: Conjunction) -> str:
    return " AND ".join(map(str, rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced binary tree to avoid a deeply nested expression."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]

"""Compute exact ROC and precision-recall curves without a single-partition sort.

Counts are aggregated by score before the shuffle, which removes skew from tied scores. The distinct scores are then
bucketed into bands at approximate quantiles. Cumulative counts are computed within each band and offset by the totals
of the higher bands. The quantiles only balance the partitions; they do not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lead,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
)

from flowprep.functions.numbers import is_finite
from flowprep.functions.vectors import double_array_literal

PER_MODEL = ("model",)
PER_CLASS = ("model", "class_index")

_BANDS_PER_PARTITION = 4

# The approximate CDF is within 1/(2 * points) + 1/accuracy = 0.00045 of the exact CDF at every score.
_SKETCH_POINTS = 2_000
_SKETCH_ACCURACY = 5_000

# Adding zero normalises -0.0 to 0.0, so both map to the same threshold.
_SCORE_EXPR = "score + 0D AS score"


def detector_outcomes(scores: DataFrame) -> DataFrame:
    """Return ``(model, score, positive)`` for labelled predictions with a finite score."""
    valid_df = scores.where(col("actual").isNotNull() & is_finite(col("score")))
    return valid_df.selectExpr("model", _SCORE_EXPR, "actual = 1 AS positive")


def one_vs_rest_outcomes(scores: DataFrame) -> DataFrame:
    """Explode labelled predictions into one ``(model, class_index, score, positive)`` row per finite probability."""
    return (
        scores.where("actual IS NOT NULL")
        .selectExpr(
            "model", "actual", "posexplode(probabilities) AS (class_index, score)"
        )
        .where(is_finite(col("score")))
        .selectExpr(
            "model", "class_index", _SCORE_EXPR, "actual = class_index AS positive"
        )
    )


@dataclass(frozen=True)
class ScoreCounts:
    """Counts of ``positives`` and ``negatives`` grouped by ``keys`` and ``score``, with each score's ``band``."""

    keys: Sequence[str]
    table: DataFrame

    @classmethod
    def exact(cls, outcomes: DataFrame, keys: Sequence[str] = PER_MODEL) -> ScoreCounts:
        """Count positives and negatives at every distinct score."""
        spark = outcomes.sparkSession
        n_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        n_bands = _BANDS_PER_PARTITION * n_partitions
        edges = outcomes.approxQuantile(
            "score", (np.arange(1, n_bands) / n_bands).tolist(), 0.25 / n_bands
        )
        bucketizer = Bucketizer(
            splits=sorted({-math.inf, 0.0, *edges, math.inf}),
            inputCol="score",
            outputCol="band",
        )
        counts = outcomes.groupBy(*keys, "score").agg(
            expr("count_if(positive) AS positives"),
            expr("count_if(NOT positive) AS negatives"),
        )
        return cls(
            keys,
            bucketizer.transform(counts).withColumn("band", col("band").cast("int")),
        )

    @classmethod
    def sketched(
        cls, outcomes: DataFrame, keys: Sequence[str] = PER_MODEL
    ) -> ScoreCounts:
        """Approximate the counts in one pass, using evenly spaced quantiles of the positive and negative scores.

        Only sketches are shuffled. Totals stay exact, rates are within 0.0005 and AUC is within 0.001.
        """
        quantiles = double_array_literal(
            (np.arange(_SKETCH_POINTS) + 0.5) / _SKETCH_POINTS
        )

        def row_offset_sql(point: str) -> str:
            """Build SQL for the row count before a point. Rows are assigned to quantile bins by midpoint rank."""
            return f"(({point}) * n + {_SKETCH_POINTS // 2}) DIV {_SKETCH_POINTS}"

        counts = (
            outcomes.groupBy(*keys, "positive")
            .agg(
                count("*").alias("n"),
                percentile_approx("score", quantiles, _SKETCH_ACCURACY).alias("scores"),
            )
            .selectExpr(*keys, "positive", "n", "posexplode(scores) AS (point, score)")
            .withColumn(
                "weight",
                expr(f"{row_offset_sql('point + 1')} - {row_offset_sql('point')}"),
            )
            .where("weight > 0")
            .groupBy(*keys, "score")
            .agg(
                expr("sum(IF(positive, weight, 0)) AS positives"),
                expr("sum(IF(positive, 0, weight)) AS negatives"),
            )
        )
        return cls(keys, counts.withColumn("band", lit(0)))

    def areas(self) -> DataFrame:
        """Return ``n_positive``, ``n_negative`` and ROC ``auc`` per curve. Tied positive-negative pairs count half."""
        lowest_bands = self._bands(self._counted_in_bands()).where("step_below IS NULL")
        return lowest_bands.select(*self.keys, "n_positive", "n_negative", "auc")

    def curves(self) -> Curves:
        """Build curves with a threshold at every distinct score and at +Infinity."""
        scores = self._counted_in_bands()
        next_step = coalesce(
            lead(struct("positives", "negatives")).over(self._down_scores()),
            "step_below",
        )
        origin_sql = (
            "struct(double('inf') AS threshold, 0L AS tp, 0L AS fp, true AS is_corner)"
        )
        point_sql = """struct(
            score AS threshold, tp_above + tp_in_band AS tp, fp_above + fp_in_band AS fp,
            is_highest OR NOT struct(positives, negatives) <=> next_step AS is_corner
        )"""
        points = (
            scores.join(self._bands(scores), [*self.keys, "band"])
            .withColumn("next_step", next_step)
            .withColumn(
                "is_highest",
                expr(
                    "tp_above + fp_above + tp_in_band + fp_in_band = positives + negatives"
                ),
            )
            .selectExpr(
                *self.keys,
                "n_positive",
                "n_negative",
                "auc",
                f"inline(IF(is_highest, array({origin_sql}, {point_sql}), array({point_sql})))",
            )
        )
        rates = {
            "tpr": try_divide("tp", "n_positive"),
            "fpr": try_divide("fp", "n_negative"),
        }
        return Curves(self.keys, points.withColumns(rates))

    def _counted_in_bands(self) -> DataFrame:
        score_window = self._down_scores()
        return self.table.withColumns(
            {
                "tp_in_band": F.sum("positives").over(score_window),
                "fp_in_band": F.sum("negatives").over(score_window),
            }
        )

    def _bands(self, scores: DataFrame) -> DataFrame:
        """Return each band's count offsets, the first step of the next lower band, and its curve's totals and AUC."""
        band_window = Window.partitionBy(*self.keys).orderBy(desc("band"))
        curve_window = band_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        bands = scores.groupBy(*self.keys, "band").agg(
            expr("sum(positives) AS band_positives"),
            expr("sum(negatives) AS band_negatives"),
            expr("sum(negatives * (tp_in_band - positives / 2)) AS wins_in_band"),
            expr(
                "struct(max_by(positives, score) AS positives, max_by(negatives, score) AS negatives) AS top_step"
            ),
        )
        window_cols = {
            "tp_above": F.sum("band_positives").over(band_window)
            - col("band_positives"),
            "fp_above": F.sum("band_negatives").over(band_window)
            - col("band_negatives"),
            "step_below": lead("top_step").over(band_window),
            "n_positive": F.sum("band_positives").over(curve_window),
            "n_negative": F.sum("band_negatives").over(curve_window),
        }
        mann_whitney_u = expr(
            "sum(wins_in_band + double(band_negatives) * tp_above)"
        ).over(curve_window)
        auc = try_divide(mann_whitney_u, expr("double(n_positive) * n_negative")).alias(
            "auc"
        )
        return bands.withColumns(window_cols).select(
            *self.keys, "band", *window_cols, auc
        )

    def _down_scores(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "band").orderBy(desc("score"))


@dataclass(frozen=True)
class Curves:
    """One curve per ``keys`` group, with counts and rates for the scores at or above each ``threshold``.

    ``is_corner`` is false for an interior point whose step equals the next one, as it is collinear with its neighbours.
    Every point also includes its curve's ``n_positive``, ``n_negative`` and ``auc``.
    """

    keys: Sequence[str]
    points: DataFrame

    def roc(self, *extra_cols: str) -> DataFrame:
        """Return each ROC curve's corner points. ``tpr`` is null without positives, and ``fpr`` without negatives."""
        return self.points.where("is_corner").select(
            *self.keys, "threshold", "tp", "fp", "tpr", "fpr", *extra_cols
        )

    def areas(self) -> DataFrame:
        """Return the same result as ``ScoreCounts.areas`` from already computed curves."""
        return self.points.where("tp + fp = 0").select(
            *self.keys, "n_positive", "n_negative", "auc"
        )

    def precision_recall(self) -> DataFrame:
        """Return every point of each precision-recall curve, starting from precision 1 and recall 0."""
        precision = "coalesce(try_divide(tp, tp + fp), 1D) AS precision"
        recall = "IF(tp + fp = 0, 0D, coalesce(tpr, 1D)) AS recall"
        return self.points.selectExpr(
            *self.keys, "threshold", "tp", "fp", precision, recall
        )

    def operating_points(self, max_fpr_percent: float) -> DataFrame:
        """Return each curve's lowest threshold with a false positive rate of at most ``max_fpr_percent``."""
        eligible_points = self.points.where(
            100 * col("fp") <= max_fpr_percent * col("n_negative")
        )
        # Counts and rates never decrease as the threshold falls, so their maxima occur at the lowest threshold.
        return eligible_points.groupBy(*self.keys).agg(
            F.min("threshold").alias("threshold"),
            *(F.max(name).alias(name) for name in ("tp", "fp", "tpr", "fpr")),
        )

    def roc_grid(self) -> DataFrame:
        """Return the maximum ``tpr`` at or below each integer ``fpr_percent`` from 0 to 100."""
        fpr_ranges = (
            self.points.where("n_positive > 0 AND n_negative > 0")
            .groupBy(
                *self.keys,
                expr("int((100 * fp + n_negative - 1) DIV n_negative) AS first"),
            )
            .agg(F.max("tpr").alias("tpr"))
            .withColumn(
                "last",
                lead("first", 1, 101).over(
                    Window.partitionBy(*self.keys).orderBy("first")
                )
                - 1,
            )
        )
        return fpr_ranges.select(
            *self.keys, explode(sequence("first", "last")).alias("fpr_percent"), "tpr"
        )

"""DuckDB reference queries for the exact curve jobs, using one window partition per curve."""

_DETECTOR_OUTCOMES = "(SELECT model, score, actual = 1 AS positive FROM binary_scores)"

_ONE_VS_REST_OUTCOMES = """(
    SELECT *, actual = class_index AS positive
    FROM (
        SELECT model, actual, unnest(probabilities) AS score,
               (generate_subscripts(probabilities, 1) - 1)::INT AS class_index
        FROM class_scores
    )
)"""


def _build_curve_ctes(outcomes_sql: str, partition_keys: str = "model") -> str:
    """Build the ``areas`` (totals and trapezoidal AUC per curve) and ``points`` (one row per threshold) CTEs."""
    return f"""
    tallies AS (
        SELECT {partition_keys}, score AS threshold, count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n
        FROM {outcomes_sql} WHERE positive IS NOT NULL AND isfinite(score) GROUP BY ALL
    ),
    running AS (
        SELECT *, (sum(p) OVER down)::BIGINT AS tp, (sum(n) OVER down)::BIGINT AS fp,
               row_number() OVER down = 1 OR lead([p, n]) OVER down IS DISTINCT FROM [p, n] AS is_corner
        FROM tallies WINDOW down AS (PARTITION BY {partition_keys} ORDER BY threshold DESC)
    ),
    areas AS (
        SELECT {partition_keys}, max(tp) AS n_positive, max(fp) AS n_negative,
               sum(n * (tp - p / 2)) / nullif(n_positive * n_negative, 0) AS auc
        FROM running GROUP BY {partition_keys}
    ),
    points AS (
        SELECT *, tp / nullif(n_positive, 0) AS tpr, fp / nullif(n_negative, 0) AS fpr,
               CASE WHEN tp + fp = 0 THEN 1 ELSE tp / (tp + fp) END AS "precision",
               CASE WHEN tp + fp = 0 THEN 0 ELSE coalesce(tpr, 1) END AS recall
        FROM (
            SELECT {partition_keys}, threshold, tp, fp, is_corner FROM running
            UNION ALL SELECT {partition_keys}, 'inf'::DOUBLE, 0, 0, true FROM areas
        ) JOIN areas USING ({partition_keys})
    )
    """


_DETECTOR_CURVE_CTES = _build_curve_ctes(_DETECTOR_OUTCOMES)
_MICRO_CURVE_CTES = _build_curve_ctes(_ONE_VS_REST_OUTCOMES)
_ONE_VS_REST_CURVE_CTES = _build_curve_ctes(_ONE_VS_REST_OUTCOMES, "model, class_index")

ROC_POINTS = f"WITH {_DETECTOR_CURVE_CTES} SELECT model, threshold, tp, fp, tpr, fpr FROM points WHERE is_corner"

ROC_AUC = f"WITH {_DETECTOR_CURVE_CTES} SELECT * FROM areas"

PR_POINTS = f'WITH {_DETECTOR_CURVE_CTES} SELECT model, threshold, tp, fp, "precision", recall FROM points'

ALERT_THRESHOLDS = f"""
WITH {_DETECTOR_CURVE_CTES}
SELECT model, threshold, tp, fp, tpr, fpr FROM points WHERE 100 * fp <= n_negative
QUALIFY threshold = min(threshold) OVER (PARTITION BY model)
"""

ROC_ONE_VS_REST = f"""
WITH {_ONE_VS_REST_CURVE_CTES} SELECT model, class_index, threshold, tp, fp, tpr, fpr FROM points WHERE is_corner
"""

AUC_ONE_VS_REST = f"WITH {_ONE_VS_REST_CURVE_CTES} SELECT * FROM areas"

ROC_MICRO = f"WITH {_MICRO_CURVE_CTES} SELECT model, threshold, tp, fp, tpr, fpr, auc FROM points WHERE is_corner"

PR_MICRO = f'WITH {_MICRO_CURVE_CTES} SELECT model, threshold, tp, fp, "precision", recall FROM points'

"""DuckDB reference queries for the evaluation jobs."""

from flowprep.plans.curves_sql import ROC_AUC

_METRIC_EXPRS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""

_LABELLED_PREDICTIONS_CTES = """
judged AS (SELECT model, actual, predicted FROM class_scores WHERE actual IS NOT NULL),
classes AS (SELECT model, actual AS class_index FROM judged UNION SELECT model, predicted FROM judged)
"""

PER_CLASS_METRICS = f"""
WITH {_LABELLED_PREDICTIONS_CTES}
SELECT model, class_index,
       count(*) FILTER (actual = class_index AND predicted = class_index) AS tp,
       count(*) FILTER (actual <> class_index AND predicted = class_index) AS fp,
       count(*) FILTER (actual = class_index AND predicted <> class_index) AS fn,
       {_METRIC_EXPRS}
FROM classes JOIN judged USING (model)
GROUP BY model, class_index
"""

BINARY_METRICS = f"""
SELECT model, count(*) AS n_rows,
       count(*) FILTER (actual <> 1 AND predicted <> 1) AS tn,
       count(*) FILTER (actual <> 1 AND predicted = 1) AS fp,
       count(*) FILTER (actual = 1 AND predicted <> 1) AS fn,
       count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
       (tp + tn) / n_rows AS accuracy,
       {_METRIC_EXPRS}
FROM binary_scores WHERE actual IS NOT NULL GROUP BY model
"""

MACRO_METRICS = f"""
SELECT model, sum(tp + fn)::BIGINT AS n_rows, count(*)::INT AS n_classes, sum(tp) / n_rows AS accuracy,
       avg("precision") AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1
FROM ({PER_CLASS_METRICS}) GROUP BY model
"""

CONFUSION_MATRIX = f"""
WITH {_LABELLED_PREDICTIONS_CTES},
grid AS (SELECT model, a.class_index AS actual, p.class_index AS predicted FROM classes a JOIN classes p USING (model))
SELECT model, actual, predicted, count(judged.model) AS n_rows
FROM grid LEFT JOIN judged USING (model, actual, predicted)
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH per_class AS (SELECT *, tp + fn AS support FROM ({PER_CLASS_METRICS}))
SELECT model, class_index::VARCHAR AS entry, "precision", recall, f1, support FROM per_class
UNION ALL
SELECT model, 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support)::BIGINT FROM per_class GROUP BY model
UNION ALL
SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM per_class GROUP BY model
UNION ALL
SELECT model, 'weighted avg', wavg("precision", support), wavg(recall, support), wavg(f1, support), sum(support)::BIGINT
FROM per_class GROUP BY model
"""

MODEL_LEADERBOARD = f"""
SELECT model, row_number() OVER (ORDER BY f1 DESC, auc DESC NULLS LAST, model)::INT AS place,
       n_rows, accuracy, "precision", recall, f1, auc
FROM ({BINARY_METRICS}) LEFT JOIN ({ROC_AUC}) USING (model)
"""

DECODE_PREDICTIONS = """
SELECT sample_id, model, a.class_name AS actual_name, p.class_name AS predicted_name,
       CASE WHEN predicted >= 0 THEN probabilities[predicted + 1] END AS confidence
FROM class_scores
LEFT JOIN saved_classes a ON a.class_index = actual
LEFT JOIN saved_classes p ON p.class_index = predicted
"""

MISSED_ATTACKS_BY_CLASS = """
SELECT model, class_name, count(*) AS n_rows, count(*) FILTER (predicted <> 1) AS n_missed,
       n_missed / n_rows AS miss_rate
FROM binary_scores
JOIN (SELECT sample_id, min(actual) AS class_index FROM class_scores GROUP BY sample_id) USING (sample_id)
JOIN saved_classes USING (class_index)
WHERE class_name <> 'BENIGN'
GROUP BY model, class_name
"""

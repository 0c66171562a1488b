"""DuckDB reference queries for the scoring jobs, run against the flows and the ``saved_*`` tables."""

from flowprep.plans.captures_sql import TYPED_ROWS_CTES
from flowprep.plans.cleaning_sql import CLASS_NAME, all_finite, to_double_list
from flowprep.schema import FEATURES, MODEL_INPUTS

DEDUPLICATED_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM live_flows)"


def build_scoring_ctes(
    source: str = DEDUPLICATED_EVENTS, key: str = "event_id", models: str = "true"
) -> str:
    """Build the CTEs that score valid rows into ``margins``. ``models`` is a SQL predicate on the saved models."""
    return f"""RECURSIVE
    scaled AS (
        SELECT {key}, list((value - mean) / scale ORDER BY feature_no) AS z
        FROM (
            SELECT {key}, unnest({list(MODEL_INPUTS)}) AS feature, unnest({to_double_list(MODEL_INPUTS)}) AS value
            FROM {source} WHERE {all_finite(MODEL_INPUTS)}
        ) JOIN saved_scaler USING (feature)
        GROUP BY {key}
    ),
    nearest AS (
        SELECT {key}, model, z, cluster_no, list_distance(z, centre) AS distance
        FROM (SELECT *, unnest((SELECT list(c) FROM saved_centres c WHERE {models}), max_depth := 2) FROM scaled)
        QUALIFY row_number() OVER (PARTITION BY {key}, model ORDER BY distance, cluster_no) = 1
    ),
    projected AS (
        SELECT {key}, model, list(
            list_sum([(x[1] - x[2]) * x[3] FOR x IN list_zip(z || [cluster_no], origin, weights)]) ORDER BY component
        ) AS pcs
        FROM nearest JOIN saved_components USING (model)
        GROUP BY {key}, model
    ),
    tree_nodes AS (
        SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, max_depth := 2) FROM saved_trees
    ),
    walks AS (
        SELECT {key}, pcs, class_index, tree_id, 0 AS place FROM projected JOIN saved_trees USING (model)
        UNION ALL
        SELECT {key}, pcs, class_index, tree_id, CASE WHEN pcs[component] < threshold THEN below ELSE above END
        FROM walks JOIN tree_nodes USING (tree_id, place) WHERE leaf IS NULL
    ),
    margins AS (
        SELECT {key}, class_index, sum(leaf) AS margin, 1 / (1 + exp(-margin)) AS score
        FROM walks JOIN tree_nodes USING (tree_id, place) GROUP BY {key}, class_index
    )
    """


DETECTOR_CTES = build_scoring_ctes(models="model = 'binary'")

# The final CTE, ``classified``, has one row per valid event.
CLASSIFIER_CTES = f"""
{build_scoring_ctes(models="model = 'multiclass'")},
chances AS (
    SELECT event_id, class_index, class_name, coalesce(margin, 0) AS logit,
           exp(logit) / sum(exp(logit)) OVER (PARTITION BY event_id) AS chance
    FROM (SELECT event_id, unnest((SELECT list(c) FROM saved_classes c), max_depth := 2) FROM scaled)
    LEFT JOIN margins USING (event_id, class_index)
),
classified AS (
    SELECT event_id,
           first(class_index ORDER BY logit DESC, class_index) AS class_index,
           first(class_name ORDER BY logit DESC, class_index) AS class_name,
           list(chance ORDER BY class_index) AS probabilities
    FROM chances GROUP BY event_id
)
"""

ASSIGN_SAVED_CLUSTERS = f"WITH {build_scoring_ctes()} SELECT event_id, model, cluster_no, distance FROM nearest"

RANK_UNUSUAL_FLOWS = f"""
WITH {CLASSIFIER_CTES}
SELECT row_number() OVER (ORDER BY distance DESC, event_id)::INT AS place,
       event_id, source_ip, destination_ip, cluster_no, distance
FROM nearest JOIN {DEDUPLICATED_EVENTS} USING (event_id)
QUALIFY place <= 100
"""

PROJECT_SAVED_COMPONENTS = f"WITH {build_scoring_ctes()} SELECT * FROM projected"

DETECT_LIVE_FLOWS = f"""
WITH {DETECTOR_CTES}
SELECT event_id, score IS NOT NULL AS scored, score, (score > 0.5)::INT AS predicted
FROM {DEDUPLICATED_EVENTS} LEFT JOIN margins USING (event_id)
"""

ALERT_INCIDENTS = f"""
WITH {DETECTOR_CTES},
alerts AS (
    SELECT event_id, source_ip, started_at, score,
           row_number() OVER in_order = 1 OR started_at IS NOT NULL
           AND coalesce(started_at > lag(started_at) OVER in_order + INTERVAL 15 MINUTE, true) AS begins
    FROM {DEDUPLICATED_EVENTS} JOIN margins USING (event_id) WHERE score > 0.5
    WINDOW in_order AS (PARTITION BY source_ip ORDER BY started_at NULLS FIRST, event_id)
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY source_ip ORDER BY started_at NULLS FIRST, event_id) AS incident_no
    FROM alerts
)
SELECT source_ip, incident_no::BIGINT AS incident_no, min(started_at) AS first_at, max(started_at) AS last_at,
       count(*) AS n_alerts, max(score) AS max_score
FROM numbered GROUP BY 1, 2
"""

CLASSIFY_LIVE_FLOWS = f"WITH {CLASSIFIER_CTES} SELECT * FROM classified"

_CAPTURE_FLOWS = f"""(
    WITH {TYPED_ROWS_CTES}
    SELECT *, file_name || '/' || line_no AS line_id,
           {", ".join(f"features[{feature_no}] AS {name}" for feature_no, name in enumerate(FEATURES, start=1))}
    FROM typed
)"""

DETECT_CAPTURE_FLOWS = f"""
WITH {build_scoring_ctes(_CAPTURE_FLOWS, "line_id", "model = 'binary'")}
SELECT file_name, count(*) AS n_rows, count(score) AS n_scored, count(*) FILTER (score > 0.5) AS n_flagged,
       max(score) AS max_score
FROM {_CAPTURE_FLOWS} LEFT JOIN margins USING (line_id)
GROUP BY file_name
"""

EVALUATE_SAVED_DETECTOR = f"""
WITH {build_scoring_ctes("flows", "row_id", "model = 'binary'")}
SELECT {CLASS_NAME} AS class_name, count(*) AS n_flows, count(*) FILTER (score > 0.5) AS n_flagged,
       n_flagged / n_flows AS flagged_share, avg(score) AS mean_score
FROM flows JOIN margins USING (row_id)
WHERE label IS NOT NULL
GROUP BY 1
"""

SAVED_MODEL_IMPORTANCES = """
WITH splits AS (SELECT * FROM (SELECT model, unnest(nodes, max_depth := 2) FROM saved_trees) WHERE leaf IS NULL),
gains AS (
    SELECT model, component, count(below) AS n_splits, coalesce(avg(gain), 0) AS gain
    FROM (SELECT DISTINCT model, unnest(range(1, 21)) AS component FROM saved_trees)
    LEFT JOIN splits USING (model, component)
    GROUP BY model, component
)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY gain DESC, component)::INT AS place,
       'PC' || component AS feature, n_splits, gain / sum(gain) OVER (PARTITION BY model) AS importance
FROM gains
QUALIFY place <= 15
"""

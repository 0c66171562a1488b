"""DuckDB reference queries for the audit jobs."""

from flowprep.plans.cleaning_sql import (
    CLASS_NAME,
    FEATURE_NAMES,
    FEATURE_VALUES,
    HAS_FINITE_FEATURES,
)
from flowprep.plans.scoring_sql import DEDUPLICATED_EVENTS

LABEL_CONFLICTS = f"""
WITH labelled AS (
    SELECT {CLASS_NAME} AS class_name, {FEATURE_VALUES} AS features FROM flows WHERE label IS NOT NULL AND {HAS_FINITE_FEATURES}
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY features) AS n_alike,
           count(*) OVER (PARTITION BY features, class_name) AS n_own
    FROM labelled
)
SELECT class_name, count(*) AS n_flows, count(DISTINCT features) AS n_distinct,
       count(*) FILTER (n_alike > 1) AS n_repeated,
       count(*) FILTER (n_alike > n_own) AS n_conflicting,
       count(*) FILTER (class_name <> winner) AS n_outvoted
FROM (SELECT *, first(class_name) OVER (PARTITION BY features ORDER BY n_own DESC, class_name) AS winner FROM counted)
GROUP BY class_name
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT false AS live, unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_VALUES}) AS value
    FROM flows WHERE {HAS_FINITE_FEATURES}
    UNION ALL
    SELECT true, unnest({FEATURE_NAMES}), unnest({FEATURE_VALUES}) FROM {DEDUPLICATED_EVENTS} WHERE {HAS_FINITE_FEATURES}
),
bins AS (
    SELECT feature, sign(value) * least(ceil(log2(1 + abs(value))), 127)::INT AS magnitude,
           count(*) FILTER (NOT live)::DOUBLE AS n_old, count(*) FILTER (live)::DOUBLE AS n_new
    FROM cells GROUP BY 1, 2
),
shares AS (
    SELECT *, (n_old + 0.5) / sum(n_old + 0.5) OVER whole AS p, (n_new + 0.5) / sum(n_new + 0.5) OVER whole AS q,
           sum(n_old) OVER so_far / nullif(sum(n_old) OVER whole, 0)
           - sum(n_new) OVER so_far / nullif(sum(n_new) OVER whole, 0) AS gap
    FROM bins
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY magnitude)
)
SELECT feature, sum(n_old)::BIGINT AS n_flows, sum(n_new)::BIGINT AS n_events,
       sum((q - p) * ln(q / p)) FILTER (gap IS NOT NULL) AS psi, max(abs(gap)) AS max_gap
FROM shares GROUP BY feature
"""

SCORE_CALIBRATION = """
SELECT model, least(floor(score * 10) + 1, 10)::INT AS band, count(*) AS n_rows, avg(score) AS mean_score,
       avg((actual = 1)::INT) AS attack_share, avg((score - (actual = 1)::INT) ** 2) AS brier
FROM binary_scores WHERE actual IS NOT NULL AND score BETWEEN 0 AND 1
GROUP BY 1, 2
"""

"""DuckDB reference queries for the statistics jobs."""

from flowprep.plans.cleaning_sql import (
    CLASS_NAME,
    FEATURE_NAMES,
    FEATURE_VALUES,
    HAS_FINITE_FEATURES,
)


def _build_feature_stats_ctes(condition: str = "true") -> str:
    """Build the ``cells`` (one row per valid flow and feature) and ``spreads`` (per-feature statistics) CTEs."""
    return f"""
    names AS (SELECT unnest({FEATURE_NAMES}) AS feature, generate_subscripts({FEATURE_NAMES}, 1) AS feature_no),
    cells AS (
        SELECT row_id, label, generate_subscripts(features, 1) AS feature_no, unnest(features) AS value
        FROM (SELECT row_id, label, {FEATURE_VALUES} AS features FROM flows WHERE {HAS_FINITE_FEATURES} AND {condition})
    ),
    spreads AS (
        SELECT feature, feature_no, count(value) AS n_rows, min(value) = max(value) AS is_constant,
               CASE WHEN is_constant THEN min(value) ELSE favg(value) END AS mean,
               CASE WHEN is_constant THEN 0 ELSE var_pop(value ORDER BY row_id) END AS variance,
               CASE WHEN is_constant THEN 1 ELSE sqrt(variance) END AS scale
        FROM names LEFT JOIN cells USING (feature_no) GROUP BY feature, feature_no
    )
    """


def _build_pairwise_stats_ctes(feature_query: str) -> str:
    """Build pairwise covariance and correlation CTEs for the features ``feature_query`` selects from ``spreads``."""
    return f"""
    centred AS (
        SELECT row_id, feature, value - mean AS gap, nullif(sqrt(variance), 0) AS deviation
        FROM cells JOIN ({feature_query}) USING (feature_no)
    ),
    measured AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b,
               fsum(a.gap * b.gap) / nullif(count(*) - 1, 0) AS covariance,
               favg(a.gap * b.gap / (a.deviation * b.deviation)) AS correlation
        FROM centred a JOIN centred b USING (row_id) GROUP BY ALL
    ),
    pairs AS (
        SELECT *
        FROM (SELECT feature AS feature_a, unnest(list(feature) OVER ()) AS feature_b FROM ({feature_query}))
        LEFT JOIN measured USING (feature_a, feature_b)
    )
    """


_TOP_VARIANCE_QUERY = (
    "SELECT * FROM spreads ORDER BY variance DESC, feature_no LIMIT 15"
)

FIT_SCALER = f"""
WITH {_build_feature_stats_ctes()}
SELECT feature, feature_no::INT AS feature_no, n_rows, mean, sqrt(variance) AS deviation, scale FROM spreads
"""

STANDARDIZE_FLOWS = f"""
WITH {_build_feature_stats_ctes()}
SELECT row_id, label, list((value - mean) / scale ORDER BY feature_no) AS z
FROM cells JOIN spreads USING (feature_no)
GROUP BY row_id, label
"""

TOP_VARIANCE_FEATURES = f"""
WITH {_build_feature_stats_ctes()}
SELECT row_number() OVER (ORDER BY top.variance DESC, feature_no)::INT AS place, feature,
       top.variance * n_rows / (n_rows - 1) AS variance
FROM ({_TOP_VARIANCE_QUERY}) top WHERE n_rows > 1
"""

TOP_VARIANCE_CORRELATION = f"WITH {_build_feature_stats_ctes()}, {_build_pairwise_stats_ctes(_TOP_VARIANCE_QUERY)} SELECT * EXCLUDE (covariance) FROM pairs"

ATTACK_FEATURE_CORRELATION = f"""
WITH {_build_feature_stats_ctes(f"{CLASS_NAME} <> 'BENIGN'")}, {_build_pairwise_stats_ctes("SELECT * FROM spreads WHERE feature_no <= 25")}
SELECT * EXCLUDE (covariance) FROM pairs
"""

FEATURE_COVARIANCE = f"WITH {_build_feature_stats_ctes()}, {_build_pairwise_stats_ctes('SELECT * FROM spreads')} SELECT * FROM pairs"

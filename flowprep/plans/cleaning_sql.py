"""DuckDB reference queries for the cleaning jobs, plus SQL fragments shared with the other reference queries."""

from collections.abc import Sequence

from flowprep.schema import FEATURES, IDENTIFIERS


def strip_whitespace(expr: str) -> str:
    """Build a SQL expression that strips leading and trailing Unicode whitespace from ``expr``."""
    return (
        rf"regexp_replace({expr}, '^[\p{{Z}}\t-\r\x85]+|[\p{{Z}}\t-\r\x85]+$', '', 'g')"
    )


def all_finite(columns: Sequence[str]) -> str:
    """Build a SQL predicate that is true when none of the columns is null, NaN or infinite."""
    return " AND ".join(f"isfinite({name}::DOUBLE)" for name in columns)


def to_double_list(columns: Sequence[str]) -> str:
    """Build a SQL expression that combines the columns into a list of doubles."""
    return f"[{', '.join(f'{name}::DOUBLE' for name in columns)}]"


HAS_FINITE_FEATURES = all_finite(FEATURES)
FEATURE_VALUES = to_double_list(FEATURES)
FEATURE_NAMES = str(list(FEATURES))
CLASS_NAME = f"coalesce({strip_whitespace('label')}, 'nan')"

CLEAN_FLOWS = f"SELECT row_id, {CLASS_NAME} AS label, {FEATURE_VALUES} AS features FROM flows WHERE {HAS_FINITE_FEATURES}"

DEDUP_FLOWS = f"""
SELECT min(row_id) AS row_id, flow_id, label, count(*) AS n_copies
FROM flows
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in (*IDENTIFIERS, "label"))} AND {HAS_FINITE_FEATURES}
GROUP BY {", ".join(IDENTIFIERS + FEATURES)}, label
"""

INVALID_VALUES_BY_FEATURE = f"""
WITH cells AS (
    SELECT unnest({FEATURE_NAMES}) AS feature, unnest(features) AS value,
           len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) AS n_faults
    FROM (SELECT {FEATURE_VALUES} AS features FROM flows)
)
SELECT feature,
       count(n_faults) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (isnan(value)) AS n_nan,
       count(*) FILTER (isinf(value)) AS n_infinite,
       count(*) FILTER (n_faults = 1 AND (value IS NULL OR NOT isfinite(value))) AS n_sole_cause
FROM (SELECT unnest({FEATURE_NAMES}) AS feature) LEFT JOIN cells USING (feature)
GROUP BY feature
"""

CSV_ROUND_TRIP = f"SELECT row_id, {FEATURE_VALUES} AS features, label FROM flows WHERE label NOTNULL AND {HAS_FINITE_FEATURES}"

BINARY_LABELS = f"""
SELECT row_id,
       {CLASS_NAME} AS stripped_label,
       (stripped_label <> 'BENIGN')::INT AS exact_label,
       (translate(label, 'BENIG', 'benig') <> 'benign')::INT AS caseless_label,
       coalesce(caseless_label <> exact_label, false) AS rules_differ
FROM flows
"""

CLASS_DISTRIBUTION = f"""
SELECT class_name, class_name <> 'BENIGN' AS is_attack, n_flows, n_clean,
       n_clean / nullif(sum(n_clean) OVER (), 0) AS share
FROM (
    SELECT {CLASS_NAME} AS class_name, count(*) AS n_flows, count(*) FILTER ({HAS_FINITE_FEATURES}) AS n_clean
    FROM flows GROUP BY 1
)
"""

ENCODE_LABELS = f"""
SELECT row_id, class_name, (dense_rank() OVER (ORDER BY class_name) - 1)::INT AS class_index
FROM (SELECT row_id, {CLASS_NAME} AS class_name FROM flows WHERE label IS NOT NULL)
"""

CLASS_WEIGHTS = f"""
SELECT row_id, class_name,
       count(*) OVER () / (count(DISTINCT class_name) OVER () * count(*) OVER (PARTITION BY class_name)) AS weight
FROM (SELECT row_id, {CLASS_NAME} AS class_name FROM flows WHERE label IS NOT NULL AND {HAS_FINITE_FEATURES})
WHERE class_name <> 'BENIGN'
"""

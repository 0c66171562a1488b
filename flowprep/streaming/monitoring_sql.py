"""DuckDB batch queries equivalent to the final output of the monitoring streams."""

from flowprep.plans.cleaning_sql import all_finite, to_double_list
from flowprep.plans.evaluation_sql import PER_CLASS_METRICS
from flowprep.plans.scoring_sql import DEDUPLICATED_EVENTS
from flowprep.schema import MODEL_INPUTS

INPUT_DRIFT = f"""
WITH cells AS (
    SELECT unnest({list(MODEL_INPUTS)}) AS feature, unnest({to_double_list(MODEL_INPUTS)}) AS value
    FROM {DEDUPLICATED_EVENTS} WHERE {all_finite(MODEL_INPUTS)}
)
SELECT feature, count(value) AS n_events, favg(value) AS mean, stddev_pop(value) AS deviation,
       (favg(value) - saved.mean) / scale AS shift
FROM saved_scaler saved LEFT JOIN cells USING (feature)
GROUP BY feature, saved.mean, scale
"""

RUNNING_CLASS_METRICS = PER_CLASS_METRICS

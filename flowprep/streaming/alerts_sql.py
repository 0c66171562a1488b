"""DuckDB batch queries equivalent to the final output of the alert streams."""

from flowprep.plans.scoring_sql import (
    CLASSIFIER_CTES,
    DETECTOR_CTES,
    DEDUPLICATED_EVENTS,
)

ALERTS = f"""
WITH {DETECTOR_CTES}
SELECT event_id, source_ip, destination_ip, started_at, score
FROM {DEDUPLICATED_EVENTS} JOIN margins USING (event_id)
WHERE score > 0.5
"""

HOURLY_ALERT_COUNTS = f"""
WITH {CLASSIFIER_CTES}
SELECT date_trunc('hour', started_at) AS window_start, class_name, count(*) AS n_alerts
FROM {DEDUPLICATED_EVENTS} JOIN classified USING (event_id)
WHERE started_at IS NOT NULL AND class_name <> 'BENIGN'
GROUP BY ALL
"""

ALERTS_BY_SOURCE = f"""
WITH {DETECTOR_CTES}
SELECT source_ip, count(*) AS n_flows, count(*) FILTER (score > 0.5) AS n_alerts, max(score) AS max_score,
       min(started_at) FILTER (score > 0.5) AS first_alert_at, max(started_at) FILTER (score > 0.5) AS last_alert_at
FROM {DEDUPLICATED_EVENTS} JOIN margins USING (event_id)
WHERE source_ip IS NOT NULL
GROUP BY source_ip
"""

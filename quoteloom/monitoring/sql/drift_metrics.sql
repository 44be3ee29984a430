-- The three drift metrics on March 31.
SELECT 'schema_drift_events_total' AS metric, source, count(*)::DOUBLE AS value
FROM schema_drift_logs GROUP BY source
UNION ALL
SELECT 'schema_drift_confidence_avg', source, coalesce(avg(confidence_score), 0)
FROM schema_drift_logs GROUP BY source
UNION ALL
SELECT 'schema_drift_events_24h', source, count(*)
FROM schema_drift_logs WHERE detected_at >= TIMESTAMPTZ '2025-03-30 00:00:00+00' GROUP BY source

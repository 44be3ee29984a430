-- Logged drift with a confidence below 0.8, numbered from the newest.
SELECT drift_id, row_number() OVER (ORDER BY detected_at DESC, drift_id) AS position, source, run_id,
       schema_name, confidence_score, missing_fields, extra_fields, fuzzy_matches, warnings, detected_at
FROM schema_drift_logs
WHERE confidence_score < 0.8

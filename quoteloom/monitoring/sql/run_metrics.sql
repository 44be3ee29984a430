-- The five run metrics on March 31.
SELECT 'etl_runs_total' AS metric, source, status, count(*)::DOUBLE AS value
FROM etl_runs GROUP BY source, status
UNION ALL
SELECT 'etl_records_processed_total', source, '', coalesce(sum(records_processed), 0)
FROM etl_runs WHERE status = 'success' GROUP BY source
UNION ALL
SELECT 'etl_duration_seconds_avg', source, '', avg(duration_seconds)
FROM etl_runs WHERE status = 'success' AND duration_seconds IS NOT NULL GROUP BY source
UNION ALL
SELECT 'etl_last_run_timestamp', source, '', floor(epoch(max(started_at)))
FROM etl_runs GROUP BY source
UNION ALL
SELECT 'etl_failures_24h', source, '', count(*)
FROM etl_runs WHERE status = 'failed' AND started_at >= TIMESTAMPTZ '2025-03-30 00:00:00+00' GROUP BY source

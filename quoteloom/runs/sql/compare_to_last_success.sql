-- Each run against the nearest earlier run that succeeded with records.
WITH numbered AS (
    SELECT *, coalesce(records_processed, 0)::BIGINT AS records,
           CASE WHEN duration_seconds > 0 THEN duration_seconds END AS seconds,
           row_number() OVER (PARTITION BY source ORDER BY started_at, run_id) AS number
    FROM etl_runs
), located AS (
    SELECT *, max(number) FILTER (status = 'success' AND records > 0) OVER (
        PARTITION BY source ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS baseline_number
    FROM numbered
)
SELECT r.run_id, r.source, b.run_id AS baseline_run_id, r.number - b.number - 1 AS runs_between,
       100 * (r.records - b.records) / b.records AS records_change_percent,
       100 * (r.seconds - b.seconds)::DOUBLE / b.seconds::DOUBLE AS duration_change_percent,
       2 * abs(r.records - b.records) > b.records OR coalesce(r.seconds > 2 * b.seconds, false) AS is_anomaly
FROM located r JOIN numbered b ON b.source = r.source AND b.number = r.baseline_number

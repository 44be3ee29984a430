-- The age of each source's last success at every hour of March.
WITH hours AS (
    SELECT source, unnest(generate_series(
        TIMESTAMPTZ '2025-03-01 00:00:00+00', TIMESTAMPTZ '2025-03-31 00:00:00+00', INTERVAL 1 HOUR
    )) AS measured_at
    FROM (SELECT DISTINCT source FROM etl_runs)
)
SELECT h.source, measured_at, max(completed_at) AS last_success_at,
       (epoch_us(measured_at) - epoch_us(last_success_at)) // 1000000 AS staleness_seconds,
       coalesce(staleness_seconds > 3600, true) AS overdue
FROM hours h
LEFT JOIN (SELECT * FROM etl_runs WHERE status = 'success') r ON r.source = h.source AND completed_at <= measured_at
GROUP BY h.source, measured_at

-- Each endpoint's requests up to each latency bound.
WITH bounded AS (
    SELECT coalesce(path, 'unknown') AS endpoint, latency_ms,
           unnest(['0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1', '2.5', '5', '10', '+Inf']) AS le
    FROM (SELECT DISTINCT * FROM service_logs WHERE event = 'request_completed' AND latency_ms IS NOT NULL)
)
SELECT endpoint, le, count(*) FILTER (le = '+Inf' OR latency_ms <= 1000 * try_cast(le AS DECIMAL(9, 3))) AS requests
FROM bounded
GROUP BY endpoint, le

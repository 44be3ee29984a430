-- Served requests by endpoint and status.
SELECT coalesce(path, 'unknown') AS endpoint, coalesce(status_code, 0) AS status, count(*) AS requests,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM (SELECT DISTINCT * FROM service_logs WHERE event = 'request_completed')
GROUP BY ALL

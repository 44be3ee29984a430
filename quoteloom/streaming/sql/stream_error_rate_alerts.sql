-- Sliding hours with at least 10 requests, of which more than 5% were server errors.
WITH windowed AS (
    SELECT status_code,
           time_bucket(INTERVAL 15 MINUTE, logged_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT * FROM service_logs WHERE event = 'request_completed')
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS requests,
       count(*) FILTER (status_code BETWEEN 500 AND 599) AS errors, errors / requests AS error_rate
FROM windowed
GROUP BY window_start
HAVING requests >= 10 AND 20 * errors > requests

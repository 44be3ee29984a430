-- The minutes with more calls to a source than it allows.
SELECT source, time_bucket(INTERVAL 1 MINUTE, logged_at) AS minute_start, count(*) AS calls,
       CASE source WHEN 'market' THEN 30 WHEN 'rss_feed' THEN 20 END AS call_limit,
       calls - call_limit AS excess, count(DISTINCT run_id) AS runs
FROM (SELECT DISTINCT * FROM service_logs WHERE event = 'source_call')
GROUP BY source, minute_start
HAVING excess > 0

-- Updates per source and UTC day of arrival.
SELECT source, time_bucket(INTERVAL 24 HOUR, ingested_at) AS window_start,
       window_start + INTERVAL 24 HOUR AS window_end, count(*) AS updates,
       count(*) FILTER (current_price IS NULL) AS unpriced,
       count(*) FILTER (last_updated < ingested_at - INTERVAL 1 HOUR) AS delayed,
       max(last_updated) AS newest_update
FROM (SELECT DISTINCT * FROM coin_updates)
GROUP BY source, window_start

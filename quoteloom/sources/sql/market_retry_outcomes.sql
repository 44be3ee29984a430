-- Pages whose first request failed, by the cause, and what retrying them achieved.
WITH pages AS (
    SELECT first(http_status ORDER BY attempt) AS first_status, last(http_status ORDER BY attempt) AS last_status,
           count(DISTINCT attempt) - 1 AS further_attempts
    FROM market_pages
    GROUP BY feed, polled_at, page
)
SELECT coalesce(first_status::VARCHAR, 'timeout') AS cause, count(*) AS pages,
       count(*) FILTER (further_attempts > 0) AS retried_pages, sum(further_attempts)::BIGINT AS retries,
       count(*) FILTER (last_status = 200) AS recovered_pages,
       recovered_pages / nullif(retried_pages, 0) AS recovery_rate
FROM pages
WHERE first_status IS DISTINCT FROM 200
GROUP BY cause

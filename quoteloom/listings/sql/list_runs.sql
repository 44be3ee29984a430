-- The three default requests, in pages of 10.
WITH matches AS (
    SELECT 1 AS request, 3 AS page, * FROM etl_runs
    UNION ALL
    SELECT 2, 1, * FROM etl_runs WHERE source = 'market' AND status = 'failed'
    UNION ALL
    SELECT 3, 1, * FROM etl_runs WHERE status = 'started'
)
SELECT request, row_number() OVER (PARTITION BY request ORDER BY started_at DESC, run_id) AS position,
       run_id, source, status, records_processed, records_failed, duration_seconds, started_at, completed_at,
       error_message, count(*) OVER (PARTITION BY request) AS total_count
FROM matches
QUALIFY (position + 9) // 10 = page

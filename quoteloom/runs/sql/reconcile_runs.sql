-- Each run's record count against the update log, which begins on March 11.
WITH logged AS (
    SELECT run_id, count(DISTINCT update_id) AS updates FROM coin_updates GROUP BY run_id
)
SELECT run_id, status, records_processed, coalesce(updates, 0) AS logged_updates,
       CASE WHEN status IS NULL THEN 'unlisted'
            WHEN status <> 'success' AND logged_updates > 0 THEN 'uncommitted'
            WHEN status = 'success' AND coalesce(records_processed, 0) <> logged_updates THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM etl_runs FULL JOIN logged USING (run_id)
WHERE updates > 0 OR started_at >= TIMESTAMPTZ '2025-03-11 00:00:00+00'

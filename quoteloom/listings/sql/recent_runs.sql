-- The ten latest runs of each source.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY started_at DESC, run_id)::INTEGER AS source_rank,
           row_number() OVER (ORDER BY started_at DESC, run_id)::INTEGER AS place
    FROM etl_runs
)
SELECT run_id, source, status, records_processed, records_failed, duration_seconds, started_at, completed_at,
       error_message, source_rank, CASE WHEN place <= 10 THEN place END AS overall_rank
FROM ranked
WHERE source_rank <= 10

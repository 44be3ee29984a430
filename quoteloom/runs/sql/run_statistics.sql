-- Run totals per source.
SELECT source, count(*) AS total_runs, count(*) FILTER (status = 'success') AS successful_runs,
       total_runs - successful_runs AS failed_runs,
       coalesce(sum(records_processed) FILTER (status = 'success'), 0)::BIGINT AS total_records_processed,
       max(completed_at) FILTER (status = 'success') AS last_successful_run,
       max(completed_at) FILTER (status = 'failed') AS last_failed_run,
       nullif(avg(duration_seconds) FILTER (status = 'success'), 0) AS average_duration_seconds
FROM etl_runs
GROUP BY source

-- Each source's last run, its staleness on March 31 and its checkpoints.
WITH runs AS (
    SELECT source, last(status ORDER BY started_at, run_id) AS last_status, max(started_at) AS last_started_at,
           max(completed_at) FILTER (status = 'success') AS last_success_at
    FROM etl_runs
    GROUP BY source
), checkpoints AS (
    SELECT source, count(*) AS feeds, count(*) FILTER (status = 'failed') AS failed_feeds,
           sum(records_processed)::BIGINT AS records, last(last_cursor ORDER BY updated_at, feed) AS last_cursor
    FROM etl_checkpoints
    GROUP BY source
)
SELECT source, last_status, last_started_at, last_success_at,
       floor((epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - epoch_us(last_success_at)) / 1e6)::BIGINT
           AS staleness_seconds,
       coalesce(feeds, 0) AS feeds, coalesce(failed_feeds, 0) AS failed_feeds,
       coalesce(records, 0) AS checkpoint_records, last_cursor
FROM runs FULL JOIN checkpoints USING (source)

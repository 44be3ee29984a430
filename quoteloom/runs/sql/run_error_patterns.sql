-- Failed runs by the first line of their error, without case, numbers and spacing.
WITH failures AS (
    SELECT source, started_at, lower(split_part(coalesce(error_message, ''), chr(10), 1)) AS line
    FROM etl_runs
    WHERE status = 'failed'
)
SELECT source, trim(regexp_replace(regexp_replace(line, '[0-9]+', '#', 'g'), '[ \t\r]+', ' ', 'g'), ' ') AS pattern,
       count(*) AS runs, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM failures
GROUP BY source, pattern

-- A least-squares line per source from the runs before March, applied to the later ones.
-- Exact sums become doubles by way of text, which rounds them correctly.
WITH timed AS (
    SELECT *, records_processed::HUGEINT AS x, duration_seconds::DECIMAL(38, 2) AS y,
           started_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' AS is_training
    FROM etl_runs
    WHERE status = 'success' AND records_processed IS NOT NULL AND duration_seconds IS NOT NULL
), lines AS (
    SELECT source,
           (count(*) * sum(x * y) - sum(x) * sum(y))::VARCHAR::DOUBLE AS covariation,
           (count(*) * sum(x * x) - sum(x) * sum(x))::VARCHAR::DOUBLE AS variation,
           CASE WHEN variation > 0 THEN covariation / variation ELSE 0 END AS seconds_per_record,
           sum(y)::DOUBLE / count(*) - seconds_per_record * (sum(x)::DOUBLE / count(*)) AS intercept
    FROM timed
    WHERE is_training
    GROUP BY source
)
SELECT run_id, source, duration_seconds, intercept, seconds_per_record,
       intercept + seconds_per_record * records_processed AS expected_seconds,
       expected_seconds > 0 AND duration_seconds > 2 * expected_seconds AS is_slow
FROM timed JOIN lines USING (source)
WHERE NOT is_training

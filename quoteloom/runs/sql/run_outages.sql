-- Stretches of runs without a success, and the success that follows each.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY started_at, run_id) AS number FROM etl_runs
), located AS (
    SELECT *, min(number) FILTER (status = 'success') OVER (PARTITION BY source ORDER BY number DESC) AS recovery
    FROM numbered
)
SELECT first(f.run_id ORDER BY f.number) AS first_run_id, f.source, min(f.started_at) AS began_at,
       count(*) AS runs, s.started_at AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(began_at)) // 1000000 AS recovery_seconds
FROM located f LEFT JOIN numbered s ON s.source = f.source AND s.number = f.recovery
WHERE f.status <> 'success'
GROUP BY f.source, f.recovery, s.started_at

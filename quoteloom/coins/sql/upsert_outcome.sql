-- Per run, the coins that it inserted and updated and the updates that it overwrote itself.
WITH updates AS (
    SELECT *, row_number() OVER (PARTITION BY source, external_id ORDER BY ingested_at, update_id) AS arrival
    FROM (SELECT DISTINCT * FROM coin_updates)
)
SELECT source, run_id, count(DISTINCT external_id) AS distinct_coins,
       count(*) FILTER (arrival = 1 AND coin_id IS NULL) AS inserted,
       distinct_coins - inserted AS updated,
       count(*) - distinct_coins AS superseded
FROM updates LEFT JOIN coins USING (source, external_id)
GROUP BY source, run_id

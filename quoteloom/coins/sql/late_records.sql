-- Updates dated before the newest time that their coin already had.
WITH compared AS (
    SELECT update_id, source, external_id, ingested_at, u.last_updated,
           greatest(c.last_updated, max(u.last_updated) OVER earlier) AS newest_before
    FROM (SELECT DISTINCT * FROM coin_updates) u LEFT JOIN coins c USING (source, external_id)
    WINDOW earlier AS (
        PARTITION BY source, external_id ORDER BY ingested_at, update_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT *, (epoch_us(newest_before) - epoch_us(last_updated)) / 1e6 AS seconds_late
FROM compared
WHERE last_updated < newest_before

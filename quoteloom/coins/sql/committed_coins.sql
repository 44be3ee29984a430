-- The coins table from the runs that had succeeded by March 24.
WITH last_update AS (
    SELECT * FROM coin_updates
    WHERE run_id IN (
        SELECT run_id FROM etl_runs
        WHERE status = 'success' AND completed_at <= TIMESTAMPTZ '2025-03-24 00:00:00+00'
    )
    QUALIFY row_number() OVER (PARTITION BY source, external_id ORDER BY ingested_at DESC, update_id DESC) = 1
)
SELECT source, external_id, symbol, name, current_price, market_cap, volume_24h, price_change_24h,
       last_updated, run_id
FROM last_update
UNION ALL
SELECT source, external_id, symbol, name, current_price, market_cap, volume_24h, price_change_24h,
       last_updated, NULL
FROM coins ANTI JOIN last_update USING (source, external_id)

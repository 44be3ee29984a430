-- Every coin with the values of its last update, or else its stored ones.
WITH last_update AS (
    SELECT *, min(ingested_at) OVER (PARTITION BY source, external_id) AS first_ingested_at
    FROM coin_updates
    QUALIFY row_number() OVER (PARTITION BY source, external_id ORDER BY ingested_at DESC, update_id DESC) = 1
)
SELECT source, external_id, u.symbol, u.name, u.current_price, u.market_cap, u.volume_24h, u.price_change_24h,
       u.last_updated, coalesce(c.created_at, u.first_ingested_at) AS created_at, u.ingested_at AS updated_at
FROM last_update u LEFT JOIN coins c USING (source, external_id)
UNION ALL
SELECT source, external_id, symbol, name, current_price, market_cap, volume_24h, price_change_24h,
       last_updated, created_at, updated_at
FROM coins ANTI JOIN last_update USING (source, external_id)

-- Each distinct record of the update stream.
SELECT DISTINCT source, external_id, symbol, name, current_price, market_cap, volume_24h, price_change_24h,
       last_updated
FROM coin_updates

-- The news and CSV listings in pages of 50.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY last_updated DESC, external_id) - 1 AS skipped,
           count(*) OVER (PARTITION BY source) AS total_items
    FROM coins
    WHERE source IN ('rss_feed', 'csv')
)
SELECT skipped // 50 + 1 AS page, (skipped % 50 + 1)::INTEGER AS position, coin_id, source, external_id, symbol,
       name, current_price, market_cap, volume_24h, price_change_24h, last_updated, total_items,
       (total_items + 49) // 50 AS total_pages
FROM ranked

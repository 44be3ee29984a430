-- The three default requests, in pages of 50.
WITH matches AS (
    SELECT 1 AS request, 2 AS page, * FROM coins
    UNION ALL
    SELECT 2, 1, * FROM coins WHERE symbol = 'QUVX'
    UNION ALL
    SELECT 3, 1, * FROM coins WHERE source = 'market' AND current_price BETWEEN 1 AND 1000
)
SELECT request, row_number() OVER (PARTITION BY request ORDER BY last_updated DESC, source, external_id) AS position,
       coin_id, source, external_id, symbol, name, current_price, market_cap, volume_24h, price_change_24h,
       last_updated, count(*) OVER (PARTITION BY request) AS total_items, (total_items + 49) // 50 AS total_pages
FROM matches
QUALIFY (position + 49) // 50 = page

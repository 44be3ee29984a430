-- The 20 largest of the 50 most recently updated market coins.
WITH recent AS (
    SELECT * FROM coins WHERE source = 'market' ORDER BY last_updated DESC, external_id LIMIT 50
)
SELECT row_number() OVER (ORDER BY market_cap DESC NULLS LAST, last_updated DESC, external_id)::INTEGER AS rank,
       external_id, symbol, name, current_price, market_cap, volume_24h, price_change_24h,
       market_cap::DOUBLE / 1e9 AS market_cap_billions, rank <= 10 AS in_chart
FROM recent
QUALIFY rank <= 20

-- Coins, market cap and latest update per source.
SELECT source, count(*) AS coins, sum(market_cap) AS total_market_cap, max(last_updated) AS last_update
FROM coins
GROUP BY source

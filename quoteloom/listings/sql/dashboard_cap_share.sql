-- Each CSV coin's share of that source's market cap.
SELECT external_id, symbol, coalesce(nullif(name, ''), 'N/A') AS name, coalesce(market_cap, 0) AS market_cap,
       coalesce(market_cap, 0)::DOUBLE / nullif(sum(market_cap) OVER (), 0)::DOUBLE AS share
FROM coins
WHERE source = 'csv'

-- Symbols with several coins in one source.
WITH members AS (
    SELECT *, regexp_replace(upper(symbol), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS canonical_symbol
    FROM coins
)
SELECT source, canonical_symbol, count(*) AS coins, count(DISTINCT name) AS distinct_names,
       first(external_id ORDER BY market_cap DESC NULLS LAST, external_id) AS largest_external_id,
       sum(market_cap) AS total_market_cap
FROM members
GROUP BY source, canonical_symbol
HAVING count(*) > 1

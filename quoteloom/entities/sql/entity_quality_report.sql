-- Coverage, missing prices, freshness and price conflicts of every entity.
WITH members AS (
    SELECT *, regexp_replace(upper(symbol), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS canonical_symbol
    FROM coins
), priced AS (
    SELECT *, CASE WHEN current_price > 0 THEN current_price END AS price FROM members
)
SELECT canonical_symbol, count(coin_id) AS records, count(DISTINCT source) AS source_count,
       count(coin_id) - count(price) AS unpriced,
       count(*) FILTER (last_updated < TIMESTAMPTZ '2025-02-28 00:00:00+00') AS stale,
       max(last_updated) AS newest_update,
       count(*) FILTER (source = 'market') > 0 AS has_primary,
       coalesce(20 * (max(price) - min(price)) > min(price), false) AS price_conflict
FROM master_entities LEFT JOIN priced USING (canonical_symbol)
GROUP BY canonical_symbol

-- The lowest and highest price of each entity that several sources price.
WITH members AS (
    SELECT *, regexp_replace(upper(symbol), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS canonical_symbol
    FROM coins
)
SELECT canonical_symbol, count(DISTINCT source) AS source_count,
       min(current_price) AS min_price, max(current_price) AS max_price,
       first(source ORDER BY current_price, source) AS min_source,
       first(source ORDER BY current_price DESC, source) AS max_source,
       (max_price - min_price)::DOUBLE / min_price::DOUBLE AS spread
FROM members JOIN master_entities USING (canonical_symbol)
WHERE current_price > 0
GROUP BY canonical_symbol
HAVING source_count > 1

-- An entity from the first coin of every symbol that has none.
WITH members AS (
    SELECT *, regexp_replace(upper(symbol), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS canonical_symbol
    FROM coins
)
SELECT canonical_symbol, coalesce(k.name, nullif(m.name, ''), canonical_symbol) AS canonical_name,
       'cryptocurrency' AS entity_type, source AS primary_source, coin_id AS primary_coin_id,
       count(*) OVER (PARTITION BY canonical_symbol) AS coins
FROM members m LEFT JOIN known_symbols k ON k.symbol = m.canonical_symbol
WHERE canonical_symbol NOT IN (SELECT canonical_symbol FROM master_entities)
QUALIFY row_number() OVER (PARTITION BY canonical_symbol ORDER BY created_at, coin_id) = 1

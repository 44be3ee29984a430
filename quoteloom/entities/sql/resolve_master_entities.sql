-- The stored entities, and a new one from the first update of every other symbol.
WITH founders AS (
    SELECT *, regexp_replace(upper(symbol), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS canonical_symbol
    FROM coin_updates
    QUALIFY row_number() OVER (PARTITION BY canonical_symbol ORDER BY ingested_at, update_id) = 1
)
SELECT canonical_symbol, canonical_name, entity_type, primary_source, c.external_id AS primary_external_id,
       e.created_at, false AS is_new
FROM master_entities e LEFT JOIN coins c ON c.coin_id = e.primary_coin_id
UNION ALL
SELECT canonical_symbol, coalesce(k.name, nullif(f.name, ''), canonical_symbol), 'cryptocurrency', source,
       external_id, ingested_at, true
FROM founders f LEFT JOIN known_symbols k ON k.symbol = f.canonical_symbol
WHERE canonical_symbol NOT IN (SELECT canonical_symbol FROM master_entities)

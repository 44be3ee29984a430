-- The linked coins of the market source.
WITH members AS (
    SELECT *, regexp_replace(upper(symbol), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS canonical_symbol
    FROM coins
)
SELECT coin_id, canonical_symbol, canonical_name, external_id, current_price, 1::DECIMAL(5, 3) AS confidence,
       coin_id IS NOT DISTINCT FROM primary_coin_id AS is_founder,
       count(*) OVER (PARTITION BY entity_id) AS primary_count
FROM members JOIN master_entities USING (canonical_symbol)
WHERE source = 'market'

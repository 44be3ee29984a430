-- Every linked coin with its entity, ranked by recency.
WITH members AS (
    SELECT *, regexp_replace(upper(symbol), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS canonical_symbol
    FROM coins
)
SELECT coin_id, entity_id, canonical_symbol, canonical_name, source, external_id, current_price, market_cap,
       last_updated,
       row_number() OVER (PARTITION BY entity_id ORDER BY last_updated DESC, source, external_id) AS recency_rank
FROM members JOIN master_entities USING (canonical_symbol)

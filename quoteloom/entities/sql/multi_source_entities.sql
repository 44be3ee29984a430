-- Entities with coins from at least two sources.
WITH members AS (
    SELECT *, regexp_replace(upper(symbol), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS canonical_symbol
    FROM coins
)
SELECT entity_id, canonical_symbol, count(DISTINCT source) AS source_count,
       list(DISTINCT source ORDER BY source) AS sources, count(*) AS records
FROM members JOIN master_entities USING (canonical_symbol)
GROUP BY entity_id, canonical_symbol
HAVING source_count > 1

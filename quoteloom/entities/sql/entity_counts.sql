-- Counts of entities, mappings and broken links.
WITH members AS (
    SELECT *, regexp_replace(upper(symbol), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS canonical_symbol
    FROM coins
), linked AS (
    SELECT * FROM members SEMI JOIN master_entities USING (canonical_symbol)
)
SELECT (SELECT count(*) FROM master_entities) AS entities,
       (SELECT count(*) FROM linked) AS mappings,
       (SELECT count(*) FROM linked WHERE source = 'market') AS primary_mappings,
       (SELECT count(*) FROM members ANTI JOIN master_entities USING (canonical_symbol)) AS unlinked_coins,
       (SELECT count(*) FROM master_entities ANTI JOIN members USING (canonical_symbol)) AS empty_entities,
       (SELECT count(*) FROM master_entities ANTI JOIN coins ON coin_id = primary_coin_id) AS missing_primaries,
       (SELECT count(*) FROM master_entities e JOIN members m ON coin_id = primary_coin_id
        WHERE m.canonical_symbol <> e.canonical_symbol) AS moved_primaries

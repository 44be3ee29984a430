-- Each coin's entity after the updates, beside the entity of its stored symbol.
WITH stored AS (
    SELECT source, external_id,
           regexp_replace(upper(symbol), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS previous_symbol
    FROM coins
), updated AS (
    SELECT source, external_id,
           regexp_replace(upper(symbol), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS new_symbol
    FROM coin_updates
    QUALIFY row_number() OVER (PARTITION BY source, external_id ORDER BY ingested_at DESC, update_id DESC) = 1
)
SELECT source, external_id, coalesce(new_symbol, previous_symbol) AS canonical_symbol, previous_symbol,
       CASE WHEN previous_symbol IS NULL THEN 'created' WHEN new_symbol <> previous_symbol THEN 'moved'
            ELSE 'kept' END AS action,
       (source = 'market')::INTEGER AS is_primary, 1::DECIMAL(5, 3) AS confidence
FROM stored FULL JOIN updated USING (source, external_id)

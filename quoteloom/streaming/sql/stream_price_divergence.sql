-- The days on which an entity's sources close more than 5% apart.
WITH closings AS (
    SELECT regexp_replace(upper(symbol), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS canonical_symbol,
           timezone('UTC', last_updated)::DATE AS day, current_price
    FROM coin_updates
    WHERE current_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY canonical_symbol, day, source ORDER BY last_updated DESC, ingested_at DESC, update_id DESC
    ) = 1
)
SELECT canonical_symbol, day, count(*) AS source_count, min(current_price) AS min_price,
       max(current_price) AS max_price, (max_price - min_price)::DOUBLE / min_price::DOUBLE AS spread
FROM closings
GROUP BY canonical_symbol, day
HAVING 20 * (max_price - min_price) > min_price

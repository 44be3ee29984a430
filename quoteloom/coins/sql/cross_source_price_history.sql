-- Each secondary quote with the latest market quote of its entity in the 24 hours up to it.
WITH quotes AS (
    SELECT DISTINCT update_id, source, last_updated, ingested_at, current_price,
           regexp_replace(upper(symbol), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS canonical_symbol
    FROM coin_updates
    WHERE current_price > 0
)
SELECT s.update_id, s.source, s.canonical_symbol, s.last_updated, s.current_price,
       m.update_id AS market_update_id, m.current_price AS market_price,
       (s.current_price - m.current_price)::DOUBLE / m.current_price::DOUBLE AS deviation
FROM (SELECT * FROM quotes WHERE source <> 'market') s
LEFT JOIN (SELECT * FROM quotes WHERE source = 'market') m
    ON m.canonical_symbol = s.canonical_symbol
    AND m.last_updated BETWEEN s.last_updated - INTERVAL 24 HOUR AND s.last_updated
QUALIFY row_number() OVER (
    PARTITION BY s.update_id ORDER BY m.last_updated DESC, m.ingested_at DESC, m.update_id DESC
) = 1

-- The known symbols whose variants stand as whole words in each headline, tried at every position.
WITH variants AS (
    SELECT symbol, lower(unnest(variants)) AS variant FROM known_symbols
), positions AS (
    SELECT external_id, last_updated, v.symbol, variant, ' ' || lower(name) || ' ' AS padded,
           unnest(range(2, length(lower(name)) + 2)) AS start
    FROM coins JOIN variants v ON contains(lower(name), variant)
    WHERE source = 'rss_feed' AND variant <> ''
)
SELECT external_id, symbol, list(DISTINCT variant ORDER BY variant) AS matched_variants, last_updated AS published_at
FROM positions
WHERE substr(padded, start, length(variant)) = variant
    AND NOT regexp_matches(padded[start - 1] || padded[start + length(variant)], '[\pL\pN]')
GROUP BY ALL

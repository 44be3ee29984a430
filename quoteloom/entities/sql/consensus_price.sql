-- Each entity's volume-weighted price, without the coins more than 50% from its lower median.
WITH members AS (
    SELECT *, regexp_replace(upper(symbol), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS canonical_symbol
    FROM coins
), quotes AS (
    SELECT canonical_symbol, current_price, greatest(volume_24h, 0)::DOUBLE AS weight
    FROM members JOIN master_entities USING (canonical_symbol)
    WHERE current_price > 0
), medians AS (
    SELECT canonical_symbol, list(current_price ORDER BY current_price)[(count(*) + 1) // 2] AS median_price
    FROM quotes
    GROUP BY canonical_symbol
), flagged AS (
    SELECT *, 2 * abs(current_price - median_price) > median_price AS is_outlier
    FROM quotes JOIN medians USING (canonical_symbol)
)
SELECT canonical_symbol, count(*) AS priced_records, median_price, count(*) FILTER (is_outlier) AS outliers,
       coalesce(
           sum(current_price * weight) FILTER (NOT is_outlier) / nullif(sum(weight) FILTER (NOT is_outlier), 0),
           avg(current_price) FILTER (NOT is_outlier)
       ) AS consensus_price
FROM flagged
GROUP BY canonical_symbol, median_price

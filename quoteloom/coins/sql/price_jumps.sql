-- Quotes more than 50% away from the coin's previous price.
WITH steps AS (
    SELECT update_id, source, external_id, last_updated,
           lag(current_price) OVER (
               PARTITION BY source, external_id ORDER BY last_updated, ingested_at, update_id
           ) AS previous_price,
           current_price
    FROM (SELECT DISTINCT * FROM coin_updates WHERE current_price > 0)
)
SELECT *, 100 * (current_price - previous_price)::DOUBLE / previous_price::DOUBLE AS change_percent
FROM steps
WHERE 2 * abs(current_price - previous_price) > previous_price

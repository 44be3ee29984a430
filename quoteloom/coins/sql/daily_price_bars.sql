-- Open, high, low and close per coin and UTC day, from the last arrival of each quote.
WITH quotes AS (
    SELECT * FROM coin_updates
    QUALIFY row_number() OVER (
        PARTITION BY source, external_id, last_updated ORDER BY ingested_at DESC, update_id DESC
    ) = 1
)
SELECT source, external_id, timezone('UTC', last_updated)::DATE AS day,
       first(current_price ORDER BY last_updated) AS open_price, max(current_price) AS high_price,
       min(current_price) AS low_price, last(current_price ORDER BY last_updated) AS close_price,
       count(*) AS quotes
FROM quotes
WHERE current_price > 0
GROUP BY ALL

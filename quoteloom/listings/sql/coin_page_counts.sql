-- The paging figures of the three default requests.
WITH totals AS (
    SELECT 1 AS request, 2 AS page, count(*) AS total_items FROM coins
    UNION ALL
    SELECT 2, 1, count(*) FROM coins WHERE symbol = 'QUVX'
    UNION ALL
    SELECT 3, 1, count(*) FROM coins WHERE source = 'market' AND current_price BETWEEN 1 AND 1000
)
SELECT request, page, 50 AS page_size, least(greatest(total_items - 50 * (page - 1), 0), 50) AS items_on_page,
       total_items, (total_items + 49) // 50 AS total_pages
FROM totals

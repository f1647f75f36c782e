-- uses: latest_activity
WITH u AS (SELECT user_id, count(*) FILTER (WHERE event_name = 'page_view') AS views,
             count(*) FILTER (WHERE event_name = 'add_to_cart') AS carts,
             count(*) FILTER (WHERE event_name = 'purchase') AS purchases
           FROM latest_activity
           WHERE created_at >= TIMESTAMP '2024-12-25 00:00:00' AND created_at < TIMESTAMP '2025-01-01 00:00:00'
             AND user_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, user_id) AS INTEGER) AS rank, user_id, views, carts, purchases
FROM u WHERE views >= 1 ORDER BY purchases DESC, user_id LIMIT 100

-- Previous price of every observation in history order (NULL times last).
SELECT price_history_id, tracked_product_id, price, recorded_at,
       lag(price) OVER w AS prev_price,
       lag(price_history_id) OVER w AS prev_price_history_id
FROM price_history
WINDOW w AS (PARTITION BY tracked_product_id ORDER BY recorded_at ASC NULLS LAST, price_history_id)

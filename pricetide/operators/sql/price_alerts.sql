WITH seen AS (
    SELECT *, row_number() OVER (PARTITION BY tracked_product_id ORDER BY recorded_at NULLS LAST, price_history_id) AS n
    FROM price_history WHERE price > 0
), due AS (
    SELECT w.user_id, w.tracked_product_id, w.target_price, max(s.n) AS last_n,
           coalesce(max(s.n) FILTER (WHERE s.price > w.target_price), 0) + 1 AS n
    FROM watchlist w JOIN seen s USING (tracked_product_id)
    WHERE w.notify AND w.target_price > 0
    GROUP BY w.user_id, w.tracked_product_id, w.target_price
)
SELECT d.user_id, d.tracked_product_id, p.product_name, p.product_link, d.target_price, l.price,
       t.price_history_id, t.recorded_at AS reached_at
FROM due d
JOIN seen t ON t.tracked_product_id = d.tracked_product_id AND t.n = d.n
JOIN seen l ON l.tracked_product_id = d.tracked_product_id AND l.n = d.last_n
JOIN tracked_product p ON p.tracked_product_id = d.tracked_product_id

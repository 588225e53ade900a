-- Discounted prices with the highest price that the product had in the 30 days before.
WITH counted AS (SELECT * FROM price_history WHERE price > 0 AND recorded_at IS NOT NULL),
before AS (
    SELECT a.price_history_id, max(b.price) AS highest_price
    FROM counted a JOIN counted b
        ON b.tracked_product_id = a.tracked_product_id AND b.recorded_at < a.recorded_at AND b.recorded_at >= a.recorded_at - INTERVAL 30 DAY
    GROUP BY a.price_history_id
)
SELECT price_history_id, tracked_product_id, recorded_at, price, CAST(price + discount AS DECIMAL(11, 2)) AS list_price,
       highest_price, highest_price >= price + discount AS is_real
FROM counted LEFT JOIN before USING (price_history_id)
WHERE discount > 0

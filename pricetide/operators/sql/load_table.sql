-- The price history as stored.
SELECT price_history_id, tracked_product_id, price, discount, recorded_at FROM price_history

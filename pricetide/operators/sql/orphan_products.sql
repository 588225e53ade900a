-- Tracked products nobody watches, with their history size.
SELECT t.tracked_product_id, t.product_link, t.product_name,
       CAST((SELECT count(*) FROM price_history h WHERE h.tracked_product_id = t.tracked_product_id) AS BIGINT) AS n_history
FROM tracked_product t
WHERE NOT EXISTS (SELECT 1 FROM watchlist w WHERE w.tracked_product_id = t.tracked_product_id)

-- Newest observation per product.
SELECT tracked_product_id, price_history_id, price, discount, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tracked_product_id
                               ORDER BY recorded_at DESC NULLS FIRST, price_history_id DESC) AS rn
  FROM price_history) WHERE rn = 1

-- Per user, the twenty newest observations of watched products that have a predecessor.
WITH h AS (
  SELECT *, lag(price) OVER (PARTITION BY tracked_product_id
                             ORDER BY recorded_at ASC NULLS LAST, price_history_id) AS old_price
  FROM price_history),
e AS (
  SELECT w.user_id, h.price_history_id, h.tracked_product_id, t.product_name, h.old_price,
         h.price AS new_price, h.recorded_at,
         row_number() OVER (PARTITION BY w.user_id
                            ORDER BY h.recorded_at DESC NULLS FIRST, h.price_history_id DESC) AS rank
  FROM h JOIN watchlist w USING (tracked_product_id) JOIN tracked_product t USING (tracked_product_id)
  WHERE h.old_price IS NOT NULL)
SELECT user_id, CAST(rank AS INTEGER) AS rank, price_history_id, tracked_product_id, product_name,
       old_price, new_price, recorded_at
FROM e WHERE rank <= 20

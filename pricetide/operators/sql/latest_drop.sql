-- Each product's last observation whose previous price was higher.
WITH h AS (
  SELECT *, lag(price) OVER (PARTITION BY tracked_product_id
                             ORDER BY recorded_at ASC NULLS LAST, price_history_id) AS prev_price
  FROM price_history),
d AS (
  SELECT *, row_number() OVER (PARTITION BY tracked_product_id
                               ORDER BY recorded_at DESC NULLS FIRST, price_history_id DESC) AS rn
  FROM h WHERE prev_price > price)
SELECT tracked_product_id, price_history_id, recorded_at, price AS current_price, prev_price,
       CAST(prev_price - price AS DECIMAL(10,2)) AS delta_amount,
       ((2000 * CAST(round((prev_price - price) * 100) AS BIGINT) + CAST(round(prev_price * 100) AS BIGINT))
         // (2 * CAST(round(prev_price * 100) AS BIGINT))) / 10.0 AS delta_pct
FROM d WHERE rn = 1

-- Latest step of every product with at least two observations.
WITH h AS (
  SELECT *, lag(price) OVER (PARTITION BY tracked_product_id
                             ORDER BY recorded_at ASC NULLS LAST, price_history_id) AS prev_price,
         row_number() OVER (PARTITION BY tracked_product_id
                            ORDER BY recorded_at DESC NULLS FIRST, price_history_id DESC) AS rn
  FROM price_history)
SELECT tracked_product_id, price_history_id, price, prev_price,
       CASE WHEN prev_price > 0 THEN
         ((2000 * CAST(round(abs(price - prev_price) * 100) AS BIGINT) + CAST(round(prev_price * 100) AS BIGINT))
           // (2 * CAST(round(prev_price * 100) AS BIGINT))) / 10.0 ELSE 0.0 END AS pct,
       CASE WHEN price < prev_price THEN 'down' ELSE 'up' END AS direction
FROM h WHERE rn = 1 AND prev_price IS NOT NULL
